"""Estimate each assessor's manual timing bias, controlling for the customers they test.

The model is a ridge regression with one effect per customer and one per assessor. Eliminating the
customer effects leaves a sparse system in the assessor effects alone. Both groups grow with the service,
so the matrix is never built or collected: the conjugate gradient method runs directly on DataFrames.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import MICROS_PER_SECOND
from fallwatch.operators.skew import salted_join
from fallwatch.operators.step_tests import get_completed_tests
from fallwatch.session import IterationCheckpoint
from fallwatch.sinks.outputs import stored
from fallwatch.sources.dataset import Dataset

CUSTOMER_PENALTY = 1
ASSESSOR_PENALTY = 10

_MAX_ITERATIONS = 1_000


def _cells(step_tests: DataFrame) -> DataFrame:
    """Aggregate completed tests by customer and assessor.

    ``tests`` is the test count and ``weight`` is the cell's weight in the customer effect. ``excess`` is the sum
    of the durations after subtracting the global mean and the customer effect fitted with zero assessor effects.
    """
    tests = get_completed_tests(step_tests).dropna(subset="assessor_id")
    cells = tests.groupBy("customer", "assessor_id").agg(
        F.count("*").alias("tests"),
        F.sum(F.col("duration_us") / MICROS_PER_SECOND).alias("seconds"),
    )
    global_mean = cells.agg(F.sum("seconds") / F.sum("tests")).scalar()
    cells = cells.withColumn("seconds", F.col("seconds") - F.col("tests") * global_mean)
    customer_totals = cells.groupBy("customer").agg(
        F.sum("tests").alias("all_tests"), F.sum("seconds").alias("all_seconds")
    )
    weight = F.col("tests") / (F.col("all_tests") + CUSTOMER_PENALTY)
    excess = F.col("seconds") - weight * F.col("all_seconds")
    joined = salted_join(cells, customer_totals, ["customer"], ["assessor_id"])
    cells = joined.select(
        "customer",
        "assessor_id",
        "tests",
        weight.alias("weight"),
        excess.alias("excess"),
    )
    return stored(cells, "assessor-cells")


def _with_matrix_vector_product(assessors: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``direction`` vector."""
    directions = assessors.select("assessor_id", "direction")
    with_direction = salted_join(
        cells, directions, ["assessor_id"], ["customer"], may_broadcast=True
    )
    customer_shifts = with_direction.groupBy("customer").agg(
        F.expr("sum(weight * direction) AS shift")
    )
    with_shift = salted_join(
        cells, customer_shifts, ["customer"], ["assessor_id"], may_broadcast=True
    )
    absorbed = with_shift.groupBy("assessor_id").agg(
        F.expr("sum(tests * shift) AS absorbed")
    )
    response = (F.col("tests") + ASSESSOR_PENALTY) * F.col("direction") - F.col(
        "absorbed"
    )
    return (
        assessors.join(absorbed, "assessor_id")
        .withColumn("response", response)
        .drop("absorbed")
    )


def assessor_effects(
    step_tests: DataFrame, tolerance_seconds: float = 0.01
) -> DataFrame:
    """Return each assessor's test count and effect, within ``tolerance_seconds`` of the exact solution.

    The system is diagonally dominant by at least the assessor penalty, so the error in any effect is at
    most the maximum absolute residual divided by that penalty (Varah's bound).
    """
    cells = _cells(step_tests)
    assessors = cells.groupBy("assessor_id").agg(
        F.sum("tests").alias("tests"),
        (F.expr("sum(tests * (1 - weight))") + ASSESSOR_PENALTY).alias("diagonal"),
        F.sum("excess").alias("residual"),
    )
    assessors = assessors.withColumns(
        {"bias_seconds": F.lit(0.0), "direction": F.expr("residual / diagonal")}
    )
    checkpoint = IterationCheckpoint(step_tests.sparkSession, "assessor-effects")
    for _ in range(_MAX_ITERATIONS):
        observation = Observation()
        assessors = checkpoint.advance(
            _with_matrix_vector_product(assessors, cells).observe(
                observation,
                F.expr("zeroifnull(max(abs(residual))) AS worst"),
                F.expr("sum(direction * response) AS curvature"),
                F.expr("sum(residual * residual / diagonal) AS norm"),
                F.expr("sum(response * response / diagonal) AS response_norm"),
            )
        )
        metrics = observation.get
        if metrics["worst"] / ASSESSOR_PENALTY <= tolerance_seconds:
            return assessors.select("assessor_id", "tests", "bias_seconds")
        step_size = metrics["norm"] / metrics["curvature"]
        # Successive residuals are orthogonal, so the next norm can be derived without another pass over the data.
        momentum = (
            step_size * step_size * metrics["response_norm"] / metrics["norm"] - 1
        )
        residual = F.col("residual") - step_size * F.col("response")
        assessors = assessors.withColumns(
            {
                "bias_seconds": F.col("bias_seconds") + step_size * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("diagonal")
                + momentum * F.col("direction"),
            }
        )
    raise RuntimeError(
        f"The assessor effects did not reach the tolerance in {_MAX_ITERATIONS} passes."
    )


def assessor_timing_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each assessor's timing bias in seconds per test."""
    return assessor_effects(Dataset(spark, data_dir).step_tests)
