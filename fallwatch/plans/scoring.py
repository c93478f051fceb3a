"""Compute gait metrics and risk scores from raw step tests, and reconcile them with published scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.arrays import alternate_signs, array_sum
from fallwatch.functions.clock import MICROS_PER_SECOND
from fallwatch.operators.ordered import recent_values, with_window_measures
from fallwatch.operators.risk import parse_valid_events
from fallwatch.operators.skew import salted_join
from fallwatch.operators.step_tests import (
    STEPS_PER_TEST,
    get_completed_tests,
    timing_status,
)
from fallwatch.session import new_scratch_path
from fallwatch.sinks.outputs import FolderSink, Sink
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic

TESTS_PER_SCORE = 4
# The application computes scores from whole seconds, so they can differ from the exact scores by this much.
MATCH_TOLERANCE = 1

_MILLIS_PER_MINUTE = 60_000


def compute_gait_metrics(step_tests: DataFrame) -> DataFrame:
    """Return deduplicated tests with their status and, if 'ok', cadence, step variability and left-right imbalance."""
    tests_with_status = step_tests.withColumn("status", timing_status())
    valid_steps = F.when(F.col("status") == "ok", F.col("step_ms"))
    total = F.col("total_ms")
    mean = total / STEPS_PER_TEST
    variance = array_sum(valid_steps, lambda step: (step - mean) * (step - mean)) / (
        STEPS_PER_TEST - 1
    )
    metrics = tests_with_status.withColumn("total_ms", array_sum(valid_steps)).select(
        "test_id",
        "customer",
        "status",
        (_MILLIS_PER_MINUTE / mean).alias("steps_per_minute"),
        (F.sqrt(variance) / mean).alias("unevenness"),
        (F.abs(array_sum(alternate_signs(valid_steps))) / total).alias("imbalance"),
    )
    return metrics.distinct()


def calculated_scores(step_tests: DataFrame) -> DataFrame:
    """Compute a risk score for each completed test, starting with each customer's fourth.

    The score is the mean duration in seconds of the latest two tests minus that of the previous two,
    so a positive score means that the customer is slowing down.
    """
    durations = recent_values(F.col("duration_us"), TESTS_PER_SCORE)
    tests = with_window_measures(
        get_completed_tests(step_tests),
        ["customer"],
        ["stopped_at", "test_id"],
        durations=durations,
    )
    slowdown_us = F.expr("durations[0] + durations[1] - durations[2] - durations[3]")
    return tests.filter(F.size("durations") == TESTS_PER_SCORE).select(
        "test_id",
        "customer",
        F.col("stopped_at").alias("risk_time"),
        (slowdown_us / (2 * MICROS_PER_SECOND)).alias("score"),
    )


def reconcile_scores(risk_events: DataFrame, step_tests: DataFrame) -> DataFrame:
    """Full outer join calculated and published scores and label each row's status, for customers with step tests."""
    join_keys = ["customer", "risk_time"]
    latest_score = F.max_by("score", "test_id").alias("calculated_score")
    calculated = calculated_scores(step_tests).groupBy(join_keys).agg(latest_score)
    tested_customers = step_tests.select("customer").distinct()
    events = salted_join(
        parse_valid_events(risk_events),
        tested_customers,
        ["customer"],
        ["risk_time"],
        "left_semi",
    )
    published = events.groupBy(join_keys).agg(F.max("score").alias("published_score"))
    status = (
        F.when(F.col("published_score").isNull(), "unpublished")
        .when(F.col("calculated_score").isNull(), "unexplained")
        .when(
            F.abs(F.col("calculated_score") - F.col("published_score"))
            <= MATCH_TOLERANCE,
            "match",
        )
        .otherwise("mismatch")
    )
    return calculated.join(published, join_keys, "full").withColumn("status", status)


def calculate_scores(step_tests: DataFrame, sink: Sink) -> None:
    """Calculate risk scores from raw step tests and write them to ``sink``."""
    sink.write(calculated_scores(step_tests))


def check_published_scores(risk: Topic, step_tests: DataFrame, sink: Sink) -> None:
    """Reconcile published scores with those calculated from step tests and write the report to ``sink``."""
    sink.write(reconcile_scores(risk.read(), step_tests))


def step_test_gait_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and gait metrics of every step test."""
    return compute_gait_metrics(Dataset(spark, data_dir).step_tests)


def risk_score_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`calculate_scores` on a data directory and return the scores."""
    sink = FolderSink(new_scratch_path(spark, "calculated-scores"))
    calculate_scores(Dataset(spark, data_dir).step_tests, sink)
    return sink.read(
        spark, "test_id bigint, customer string, risk_time timestamp, score double"
    )


def risk_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_published_scores` on a data directory and return the report."""
    dataset = Dataset(spark, data_dir)
    sink = FolderSink(new_scratch_path(spark, "score-quality"))
    check_published_scores(dataset.risk_topic, dataset.step_tests, sink)
    return sink.read(
        spark,
        "customer string, risk_time timestamp, calculated_score double, published_score float, status string",
    )
