"""Validate step timer uploads and classify the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS_PER_TEST = 30


def _is_finished() -> Column:
    return F.zeroifnull(F.array_size("step_ms")) >= STEPS_PER_TEST


def _has_valid_timestamps() -> Column:
    return F.coalesce(F.col("stopped_at") > F.col("started_at"), F.lit(False))


def get_completed_tests(step_tests: DataFrame) -> DataFrame:
    """Return distinct completed tests with a non-null customer. ``duration_us`` is an integer, so sums are exact."""
    completed = step_tests.filter(
        F.col("customer").isNotNull() & _is_finished() & _has_valid_timestamps()
    )
    duration = F.unix_micros("stopped_at") - F.unix_micros("started_at")
    tests = completed.select(
        "test_id",
        "customer",
        "assessor_id",
        "stopped_at",
        duration.alias("duration_us"),
    )
    return tests.distinct()


def timing_status() -> Column:
    """Return 'ok' if a test's step timings are valid, otherwise the first validation failure."""
    steps = F.col("step_ms")
    has_invalid_step = F.exists(steps, lambda step: step.isNull() | (step <= 0))
    return (
        F.when(~_is_finished(), "unfinished")
        .when(~_has_valid_timestamps(), "bad_clock")
        .when((F.size(steps) > STEPS_PER_TEST) | has_invalid_step, "bad_steps")
        .otherwise("ok")
    )
