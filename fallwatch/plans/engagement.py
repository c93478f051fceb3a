"""Customer engagement metrics: onboarding, cohort retention and active customer counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.functions.clock import seconds_between, utc_date, week_start
from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.ordered import exact_median
from fallwatch.operators.risk import parse_valid_events, with_typed_event
from fallwatch.session import materialize, new_scratch_path
from fallwatch.sinks.outputs import FolderSink
from fallwatch.sources.dataset import Dataset

HOURS_PER_WEEK = 168
TRAILING_DAYS = 30
SKETCH_SCHEMA = "risk_day date, sketch binary"

# A sketch of 2 ** 14 registers takes 16 KiB at most and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def onboarding_by_week(risk_events: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Count registered and scored emails per registration week, with the median time to first score."""
    registrations = (
        parse_customer_records(store_changes)
        .groupBy("email")
        .agg(F.min("msg_time").alias("registered_at"))
    )
    first_scores = (
        parse_valid_events(risk_events)
        .groupBy("customer")
        .agg(F.min("risk_time").alias("scored_at"))
    )
    wait_hours = seconds_between(F.col("registered_at"), F.col("scored_at")) / 3600
    wait_times = materialize(
        registrations.join(
            first_scores, F.col("email") == F.col("customer"), "left"
        ).select(
            week_start(F.col("registered_at")).alias("week_start"),
            F.when(wait_hours < 0, 0).otherwise(wait_hours).alias("wait"),
        )
    )
    counts = wait_times.groupBy("week_start").agg(
        F.count("*").alias("registered"),
        F.count("wait").alias("scored"),
        F.count_if(F.col("wait") <= HOURS_PER_WEEK).alias("scored_in_week"),
    )
    medians = exact_median(wait_times, ["week_start"], "wait").selectExpr(
        "week_start", "median AS median_wait_hours"
    )
    return counts.join(medians, "week_start", "left")


def weekly_retention(risk_events: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each customer's first score."""
    # Deduplicate to one row per customer and calendar week to keep the window partitions small.
    active_weeks = (
        parse_valid_events(risk_events)
        .select("customer", week_start(F.col("risk_time")).alias("week"))
        .distinct()
    )
    active_weeks = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_counts = active_weeks.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active")
    )
    cohort_counts = cohort_counts.withColumn(
        "cohort_size", F.max("active").over(Window.partitionBy("cohort_week"))
    )
    return cohort_counts.withColumn("retention", F.col("active") / F.col("cohort_size"))


def daily_sketches(risk_events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active customers per risk day, mergeable across any set of days."""
    events = with_typed_event(risk_events).dropna(subset=["customer", "risk_time"])
    # Hash the email first: the sketch ignores empty strings, which count as addresses here.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), _HLL_LG_CONFIG_K)
    return events.groupBy(utc_date(F.col("risk_time")).alias("risk_day")).agg(
        sketch.alias("sketch")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day (inclusive) active customers for each day that has a sketch."""
    exploded = sketches.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
    )
    counts = exploded.groupBy(F.date_add("risk_day", "days_ago").alias("risk_day")).agg(
        F.max(F.when(F.col("days_ago") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "daily_customers"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_30_days"),
    )
    return counts.filter(F.col("daily_customers").isNotNull())


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many new customers receive a first score and how long it takes."""
    dataset = Dataset(spark, data_dir)
    return onboarding_by_week(dataset.risk_events, dataset.store_changes)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers are still active in each week after their first score."""
    return weekly_retention(Dataset(spark, data_dir).risk_events)


def active_customers_approx(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches and use them to estimate daily and 30-day active customer counts."""
    sketch_sink = FolderSink(sketch_dir or new_scratch_path(spark, "daily-sketches"))
    sketch_sink.write(daily_sketches(Dataset(spark, data_dir).risk_events))
    return estimate_active_customers(sketch_sink.read(spark, SKETCH_SCHEMA))


def read_active_customers(
    spark: SparkSession, sketch_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct active customers in an inclusive date range from the stored daily sketches."""
    sketches = (
        FolderSink(sketch_dir)
        .read(spark, SKETCH_SCHEMA)
        .filter(F.col("risk_day").between(first_day, last_day))
    )
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )
