"""Per-customer score history: summary statistics, trends and outliers."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import (
    SECONDS_PER_DAY,
    format_month,
    period_index,
    seconds_between,
    add_duration,
    utc_date,
)
from fallwatch.operators.ordered import (
    exact_median,
    recent_values,
    running_count,
    running_sum,
    with_window_measures,
)
from fallwatch.operators.risk import READING_COLUMNS, READING_ORDER, readings
from fallwatch.operators.skew import top_n_per_key, salted_join
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

SMOOTHING_WINDOW = timedelta(hours=720)
CALL_LIST_LENGTH = 100
CALL_LIST_MIN_READINGS = 4
OUTLIER_MIN_READINGS = 10
OUTLIER_MAD_THRESHOLD = 5

# The slope is independent of the origin, but a recent origin preserves more floating-point precision.
_TIME_ORIGIN = datetime(2025, 1, 1, tzinfo=UTC)


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Compute the time range, summary statistics and least-squares slope of each customer's readings."""
    days_since_origin = (
        seconds_between(F.lit(_TIME_ORIGIN), F.col("risk_time")) / SECONDS_PER_DAY
    )
    summaries = scores.groupBy("customer").agg(
        F.count("*").alias("readings"),
        F.min("risk_time").alias("first_time"),
        F.max("risk_time").alias("last_time"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.stddev_samp("score").alias("stddev_score"),
        F.regr_slope("score", days_since_origin).alias("slope_per_day"),
    )
    slope = F.when(F.col("min_score") == F.col("max_score"), 0.0).otherwise(
        F.col("slope_per_day")
    )
    return summaries.withColumn(
        "slope_per_day", F.when(F.col("first_time") < F.col("last_time"), slope)
    )


def with_rolling_mean(
    scores: DataFrame, window_size: timedelta, output_col: str
) -> DataFrame:
    """Add each customer's mean score over a trailing window of ``window_size``, inclusive at both ends.

    Time is bucketed into periods of ``window_size``, and each reading gets a copy shifted one period later. A
    trailing window then consists of the period's original rows up to the current time plus its shifted rows from
    then on. Two running sums avoid subtraction, so an extreme score causes no precision loss once outside the window.
    """
    risk_time = F.col("risk_time")
    is_shifted = F.col("_echo")
    exploded = scores.withColumn("_echo", F.explode(F.lit([False, True])))
    exploded = exploded.withColumn(
        "_at",
        F.when(is_shifted, add_duration(risk_time, window_size)).otherwise(risk_time),
    )
    original_score, shifted_score = (
        F.when(condition, F.col("score")) for condition in (~is_shifted, is_shifted)
    )
    running_sums = with_window_measures(
        exploded.withColumn("_period", period_index(F.col("_at"), window_size)),
        ["customer", "_period"],
        ["_at"],
        own_sum=running_sum(original_score),
        own_count=running_sum((~is_shifted).cast("int")),
        echo_sum=running_sum(shifted_score, backwards=True),
        echo_count=running_sum(is_shifted.cast("int"), backwards=True),
    )
    mean = F.expr("(own_sum + zeroifnull(echo_sum)) / (own_count + echo_count)")
    return running_sums.filter(~is_shifted).select(
        *scores.columns, mean.alias(output_col)
    )


def compute_score_changes(scores: DataFrame) -> DataFrame:
    """Return each reading with its sequence number, change from the previous reading and 30-day rolling mean."""
    windowed = with_window_measures(
        with_rolling_mean(scores, SMOOTHING_WINDOW, "mean_30_days"),
        ["customer"],
        READING_ORDER,
        reading_number=running_count(),
        last_two=recent_values(F.struct(*READING_ORDER), 2),
    )
    previous = F.get("last_two", 1)
    return windowed.select(
        *READING_COLUMNS,
        "reading_number",
        (F.col("score").cast("double") - previous.score).alias("score_change"),
        seconds_between(previous.risk_time, F.col("risk_time")).alias("seconds_since"),
        "mean_30_days",
    )


def build_monthly_call_lists(
    scores: DataFrame, top_n: int = CALL_LIST_LENGTH
) -> DataFrame:
    """Return each month's ``top_n`` customers by mean score, among those with enough readings that month."""
    by_customer_month = scores.groupBy(
        format_month(utc_date(F.col("risk_time"))).alias("risk_month"), "customer"
    )
    monthly_stats = by_customer_month.agg(
        F.count("*").alias("readings"), F.avg("score").alias("mean_score")
    )
    eligible = monthly_stats.filter(F.col("readings") >= CALL_LIST_MIN_READINGS)
    top_customers = top_n_per_key(
        eligible, ["risk_month"], [F.desc("mean_score"), F.asc("customer")], top_n
    )
    return top_customers.select(
        "risk_month", "place", "customer", "readings", "mean_score"
    )


def find_score_outliers(scores: DataFrame) -> DataFrame:
    """Find each customer's outlier readings using the median absolute deviation (MAD)."""
    scores = materialize(scores)
    abs_deviation = F.abs(F.col("score") - F.col("median_score"))

    def join_to_scores(medians: DataFrame, output_col: str) -> DataFrame:
        return salted_join(
            scores,
            medians.withColumnRenamed("median", output_col),
            ["customer"],
            READING_ORDER,
        )

    median_scores = exact_median(scores, ["customer"], "score").filter(
        F.col("count") >= OUTLIER_MIN_READINGS
    )
    deviations = join_to_scores(median_scores, "median_score").withColumn(
        "deviation", abs_deviation
    )
    mad_stats = exact_median(
        deviations, ["customer", "median_score"], "deviation"
    ).filter("median > 0")
    is_outlier = abs_deviation > OUTLIER_MAD_THRESHOLD * F.col("median_deviation")
    return (
        join_to_scores(mad_stats, "median_deviation")
        .filter(is_outlier)
        .select(*READING_COLUMNS, "median_score", "median_deviation")
    )


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's score history in one row."""
    return summarize_scores(readings(Dataset(spark, data_dir).risk_events))


def risk_score_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score with its change and rolling mean, for the per-customer risk chart."""
    return compute_score_changes(readings(Dataset(spark, data_dir).risk_events))


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 100 customers by mean score, as a call list for carers."""
    return build_monthly_call_lists(readings(Dataset(spark, data_dir).risk_events))


def risk_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores far outside a customer's usual range, such as those caused by a timer left running."""
    return find_score_outliers(readings(Dataset(spark, data_dir).risk_events))
