"""Score statistics by age and birth year, for the balance study and the risk graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import format_month, parse_date, utc_date
from fallwatch.functions.people import is_plausible_age
from fallwatch.operators.customers import get_latest_customers
from fallwatch.operators.enrichment import join_latest_record
from fallwatch.operators.ordered import running_sum, with_window_measures, total
from fallwatch.operators.risk import (
    READING_COLUMNS,
    READING_ORDER,
    readings,
    parse_valid_events,
)
from fallwatch.operators.skew import top_n_per_key, last_per_key, salted_join
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
POINTS_PER_YEAR = 200

# The quantile sketch's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def _with_age_band(df: DataFrame, store_changes: DataFrame, date_col: str) -> DataFrame:
    """Add the 10-year age band as of the year of ``date_col``, or 'unknown'. Input must not be skewed by customer."""
    age = F.year(date_col) - F.year(parse_date(F.col("birthDay")))
    age_band = F.when(is_plausible_age(age), (age - age % 10).cast("string")).otherwise(
        "unknown"
    )
    birthdays = get_latest_customers(store_changes, ["birthDay"])
    return df.join(birthdays, F.col("customer") == F.col("email"), "left").withColumn(
        "age_band", age_band
    )


def scores_by_age_and_month(scores: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Compute reading count, customer count and mean score per age band and month, with subtotals marked 'all'."""
    # Pre-aggregate to one row per customer and month so large accounts cannot skew the join.
    monthly = scores.groupBy(
        "customer", F.trunc(utc_date(F.col("risk_time")), "month").alias("month")
    )
    monthly = monthly.agg(
        F.count("*").alias("readings"), F.sum("score").alias("score_sum")
    )
    return (
        _with_age_band(monthly, store_changes, "month")
        .withColumn("risk_month", format_month(F.col("month")))
        .cube("age_band", "risk_month")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("customer").alias("customers"),
            (F.sum("score_sum") / F.sum("readings")).alias("mean_score"),
        )
        .fillna("all", ["age_band", "risk_month"])
    )


def compute_peer_percentiles(
    risk_events: DataFrame, store_changes: DataFrame
) -> DataFrame:
    """Return each customer's latest score and the fraction of latest scores at or below it for their birth year."""
    latest_scores = last_per_key(
        parse_valid_events(risk_events), ["customer"], READING_ORDER
    )
    birth_years = get_latest_customers(store_changes, ["birthYear"]).withColumnRenamed(
        "email", "customer"
    )
    customer_scores = materialize(
        latest_scores.join(birth_years, "customer").select(
            "customer", "birthYear", "score"
        )
    )
    counts = customer_scores.groupBy("birthYear", "score").agg(
        F.count("*").alias("tied")
    )
    counts = with_window_measures(
        counts,
        ["birthYear"],
        ["score"],
        at_most=running_sum(F.col("tied")),
        peers=total(F.col("tied")),
    )
    ranked = salted_join(customer_scores, counts, ["birthYear", "score"], ["customer"])
    return ranked.select(
        *customer_scores.columns,
        "peers",
        (F.col("at_most") / F.col("peers")).alias("peer_share"),
    )


def compute_fall_rates(
    fall_followups: DataFrame, store_changes: DataFrame
) -> DataFrame:
    """Compute follow-up calls, answers, falls and fall rate per age band at the start of the follow-up period."""
    yearly_counts = fall_followups.groupBy(
        "customer", F.trunc("period_start", "year").alias("year")
    ).agg(
        F.count("*").alias("calls"),
        F.count("fell").alias("answered"),
        F.count_if("fell").alias("falls"),
    )
    by_age_band = _with_age_band(yearly_counts, store_changes, "year").groupBy(
        "age_band"
    )
    counts = by_age_band.agg(
        *(F.sum(name).alias(name) for name in ("calls", "answered", "falls"))
    )
    return counts.withColumn("fall_rate", F.try_divide("falls", "answered"))


def estimate_score_quantiles(scores: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Estimate score quantiles per birth year by merging per-partition sketches."""
    estimates = F.percentile_approx(
        "score", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_latest_record(scores, store_changes, ["birthYear"])
        .groupBy("birthYear")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def sample_graph_points(
    scores: DataFrame, store_changes: DataFrame, points_per_year: int = POINTS_PER_YEAR
) -> DataFrame:
    """Sample readings uniformly per birth year, taking the lowest hashes so the result is independent of row order."""
    hash_order = [F.xxhash64(*READING_COLUMNS), *map(F.col, READING_COLUMNS)]
    sampled = top_n_per_key(
        join_latest_record(scores, store_changes, ["birthYear"]),
        ["birthYear"],
        hash_order,
        points_per_year,
    )
    return sampled.select(*READING_COLUMNS, "birthYear")


def risk_by_age_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk scores by 10-year age band and month, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return scores_by_age_and_month(readings(dataset.risk_events), dataset.store_changes)


def fall_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reported fall rate per 10-year age band, for comparison with risk scores."""
    dataset = Dataset(spark, data_dir)
    return compute_fall_rates(dataset.fall_followups, dataset.store_changes)


def peer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile of each customer's latest score among customers born in the same year."""
    dataset = Dataset(spark, data_dir)
    return compute_peer_percentiles(dataset.risk_events, dataset.store_changes)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per birth year for the bands on the risk graph."""
    dataset = Dataset(spark, data_dir)
    return estimate_score_quantiles(
        readings(dataset.risk_events), dataset.store_changes
    )


def graph_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of at most 200 scores per birth year, small enough to plot on the risk graph."""
    dataset = Dataset(spark, data_dir)
    return sample_graph_points(readings(dataset.risk_events), dataset.store_changes)
