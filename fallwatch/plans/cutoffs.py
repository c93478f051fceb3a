"""Evaluate how well the application's risk score predicts reported falls at every possible alert cutoff."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.functions.clock import utc_date
from fallwatch.operators.ordered import running_sum, with_window_measures, total
from fallwatch.operators.risk import READING_ORDER, parse_valid_events
from fallwatch.sources.dataset import Dataset


def count_outcomes_by_score(
    risk_events: DataFrame, fall_followups: DataFrame
) -> DataFrame:
    """Count answered follow-ups by the customer's latest score before the follow-up period started.

    Returns (cutoff, falls, others). Follow-ups without an earlier reading are dropped. Readings and follow-ups are
    pre-aggregated to one row per customer and day, so shared accounts do not skew the window partitions.
    """
    next_day = F.date_add(utc_date(F.col("risk_time")), 1).alias("day")
    scores = parse_valid_events(risk_events).select(
        "customer", next_day, F.struct(*READING_ORDER).alias("reading")
    )
    followups = fall_followups.select(
        "customer", F.col("period_start").alias("day"), "fell"
    ).dropna()
    daily = scores.unionByName(followups, allowMissingColumns=True).groupBy(
        "customer", "day"
    )
    daily = daily.agg(
        F.max("reading").alias("reading"),
        F.count_if("fell").alias("falls"),
        F.count_if(~F.col("fell")).alias("others"),
    )
    latest_reading = F.max("reading").over(
        Window.partitionBy("customer").orderBy("day")
    )
    cases = daily.withColumn("cutoff", latest_reading["score"]).filter(
        "cutoff IS NOT NULL AND falls + others > 0"
    )
    return cases.groupBy("cutoff").agg(
        F.sum("falls").alias("falls"), F.sum("others").alias("others")
    )


def compute_roc_curve(outcomes: DataFrame) -> DataFrame:
    """Compute the confusion matrix, sensitivity and specificity at each cutoff, plus the area under the ROC curve.

    Cases scoring at or above the cutoff are predicted positive. ``auc`` is the probability that a case with a fall
    scores higher than one without, with ties counting half. It is derived from cumulative counts to avoid a
    pairwise comparison. Rates with a zero denominator are null.
    """
    positives = F.col("falls")
    negatives = F.col("others")
    curve = with_window_measures(
        outcomes,
        [],
        ["cutoff"],
        caught_falls=running_sum(positives, backwards=True),
        false_alarms=running_sum(negatives, backwards=True),
        all_falls=total(positives),
        all_others=total(negatives),
    ).withColumn("true_clears", F.col("all_others") - F.col("false_alarms"))
    negative_fraction_below = F.try_divide(
        F.col("true_clears") + negatives / 2, "all_others"
    )
    auc = curve.agg(
        F.try_divide(F.sum(positives * negative_fraction_below), F.sum(positives))
    ).scalar()
    return curve.select(
        "cutoff",
        "caught_falls",
        (F.col("all_falls") - F.col("caught_falls")).alias("missed_falls"),
        "false_alarms",
        "true_clears",
        F.try_divide("caught_falls", "all_falls").alias("sensitivity"),
        F.try_divide("true_clears", "all_others").alias("specificity"),
        auc.alias("auc"),
    )


def risk_cutoff_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correctly predicted falls and false alarms at every possible alert cutoff."""
    dataset = Dataset(spark, data_dir)
    return compute_roc_curve(
        count_outcomes_by_score(dataset.risk_events, dataset.fall_followups)
    )
