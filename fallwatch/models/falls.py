"""Predict each customer's 30-day fall probability, using follow-up calls as training labels."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import parse_date, utc_date
from fallwatch.functions.people import age_in_years, is_plausible_age
from fallwatch.models.linear import LinearModel, logistic
from fallwatch.models.storage import new_model_path
from fallwatch.operators.changes import CUSTOMER_SET, explode_set_entries
from fallwatch.operators.customers import parse_customer_records, with_customer_fields
from fallwatch.operators.risk import READING_COLUMNS, is_valid_event, with_typed_event
from fallwatch.operators.skew import salted_join
from fallwatch.schemas import MESSAGE_ORDER
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

# The one-month gap prevents leakage: every training period ends before the first prediction.
TRAIN_BEFORE = date(2025, 5, 1)
PREDICT_FROM = date(2025, 6, 1)
FEATURES = ("age", "drift", "volatility")

_MODEL_INPUTS = ("age", "damped_drift", "volatility")
_RIDGE_PENALTY = 0.005
# Number of zero-valued pseudo-observations used to shrink each customer's drift towards 0.
_PRIOR_READINGS = 4


def daily_customer_updates(
    risk_events: DataFrame, store_changes: DataFrame
) -> DataFrame:
    """Return aggregates of new readings and the latest valid birth date, per customer and arrival date."""
    day = utc_date(F.col("msg_time"))
    score = F.col("score").cast("double")
    scores = (
        with_typed_event(risk_events)
        .filter(is_valid_event())
        .groupBy(*READING_COLUMNS)
        .agg(F.min(day).alias("day"))
    )
    scores = scores.groupBy("customer", "day").agg(
        F.count("*").alias("readings"),
        F.sum(score).alias("score_sum"),
        F.sum(F.log1p(F.abs(score))).alias("swing_sum"),
    )
    records = parse_customer_records(store_changes).withColumn(
        "born", parse_date(F.col("birthDay"))
    )
    birthdays = (
        records.filter(is_plausible_age(age_in_years(F.col("born"), day)))
        .groupBy(F.col("email").alias("customer"), day.alias("day"))
        .agg(F.max(F.struct(*MESSAGE_ORDER, "born")).alias("record"))
    )
    return scores.unionByName(birthdays, allowMissingColumns=True)


def _point_in_time_features(
    customer_periods: DataFrame, daily_updates: DataFrame
) -> DataFrame:
    """Compute features for distinct (customer, period_start) pairs from earlier updates; null if unknown.

    Both sides have at most two rows per customer and day, so a high-volume shared account skews this
    join no more than a customer who is active daily.
    """
    prior_updates = customer_periods.join(daily_updates, "customer").filter(
        "day < period_start"
    )
    return prior_updates.groupBy("customer", "period_start").agg(
        age_in_years(F.max("record").born, F.col("period_start")).alias("age"),
        (F.sum("score_sum") / (F.sum("readings") + _PRIOR_READINGS)).alias("drift"),
        (F.sum("swing_sum") / F.sum("readings")).alias("volatility"),
    )


def followup_features(fall_followups: DataFrame, daily_updates: DataFrame) -> DataFrame:
    """Join each follow-up to its customer's features as of ``period_start``."""
    join_keys = ["customer", "period_start"]
    features = _point_in_time_features(
        fall_followups.select(join_keys).distinct(), daily_updates
    )
    return materialize(
        salted_join(
            fall_followups, features, join_keys, ["followup_id"], "left", lanes=2
        )
    )


def _with_damped_drift(features: DataFrame) -> DataFrame:
    """Add asinh-scaled drift (linear near 0, logarithmic in the tails) so outliers do not dominate the fit."""
    return features.withColumn(
        "damped_drift", F.signum("drift") * F.asinh(F.abs("drift"))
    )


def fit_fall_model(followups: DataFrame) -> LinearModel:
    """Fit a logistic regression on labelled follow-ups, or use the smoothed base rate if either class is missing."""
    labelled = _with_damped_drift(followups).dropna(subset="fell")
    stats = labelled.agg(
        F.count_if("fell").alias("falls"),
        F.count_if(~F.col("fell")).alias("others"),
        *(F.zeroifnull(F.avg(name)).alias(name) for name in _MODEL_INPUTS),
    ).first()
    if not stats.falls or not stats.others:
        return LinearModel.constant(math.log((stats.falls + 1) / (stats.others + 1)))
    means = {name: stats[name] for name in _MODEL_INPUTS}
    return LinearModel.fit(
        LogisticRegression(regParam=_RIDGE_PENALTY), labelled, F.col("fell"), means
    )


def with_fall_probability(features: DataFrame, model: LinearModel) -> DataFrame:
    return (
        _with_damped_drift(features)
        .withColumn("fall_probability", logistic(model.output()))
        .drop("damped_drift")
    )


def fall_prediction(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    train_before: date = TRAIN_BEFORE,
    predict_from: date = PREDICT_FROM,
) -> DataFrame:
    """Train on follow-ups before ``train_before``, save the model, and score those from ``predict_from`` onwards."""
    model_path = model_path or new_model_path(spark, "falls")
    dataset = Dataset(spark, data_dir)
    followups = followup_features(
        dataset.fall_followups,
        daily_customer_updates(dataset.risk_events, dataset.store_changes),
    )
    fit_fall_model(followups.filter(F.col("period_start") < train_before)).save(
        spark, model_path
    )
    predictions = with_fall_probability(followups, LinearModel.load(spark, model_path))
    return predictions.filter(F.col("period_start") >= predict_from).select(
        "followup_id", "fell", "fall_probability"
    )


def _registered_emails(store_changes: DataFrame, customer_dump: DataFrame) -> DataFrame:
    """Return the emails of all customer records and customer set members, including duplicates."""
    entries = with_customer_fields(explode_set_entries(store_changes))
    is_customer_record = (F.col("entry_index") == 0) & F.col("birthDay").isNotNull()
    changelog_emails = entries.filter(
        is_customer_record | (F.col("set_name") == CUSTOMER_SET)
    ).select("email")
    return changelog_emails.union(
        with_customer_fields(customer_dump).select("email")
    ).dropna()


def current_fall_risk(
    spark: SparkSession, data_dir: str, saved_model: str | None = None
) -> DataFrame:
    """Return each customer's features and fall probability for the 30 days after the data ends.

    A customer is any email that is registered, appears in the dump or has a reading. Missing features are returned as
    null and mean-imputed for scoring. Uses ``saved_model`` if given, otherwise trains on all labelled follow-ups.
    """
    dataset = Dataset(spark, data_dir)
    daily_updates = materialize(
        daily_customer_updates(dataset.risk_events, dataset.store_changes)
    )
    if saved_model:
        model = LinearModel.load(spark, saved_model)
    else:
        model = fit_fall_model(followup_features(dataset.fall_followups, daily_updates))
    as_of_date = daily_updates.agg(F.date_add(F.max("day"), 1)).scalar()
    customers = daily_updates.select("customer").union(
        _registered_emails(dataset.store_changes, dataset.customer_dump)
    )
    customer_periods = materialize(
        customers.distinct().withColumn("period_start", as_of_date)
    )
    features = customer_periods.join(
        _point_in_time_features(customer_periods, daily_updates),
        ["customer", "period_start"],
        "left",
    )
    return with_fall_probability(
        features.select("customer", "period_start", *FEATURES), model
    )
