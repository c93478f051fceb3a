"""Forecast each customer's next risk score.

Consecutive scores are computed from overlapping step tests, so they are strongly autocorrelated. An
autoregressive model with six lags captures this; more lags do not improve it.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch import files
from fallwatch.models.linear import LinearModel
from fallwatch.models.storage import PersistenceMixin, new_model_path
from fallwatch.operators.ordered import recent_values, with_window_measures
from fallwatch.operators.risk import READING_COLUMNS, READING_ORDER, readings
from fallwatch.operators.skew import top_n_per_key
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

MIN_PRIOR_READINGS = 3
HOLD_OUT_FROM = datetime(2025, 6, 1, tzinfo=UTC)

_LAGS = {f"lag_{lag}": lag for lag in range(1, 7)}
# Minimal regularisation to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-6
_GAP_TOLERANCE_FACTOR = 4


@dataclass(frozen=True)
class Forecaster(PersistenceMixin):
    """An AR(6) model (``long``) with an AR(3) fallback (``short``).

    The AR(6) model is more accurate, but outliers affect it more and for longer. The AR(3) prediction is
    therefore used when the two differ by more than ``max_gap``.
    """

    long: LinearModel
    short: LinearModel
    max_gap: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        params = files.read_json(spark, path)
        return cls(
            LinearModel(**params["long"]),
            LinearModel(**params["short"]),
            params["max_gap"],
        )

    def output(self) -> Column:
        long_pred = self.long.output()
        short_pred = self.short.output()
        return F.when(
            F.abs(long_pred - short_pred) <= self.max_gap, long_pred
        ).otherwise(short_pred)


def _fill_missing_lags(lag_features: DataFrame) -> DataFrame:
    """Fill missing lags with the customer's earliest score."""
    lag_names = list(_LAGS)
    return lag_features.withColumns(
        {name: F.coalesce(*reversed(lag_names[:lag])) for name, lag in _LAGS.items()}
    )


def build_forecast_examples(scores: DataFrame) -> DataFrame:
    """Build lag features for readings with at least ``MIN_PRIOR_READINGS`` earlier readings."""
    with_history = with_window_measures(
        scores,
        ["customer"],
        READING_ORDER,
        trail=recent_values(F.col("score"), len(_LAGS) + 1),
    )
    examples = with_history.filter(F.size("trail") > MIN_PRIOR_READINGS)
    lag_columns = (F.get("trail", lag).alias(name) for name, lag in _LAGS.items())
    return materialize(
        _fill_missing_lags(examples.select(*READING_COLUMNS, *lag_columns))
    )


def fit_forecast(examples: DataFrame) -> Forecaster:
    """Fit both models by least squares on untransformed scores. Empty input gives a model that always predicts 0."""
    if examples.isEmpty():
        return Forecaster(LinearModel.constant(0.0), LinearModel.constant(0.0), 0.0)
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    long_model, short_model = (
        LinearModel.fit(
            estimator,
            examples,
            F.col("score"),
            dict.fromkeys(list(_LAGS)[:num_lags], 0.0),
        )
        for num_lags in (len(_LAGS), MIN_PRIOR_READINGS)
    )
    (rms_gap,) = examples.agg(
        F.sqrt(F.avg((long_model.output() - short_model.output()) ** 2))
    ).first()
    return Forecaster(long_model, short_model, _GAP_TOLERANCE_FACTOR * rms_gap)


def forecast(examples: DataFrame, model: Forecaster) -> DataFrame:
    return examples.select(*READING_COLUMNS, model.output().alias("predicted_score"))


def forecast_upcoming(scores: DataFrame, model: Forecaster) -> DataFrame:
    """Return the latest reading time and predicted next score for each customer with enough readings."""
    latest = top_n_per_key(
        scores, ["customer"], [F.desc(name) for name in READING_ORDER], len(_LAGS)
    )
    lag_columns = (
        F.max(F.when(F.col("place") == lag, F.col("score"))).alias(name)
        for name, lag in _LAGS.items()
    )
    lag_features = latest.groupBy("customer").agg(
        F.max("risk_time").alias("last_scored_at"), *lag_columns
    )
    eligible = _fill_missing_lags(
        lag_features.dropna(subset=f"lag_{MIN_PRIOR_READINGS}")
    )
    return eligible.select(
        "customer", "last_scored_at", model.output().alias("predicted_score")
    )


def next_score_forecast(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Train on readings before ``hold_out_from``, save the model, and forecast the holdout set."""
    model_path = model_path or new_model_path(spark, "forecast")
    examples = build_forecast_examples(readings(Dataset(spark, data_dir).risk_events))
    is_holdout = F.col("risk_time") >= hold_out_from
    fit_forecast(examples.filter(~is_holdout)).save(spark, model_path)
    return forecast(examples.filter(is_holdout), Forecaster.load(spark, model_path))


def upcoming_score_forecast(
    spark: SparkSession, data_dir: str, saved_model: str | None = None
) -> DataFrame:
    """Forecast each customer's next score, using a saved model or one trained on all readings."""
    scores = materialize(readings(Dataset(spark, data_dir).risk_events))
    model = (
        Forecaster.load(spark, saved_model)
        if saved_model
        else fit_forecast(build_forecast_examples(scores))
    )
    return forecast_upcoming(scores, model)
