"""Detect step tests whose timings suggest a stumble or a mis-click.

Each test is described by rhythm features that are independent of pace, since walking slowly is not an
anomaly. A multivariate Gaussian is fitted to the features of the valid tests, and a test's anomaly score
is its Mahalanobis distance from that distribution.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.arrays import array_median
from fallwatch.models.storage import PersistenceMixin, new_model_path
from fallwatch.operators.ordered import running_count, with_window_measures
from fallwatch.operators.step_tests import timing_status
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

# Maps each feature to the finding reported when it has the highest z-score.
FINDINGS = {
    "long_step": "stumble",
    "short_step": "mis_click",
    "jitter": "irregular",
    "limp": "irregular",
}
# Square root of the 0.999 chi-squared quantile with 4 degrees of freedom; 0.1% of normal tests exceed it.
ANOMALY_THRESHOLD = 4.3

# Timings are recorded manually, so relative differences below this are measurement noise.
_RESOLUTION = 0.01


def rhythm_measures(step_tests: DataFrame) -> DataFrame:
    """Return deduplicated completed tests with their timing status and rhythm features.

    Steps are compared on a log scale with the median step of the same foot. ``jitter`` is the median absolute
    deviation, ``long_step`` and ``short_step`` are the extremes relative to it, and ``limp`` is the
    difference between the feet. Log and square-root transforms make the features approximately normal.
    """
    tests = step_tests.withColumn("status", timing_status()).filter(
        "status != 'unfinished'"
    )
    tests = tests.withColumn(
        "steps", F.transform("step_ms", lambda step: F.log(F.greatest(step, F.lit(1))))
    )

    def median_step(foot: int) -> Column:
        return array_median(F.filter("steps", lambda _, index: index % 2 == foot))

    tests = tests.withColumn("feet", F.array(median_step(0), median_step(1)))
    tests = tests.withColumn(
        "offsets",
        F.transform("steps", lambda step, index: step - F.get("feet", index % 2)),
    )
    tests = tests.withColumn(
        "usual", array_median(F.transform("offsets", F.abs)) + _RESOLUTION
    )
    features = tests.selectExpr(
        "test_id",
        "customer",
        "status",
        "log1p(array_max(offsets) / usual) AS long_step",
        "log1p(-array_min(offsets) / usual) AS short_step",
        "ln(usual) AS jitter",
        "sqrt(abs(feet[0] - feet[1])) AS limp",
    )
    return materialize(features.distinct())


@dataclass(frozen=True)
class RhythmModel(PersistenceMixin):
    """The mean and covariance of the rhythm features of normal tests."""

    mean: list[float]
    covariance: list[list[float]]

    def distance(self) -> Column:
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        centred = [F.col(name) - mean for name, mean in zip(FINDINGS, self.mean)]
        return F.sqrt(
            sum(
                sum(feature * weight for feature, weight in zip(centred, row)) ** 2
                for row in whitening
            )
        )

    def likely_cause(self) -> Column:
        z_scores = (
            F.struct(
                (
                    (F.col(name) - self.mean[index])
                    / self.covariance[index][index] ** 0.5
                ).alias("excess"),
                F.lit(finding).alias("finding"),
            )
            for index, (name, finding) in enumerate(FINDINGS.items())
        )
        top_feature = F.greatest(*z_scores)
        return F.when(
            top_feature.excess > ANOMALY_THRESHOLD / 2, top_feature.finding
        ).otherwise("irregular")


def _fit_gaussian(tests: DataFrame) -> RhythmModel:
    mean, covariance = tests.agg(
        F.array(*(F.zeroifnull(F.avg(name)) for name in FINDINGS)),
        F.array(
            *(
                F.zeroifnull(F.covar_pop(row, column))
                for row in FINDINGS
                for column in FINDINGS
            )
        ),
    ).first()
    dim = len(FINDINGS)
    return RhythmModel(
        mean,
        (np.reshape(covariance, (dim, dim)) + np.eye(dim) * _RESOLUTION**2).tolist(),
    )


def fit_rhythm(tests: DataFrame, num_refits: int = 2) -> RhythmModel:
    """Fit a Gaussian to the valid tests, then refit without outliers so they do not inflate the covariance."""
    valid_tests = tests.filter("status = 'ok'")
    model = _fit_gaussian(valid_tests)
    for _ in range(num_refits):
        model = _fit_gaussian(valid_tests.filter(model.distance() <= ANOMALY_THRESHOLD))
    return model


def rank_anomalies(tests: DataFrame, model: RhythmModel) -> DataFrame:
    """Return each test's anomaly score, rank (most anomalous first) and finding.

    Impossible or extra steps count as a mis-click regardless of rhythm, so they raise the score above the threshold.
    """
    has_bad_steps = F.col("status") == "bad_steps"
    scored = tests.withColumn(
        "anomaly_score",
        F.hypot(model.distance(), has_bad_steps.cast("int") * ANOMALY_THRESHOLD),
    )
    finding = (
        F.when(has_bad_steps, "mis_click")
        .when(F.col("anomaly_score") > ANOMALY_THRESHOLD, model.likely_cause())
        .otherwise("normal")
    )
    findings = scored.select(
        "test_id", "customer", "anomaly_score", finding.alias("finding")
    )
    ranked = with_window_measures(
        findings,
        [],
        ["anomaly_score", "test_id"],
        anomaly_rank=running_count(backwards=True),
    )
    return ranked.select(
        "test_id", "customer", "anomaly_score", "anomaly_rank", "finding"
    )


def step_test_anomaly_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the rhythm model, then rank all completed tests by anomaly score."""
    model_path = model_path or new_model_path(spark, "rhythm")
    tests = rhythm_measures(Dataset(spark, data_dir).step_tests)
    fit_rhythm(tests).save(spark, model_path)
    return rank_anomalies(tests, RhythmModel.load(spark, model_path))
