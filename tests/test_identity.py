"""Tests for identity resolution reports that recover records missed by an exact join on email."""

import math

from fallwatch.plans.identity import person_risk_summary
from fallwatch.plans.join_audits import record_key_recovery
from tests.builders import at, record, risk, saved, write_dataset
from tests.compare import assert_rows_equal


def test_non_finite_scores_are_recovered_by_record_key(spark, tmp_path):
    events = [
        record({"customer": "typo", "score": score}, key="a")
        for score in ("NaN", "Infinity", None, 1.0)
    ]
    recovered_df = record_key_recovery(
        spark, write_dataset(tmp_path, risk_events=events, store_changes=[saved("a")])
    )
    assert_rows_equal(
        recovered_df.select("email", "score"),
        [("a", math.nan), ("a", math.inf), ("a", 1.0)],
    )


def test_person_summary_merges_email_variants_and_deduplicates_readings(
    spark, tmp_path
):
    events = [
        risk("Old", 1),
        risk("new", 1),
        risk(" OLD ", 4, at(days=1)),
        risk("Other", 2),
        risk("other ", 6),
    ]
    data_dir = write_dataset(
        tmp_path, risk_events=events, store_changes=[saved("Old"), saved("new")]
    )
    expected = [("Old", 3, 2, at(), at(days=1), 2.5), ("other", 2, 2, at(), at(), 4.0)]
    assert_rows_equal(person_risk_summary(spark, data_dir), expected)
