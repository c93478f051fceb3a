"""Tests for the research data export and risk cut-off evaluation. All secrets here are dummy test values."""

import hmac
import re
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fallwatch import cli
from fallwatch.functions.pseudonyms import pseudonymise
from fallwatch.plans.cutoffs import risk_cutoff_evaluation
from fallwatch.plans.release import study_release_export
from tests.builders import at, risk, saved, write_dataset
from tests.compare import assert_rows_equal, query_decoded_rows

SECRET = b"made-up secret"


def hidden(email: str, secret: bytes = SECRET) -> str:
    return hmac.new(secret, email.encode(), "sha256").hexdigest()[:32]


@pytest.mark.parametrize(
    "secret", [SECRET, bytes(range(64)), bytes(range(200))], ids=len
)
def test_pseudonym_matches_truncated_hmac_sha256(spark, secret):
    emails = ["a@example.com", "A@example.com", "zoë@example.com", ""]
    df = spark.createDataFrame(
        [(email,) for email in [*emails, None]], "address string"
    )
    expected = [(None,), *((hidden(email, secret),) for email in emails)]
    assert_rows_equal(df.select(pseudonymise(F.col("address"), secret)), expected)


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(F.lit("a@example.com"), b"")


def test_birth_year_is_suppressed_unless_five_participants_share_it(spark, tmp_path):
    birth_years = {"common": "1950", "rare": "1931", "odd": "19x0"}
    changes = [
        saved(f"{cohort}{n}", f"{year}-01-01", at(days=1))
        for cohort, year in birth_years.items()
        for n in range(5)
    ]
    participants = [
        f"{cohort}{n}"
        for cohort in birth_years
        for n in range(4 if cohort == "rare" else 5)
    ]
    history = [
        risk("walk-in", 2.0, at(hours=23)),
        risk("walk-in", 1.0, at(hours=23)),
        risk("walk-in", 0.5, at(days=1)),
    ]
    events = [
        *(risk(customer, 3.0) for customer in participants),
        *history * 2,
        risk("walk-in", "NaN", at(days=-9)),
    ]
    data_dir = write_dataset(
        tmp_path,
        risk_events=events,
        store_changes=[*changes, saved("common0", "1931-01-01")],
    )
    (tmp_path / "secret").write_bytes(SECRET)
    cli_args = [
        "--risk",
        f"{data_dir}/risk_events.parquet",
        "--changes",
        f"{data_dir}/store_changes.parquet",
    ]
    cli_args += ["--secret", f"{tmp_path}/secret", "--output", f"{tmp_path}/release"]
    cli.execute(spark, cli.parse_options(["export-study-release", *cli_args]))

    release_df = spark.read.parquet(f"{tmp_path}/release")
    assert release_df.columns == [
        "participant",
        "birthYear",
        "reading_number",
        "study_day",
        "score",
    ]
    expected = [
        (hidden(customer), "1950" if "common" in customer else None, 1, 0, 3.0)
        for customer in participants
    ]
    expected += [
        (hidden("walk-in"), None, *reading)
        for reading in [(1, 0, 1.0), (2, 0, 2.0), (3, 1, 0.5)]
    ]
    assert_rows_equal(release_df, expected)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_release_matches_python_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = sorted(
        query_decoded_rows("SELECT customer, risk_time, score FROM readings", data_dir)
    )
    birth_years = dict(
        query_decoded_rows("SELECT email, birthYear FROM last_records", data_dir)
    )
    cohort_sizes = Counter(
        birth_years.get(customer, "")
        for customer in {reading[0] for reading in readings}
    )
    expected = []
    for customer, customer_readings in groupby(
        readings, key=lambda reading: reading[0]
    ):
        history = list(customer_readings)
        year = birth_years.get(customer, "")
        released_year = (
            year if re.fullmatch("[0-9]{4}", year) and cohort_sizes[year] >= 5 else None
        )
        for reading_number, (_, risk_time, score) in enumerate(history, 1):
            expected.append(
                (
                    hidden(customer),
                    released_year,
                    reading_number,
                    (risk_time.date() - history[0][1].date()).days,
                    score,
                )
            )
    assert_rows_equal(study_release_export(spark, data_dir, SECRET), expected)


def calls(*outcomes: tuple[str | None, int, bool | None]) -> list[dict]:
    return [
        {
            "followup_id": followup_id,
            "customer": customer,
            "period_start": at(days=day).date(),
            "fell": fell,
        }
        for followup_id, (customer, day, fell) in enumerate(outcomes)
    ]


def test_cutoff_evaluation_uses_latest_score_before_each_followup_period(
    spark, tmp_path
):
    before_period = at(days=1) - timedelta(milliseconds=1)
    events = [
        risk("a", 9.0),
        risk("a", 1.0, before_period),
        risk("a", 3.0, before_period, at(days=50)),
        risk("a", 2.0, at(days=1)),
    ]
    events += [risk("b", 2.0), risk("b", "Infinity", before_period), risk("c", -1.0)]
    included_cases = [
        ("a", 1, True),
        ("a", 2, True),
        ("b", 1, False),
        ("c", 1, False),
        ("c", 1, True),
    ]
    excluded_cases = [("a", 0, True), ("A", 1, True), ("b", 1, None), (None, 1, False)]
    data_dir = write_dataset(
        tmp_path,
        risk_events=events,
        fall_followups=calls(*included_cases, *excluded_cases),
    )
    roc_curve = [
        (-1.0, 3, 0, 2, 0, 1.0, 0.0),
        (2.0, 2, 1, 1, 1, 2 / 3, 0.5),
        (3.0, 1, 2, 0, 2, 1 / 3, 1.0),
    ]
    assert_rows_equal(
        risk_cutoff_evaluation(spark, data_dir),
        [(*point, 4 / 6) for point in roc_curve],
    )


def test_metrics_are_null_when_denominator_is_zero(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, risk_events=[risk("a", 1.0)], fall_followups=calls(("a", 1, True))
    )
    assert_rows_equal(
        risk_cutoff_evaluation(spark, data_dir), [(1.0, 1, 0, 0, 0, 1.0, None, None)]
    )
