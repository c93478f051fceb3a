"""Tests for backfilling missed customers and purging closed accounts."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from fallwatch import cli
from fallwatch.operators.customers import parse_customer_records
from fallwatch.plans import purge
from fallwatch.plans.catchup import customer_catchup_publish
from fallwatch.schemas import MESSAGE_ID
from fallwatch.sources.dataset import DUMP_TIME, Dataset
from tests.builders import (
    add_file,
    make_addition,
    as_bytes,
    at,
    b64,
    make_df,
    person,
    record,
    make_removal,
    risk,
    saved,
    make_step_test,
    write_dataset,
)
from tests.compare import assert_rows_equal, to_sorted_tuples

DUMPED_AT = datetime(2025, 5, 1)
JUST_BEFORE_DUMP = DUMPED_AT - timedelta(microseconds=1)


def listed(member: dict | str, score: float = 0.0) -> dict:
    return {"member_text": as_bytes(member).decode(), "set_score": score}


def test_catchup_message_matches_connector_serialization(spark, tmp_path):
    scores = {
        "0.0": 0.0,
        "-1.5": -1.5,
        "1.0E10": 1e10,
        "2.0E23": 2e23,
        "1.2345678901E-7": 1.2345678901e-7,
    }
    scores |= {
        '"NaN"': float("nan"),
        '"-Infinity"': float("-inf"),
        "0.30000000000000004": 0.1 + 0.2,
    }
    members = {
        score_json: person(f"{n}@example.com", name="Zoë " * 40)
        for n, score_json in enumerate(scores)
    }
    data_dir = write_dataset(
        tmp_path,
        customer_dump=[
            listed(members[score_json], scores[score_json]) for score_json in scores
        ],
    )

    def build_message(score_json: str) -> str:
        entries = f'[{{"element":"{b64(members[score_json])}","score":{score_json}}}]'
        common_fields = (
            '"key":"Q3VzdG9tZXI=","existType":"NONE","ch":false,"incr":false'
        )
        return f'{{{common_fields},"zSetEntries":{entries},"zsetEntries":{entries}}}'

    assert_rows_equal(
        customer_catchup_publish(spark, data_dir),
        [
            (members[score_json]["email"], build_message(score_json))
            for score_json in scores
        ],
    )


def test_catchup_publishes_one_record_per_missed_email_and_is_idempotent(
    spark, tmp_path
):
    older = person("edited", "1940-01-01")
    newer = person("edited", "1941-01-01")
    dump = [
        older,
        newer,
        person("twice", "1930-01-01"),
        person("twice", "1931-01-01"),
        person("undated", None),
        "text",
    ]
    dump += map(person, ["known", "Known", "", "gone", "back", "elsewhere"])
    changes = [
        saved("known", "1960-01-01"),
        record(make_removal(newer, person("gone")), DUMPED_AT),
        record(make_removal(person("back")), JUST_BEFORE_DUMP),
        record(make_removal(person("elsewhere"), out_of="Staff"), DUMPED_AT),
    ]
    data_dir = write_dataset(
        tmp_path, customer_dump=map(listed, dump), store_changes=changes
    )
    topic = f"{data_dir}/store_changes.parquet"
    args = [
        "--customer-dump",
        f"{data_dir}/customer_dump.parquet",
        "--changes",
        topic,
        "--target",
        topic,
    ]
    for _ in range(2):
        cli.execute(
            spark,
            cli.parse_options(
                ["publish-missed-customers", *args, "--dump-time", "2025-05-01"]
            ),
        )

    updated_changes_df = Dataset(spark, data_dir).store_changes
    default_year_rows = [
        (email, "1950") for email in ("Known", "", "back", "elsewhere")
    ]
    expected = [
        ("known", "1960"),
        ("edited", "1940"),
        ("twice", "1931"),
        *default_year_rows,
    ]
    assert_rows_equal(
        parse_customer_records(updated_changes_df).select("email", "birthYear"),
        expected,
    )
    assert (
        updated_changes_df.count()
        == updated_changes_df.select(*MESSAGE_ID).dropna().distinct().count()
        == len(changes) + 6
    )


@pytest.fixture
def kept() -> dict[str, list[dict]]:
    retained_customers = ["edited", "relisted", "rejoined", "staff", "", None]
    return {
        "risk_events": [
            *(risk(customer, 1.0) for customer in retained_customers),
            record(None),
            record(b"\xff", key=b"\xfe"),
        ]
        * 2,
        "step_tests": [make_step_test(customer, 30) for customer in retained_customers],
        "fall_followups": [
            {
                "followup_id": 1,
                "customer": None,
                "period_start": date(2025, 4, 1),
                "fell": None,
            }
        ],
    }


@pytest.fixture
def closing_dir(tmp_path, kept) -> str:
    changes = [
        record(make_removal(person(" ÄNNE ")), at(days=1)),
        record(make_removal(person("änne", "1940-01-01")), at(days=2)),
        record(make_removal(person("bo")), DUMPED_AT),
        record(
            make_addition(
                person("other"), person("brief"), members=[b64(person("brief"))]
            ),
            at(days=3),
        ),
        record(
            make_removal(person("edited"), person("rejoined"), person(" ")), at(days=1)
        ),
        saved("Edited", "1951-01-01"),
        saved("rejoined", sent=at(days=2)),
        record(make_removal(person("relisted")), JUST_BEFORE_DUMP),
        record(make_removal(person("staff"), out_of="Staff")),
    ]
    events = [risk("Änne ", 1.0)] * 2 + [
        record({"customer": "änne"}, key="bo"),
        record({"customer": "edited"}, key=" BO"),
        record(json.dumps({"customer": "edited"})[:-3], key="bo"),
    ]
    followup = {
        "followup_id": 2,
        "customer": "ÄNNE",
        "period_start": date(2025, 6, 1),
        "fell": True,
    }
    return write_dataset(
        tmp_path / "data",
        store_changes=changes,
        customer_dump=[listed(person("bo")), listed(person("relisted"))],
        risk_events=[*kept["risk_events"], *events],
        step_tests=[*kept["step_tests"], *[make_step_test("Bo", 30)] * 2],
        fall_followups=[*kept["fall_followups"], followup],
    )


def test_purge_removes_only_closed_account_rows_and_is_idempotent(
    spark, tmp_path, closing_dir, kept
):
    output_dir = str(tmp_path / "purged")

    def run_purge() -> dict[Path, int]:
        args = [
            "purge-closed-accounts",
            "--data-dir",
            closing_dir,
            "--output",
            output_dir,
            "--dump-time",
            "2025-05-01",
        ]
        cli.execute(spark, cli.parse_options(args))
        return {file: file.stat().st_mtime_ns for file in Path(output_dir).rglob("*")}

    initial_mtimes = run_purge()
    expected_receipts = [
        ("änne", at(days=2), 3, 0, 1),
        ("bo", DUMPED_AT, 2, 2, 0),
        ("brief", at(days=3), 0, 0, 0),
    ]
    assert_rows_equal(purge.read_receipts(spark, output_dir), expected_receipts)
    for table, rows in kept.items():
        assert to_sorted_tuples(
            spark.read.parquet(f"{output_dir}/{table}.parquet")
        ) == to_sorted_tuples(make_df(spark, rows, table))
    assert run_purge() == initial_mtimes

    add_file(Path(closing_dir, "risk_events.parquet"), [risk("newcomer", 1.0)])
    with pytest.raises(ValueError, match="already holds other rows"):
        run_purge()


def test_purge_writes_no_receipts_on_row_count_mismatch(
    spark, tmp_path, closing_dir, monkeypatch
):
    write_once = purge.write_once
    monkeypatch.setattr(
        purge, "write_once", lambda df, *args: write_once(df.limit(1), *args)
    )
    with pytest.raises(RuntimeError, match="lacks 20 rows, but the receipts count 5"):
        purge.purge_closed_accounts(
            spark, closing_dir, str(tmp_path / "purged"), DUMP_TIME
        )
    assert not (tmp_path / "purged" / "receipts.parquet").exists()
