"""Builders for small input tables. All people, addresses and malformed payloads in the tests are synthetic."""

import base64
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2025, 3, 3)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": pa.string(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_time": _TIMESTAMP_TYPE,
        "msg_time_type": pa.int32(),
    }
)
SCHEMAS = {
    "risk_events": _RECORD_SCHEMA,
    "store_changes": _RECORD_SCHEMA,
    "customer_dump": pa.schema({"member_text": pa.string(), "set_score": pa.float64()}),
    "step_tests": pa.schema(
        {
            "test_id": pa.int64(),
            "customer": pa.string(),
            "assessor_id": pa.int64(),
            "started_at": _TIMESTAMP_TYPE,
            "stopped_at": _TIMESTAMP_TYPE,
            "step_ms": pa.list_(pa.int32()),
            "uploaded_at": _TIMESTAMP_TYPE,
        }
    ),
    "fall_followups": pa.schema(
        {
            "followup_id": pa.int64(),
            "customer": pa.string(),
            "period_start": pa.date32(),
            "fell": pa.bool_(),
        }
    ),
}

_id_counter = count(1)


def at(**delta: float) -> datetime:
    """Return a naive UTC datetime at the given offset from ``START``, a Monday at midnight."""
    return START + timedelta(**delta)


def as_bytes(payload: dict | list | str | bytes | None) -> bytes | None:
    if isinstance(payload, dict | list):
        payload = json.dumps(payload, ensure_ascii=False, separators=(",", ":"))
    return payload.encode() if isinstance(payload, str) else payload


def b64(payload: dict | list | str | bytes) -> str:
    return base64.b64encode(as_bytes(payload)).decode()


def record(
    payload,
    sent: datetime = START,
    *,
    offset: int | None = None,
    partition: int = 0,
    key=None,
) -> dict:
    return {
        "key": as_bytes(key),
        "value": as_bytes(payload),
        "topic": "test",
        "msg_partition": partition,
        "msg_offset": next(_id_counter) if offset is None else offset,
        "msg_time": sent,
        "msg_time_type": 0,
    }


def risk(
    customer: str | None,
    score,
    risk_time: datetime = START,
    sent: datetime | None = None,
    **record_kwargs,
) -> dict:
    payload = {
        "customer": customer,
        "score": score,
        "riskDate": risk_time.isoformat(timespec="milliseconds") + "Z",
    }
    return record(payload, sent or risk_time, key=customer, **record_kwargs)


def person(
    email: str | None,
    birthday: str | None = "1950-06-15",
    phone="5550100200",
    name="Ada Example",
) -> dict:
    return {"customerName": name, "email": email, "phone": phone, "birthDay": birthday}


def make_addition(*members, to: str = "Customer", score=0.0, **overrides) -> dict:
    entries = [{"element": b64(member), "score": score} for member in members]
    return {
        "key": b64(to),
        "existType": "NONE",
        "ch": False,
        "incr": False,
        "zSetEntries": entries,
        **overrides,
    }


def make_removal(*members, out_of: str = "Customer") -> dict:
    return {"key": b64(out_of), "members": [b64(member) for member in members]}


def saved(
    email: str,
    birthday: str | None = "1950-06-15",
    sent: datetime = START,
    **person_kwargs,
) -> dict:
    """Build a change record that adds one customer."""
    return record(make_addition(person(email, birthday, **person_kwargs)), sent)


def make_step_test(
    customer,
    duration_seconds: float | None,
    started_at: datetime = START,
    *,
    steps=(1000,) * 30,
    assessor=1,
) -> dict:
    return {
        "test_id": next(_id_counter),
        "customer": customer,
        "assessor_id": assessor,
        "started_at": started_at,
        "stopped_at": (
            None
            if duration_seconds is None
            else started_at + timedelta(seconds=duration_seconds)
        ),
        "step_ms": steps,
        "uploaded_at": started_at,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "risk_events"
) -> DataFrame:
    """Create a DataFrame with the given table's schema. Defaults to the schema shared by both topics."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def add_file(folder: Path, rows: Iterable[dict], table: str = "risk_events") -> None:
    """Add a Parquet file to a table atomically, so that a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    staging_file = folder / "_draft"
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), staging_file)
    staging_file.rename(folder / f"part-{next(_id_counter)}.parquet")


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to a data directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_file(folder / f"{table}.parquet", tables.get(table, ()), table)
    return str(folder)


def delete_last_commit(checkpoint: str) -> None:
    """Delete a checkpoint's last commit to simulate a crash right after the job wrote its last output."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()
