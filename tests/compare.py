"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import json
import math
import re
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fallwatch.crosscheck import with_decoded_tables

TABLES = (
    "risk_events",
    "store_changes",
    "customer_dump",
    "step_tests",
    "fall_followups",
)


def duckdb_table(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def query_decoded_rows(query: str, data_dir: str) -> list[tuple]:
    return to_sorted_tuples(duckdb_table(with_decoded_tables(query), data_dir))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_rows_equal(actual, to_sorted_tuples(expected))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the columns and rows match the DuckDB query result, and return the row count."""
    expected = duckdb_table(sql, data_dir)
    assert_tables_equal(actual, expected)
    return expected.num_rows


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. After an action, this includes the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_salted_join_operators(df: DataFrame) -> list[str]:
    """Return the physical operator of each salted join. The plan must not have been executed yet."""
    return re.findall(r"(\w+Join) \[.*_lane#", physical_plan(df))


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows an action's tasks read from storage, using an event log enabled only for that action."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as events:
        tasks = (
            json.loads(event)
            for event in events
            if event.startswith('{"Event":"SparkListenerTaskEnd"')
        )
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in tasks
            if "Task Metrics" in task
        )
