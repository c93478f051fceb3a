"""Serving tables with one row per customer. Upserts keep the latest row by timestamp, not by arrival order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.operators.customers import parse_customer_records, parse_customer_dump
from fallwatch.operators.risk import READING_ORDER, READING_SCHEMA, parse_valid_events
from fallwatch.operators.skew import last_per_key
from fallwatch.schemas import MESSAGE_ID
from fallwatch.sinks.tables import MergeTable
from fallwatch.sources.dataset import DUMP_TIME, Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run

_CUSTOMER_FIELDS = ("customerName", "phone", "birthDay", "birthYear")
_VERSION_COLUMN_TYPES = {
    "updated_at": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
}
_DUMP_BATCH_ID = -1


def _customer_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the customer table. Version columns identify each row's source message and are null for dump rows."""
    columns = {
        **dict.fromkeys(("email", *_CUSTOMER_FIELDS), "string"),
        **_VERSION_COLUMN_TYPES,
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return MergeTable(
        spark,
        output,
        schema,
        lambda df: last_per_key(df, ["email"], list(_VERSION_COLUMN_TYPES)),
    )


def maintain_customer_table(
    changes: Topic, customer_dump: DataFrame, dump_time: datetime, output: str, run: Run
) -> StreamingQuery:
    """Bootstrap the customer table once from the sorted set's dump, then upsert all subsequent changes."""
    table = _customer_table(changes.spark, output)
    null_version = {
        name: F.lit(None).cast(dtype) for name, dtype in _VERSION_COLUMN_TYPES.items()
    }
    table.merge(
        parse_customer_dump(customer_dump, _CUSTOMER_FIELDS).withColumns(null_version),
        _DUMP_BATCH_ID,
    )
    records = parse_customer_records(
        changes.stream().filter(F.col("msg_time") >= dump_time)
    )
    updates = records.select(
        "email", *_CUSTOMER_FIELDS, F.col("msg_time").alias("updated_at"), *MESSAGE_ID
    )
    return run.each_batch(updates, table.merge, output)


def read_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current customers from the output directory of :func:`maintain_customer_table`."""
    return _customer_table(spark, folder).read().drop(*MESSAGE_ID)


def _latest_score_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of each customer's latest reading, with ties broken by highest score."""
    return MergeTable(
        spark,
        output,
        READING_SCHEMA,
        lambda df: last_per_key(df, ["customer"], READING_ORDER),
    )


def maintain_latest_scores(risk: Topic, output: str, run: Run) -> StreamingQuery:
    """Upsert each customer's latest score, tolerating late and duplicate events."""
    return run.each_batch(
        parse_valid_events(risk.stream()),
        _latest_score_table(risk.spark, output).merge,
        output,
    )


def read_latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read each customer's latest score from the output directory of :func:`maintain_latest_scores`."""
    return _latest_score_table(spark, folder).read()


def customer_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`maintain_customer_table` on a data directory and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "customer-table")
    maintain_customer_table(
        dataset.change_topic, dataset.customer_dump, DUMP_TIME, output, run
    ).awaitTermination()
    _customer_table(spark, output).compact()
    return read_customer_table(spark, output)


def latest_score_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`maintain_latest_scores` on a data directory and return the resulting table."""
    run, output = create_one_off_run(spark, "latest-scores")
    maintain_latest_scores(
        Dataset(spark, data_dir).risk_topic, output, run
    ).awaitTermination()
    _latest_score_table(spark, output).compact()
    return read_latest_scores(spark, output)
