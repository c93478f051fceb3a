"""Sinks for streaming and batch jobs."""

import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fallwatch import files
from fallwatch.session import new_scratch_path, setting
from fallwatch.sources.topics import KAFKA_SCHEME, split_kafka_address

CONSOLE = "console"


class Sink(Protocol):
    def write(self, rows: DataFrame) -> None:
        """Write the result of a batch job."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch of the stream."""


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the first rows of every batch for inspection."""

    rows_shown: int = 20

    def write(self, rows: DataFrame) -> None:
        rows.show(self.rows_shown, truncate=False)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("console").options(
            numRows=self.rows_shown, truncate=False
        )


@dataclass(frozen=True)
class KafkaSink:
    """An at-least-once Kafka sink. ``key``/``value`` rows are sent unchanged; others are serialized as JSON.

    ``options`` are passed to Spark's Kafka sink.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame) -> None:
        self.as_messages(rows).write.format("kafka").options(**self._options()).save()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.as_messages(stream)
            .writeStream.format("kafka")
            .options(**self._options())
        )

    @staticmethod
    def as_messages(rows: DataFrame) -> DataFrame:
        return (
            rows
            if rows.columns == ["key", "value"]
            else rows.select(F.to_json(F.struct("*")).alias("value"))
        )

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


@dataclass(frozen=True)
class FolderSink:
    """A Parquet directory sink. Streaming appends are exactly-once; batch writes fail if the path exists."""

    path: str

    def write(self, rows: DataFrame) -> None:
        rows.write.parquet(self.path)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)


def open_sink(address: str, kafka_options: Mapping[str, str] | None = None) -> Sink:
    """Create the sink for ``address``, which is ``console``, a ``kafka://`` address or a path."""
    if address == CONSOLE:
        return ConsoleSink()
    if address.startswith(KAFKA_SCHEME):
        return KafkaSink(*split_kafka_address(address), kafka_options or {})
    return FolderSink(address)


def append_partitioned(rows: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a table partitioned by ``partition_col``.

    The rebalance hint produces one file per small partition and splits skewed partitions across tasks.
    """
    writer = (
        rows.hint("rebalance", partition_col)
        .write.partitionBy(partition_col)
        .mode("append")
    )
    # With Hadoop's default attempt ID, this write would also commit task output left behind by a killed write.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).parquet(
        path
    )


def _checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    null_flags = (F.isnull(name) for name in rows.columns)
    return rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns, *null_flags).cast("decimal(20)"))
    ).first()


def write_once(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Atomically write ``rows`` as a table in ``folder`` and read it back.

    If the table already exists, skip the write when its rows match and raise ``ValueError`` otherwise.
    """
    spark = rows.sparkSession
    table = FolderSink(f"{folder}/{name}")
    if not files.exists(spark, table.path):
        staging_path = f"{folder}/_draft-{secrets.token_hex(16)}"
        with setting(
            spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            rows.write.parquet(staging_path)
        files.rename(spark, staging_path, table.path)
    elif _checksum(table.read(spark, rows.schema)) != _checksum(rows):
        raise ValueError(f"{table.path} already holds other rows. Choose a new output.")
    return table.read(spark, rows.schema)


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a new scratch table in the shared directory and read it back."""
    sink = FolderSink(new_scratch_path(rows.sparkSession, prefix))
    sink.write(rows)
    return sink.read(rows.sparkSession, rows.schema)
