"""Raw topic sources. Kafka topics and Parquet captures expose the same schema for batch and streaming reads."""

import secrets
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fallwatch import files
from fallwatch.schemas import MESSAGE_ID, RECORD_SCHEMA
from fallwatch.sources.small_files import repartition_small_file

KAFKA_SCHEME = "kafka://"

_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}
_BATCH_RECORDS_PER_CORE = 1_000_000
_BATCH_BYTES_PER_CORE = 128 << 20
_GLIMPSE_FILES, _GLIMPSE_FILE_ROWS = 4, 4096
_SAMPLE_WINDOW_SECONDS = 600
# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


class Topic(Protocol):
    """A replayable log of records with the schema :data:`fallwatch.schemas.RECORD_SCHEMA`."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def glimpse(self) -> DataFrame:
        """Sample recent records at a cost independent of topic size. Use only for partitioning decisions."""

    def stream(self, *, row_hash: bool = False) -> DataFrame:
        """Stream the topic from its earliest record, or resume from a checkpoint.

        ``row_hash`` adds a column of that name, which differs even between duplicates and is stable across replays.
        """

    def append(self, messages: DataFrame) -> None:
        """Append one record with a null key for each string in the ``value`` column."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka source and override the defaults."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def glimpse(self) -> DataFrame:
        start_ms = int(time.time() - _SAMPLE_WINDOW_SECONDS) * 1000
        return self._load(
            self.spark.read.options(
                startingTimestamp=start_ms, startingOffsetsByTimestampStrategy="latest"
            )
        )

    def stream(self, *, row_hash: bool = False) -> DataFrame:
        max_offsets = (
            self.spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE
        )
        records = self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )
        return (
            records.withColumn("row_hash", F.xxhash64(*MESSAGE_ID))
            if row_hash
            else records
        )

    def append(self, messages: DataFrame) -> None:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }
        messages.select("value").write.format("kafka").options(**options).save()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Lets Spark split a Kafka partition skewed by a hot key across several tasks.
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return (
            reader.format("kafka")
            .options(**{**defaults, **self.options})
            .load()
            .withColumnsRenamed(_KAFKA_COLUMNS)
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic captured as Parquet: a single file, or a directory that may still receive new files.

    ``options`` are passed to Spark's file source. Unless they set a per-trigger limit, a large backlog is
    processed in micro-batches sized by :func:`max_batch_bytes`.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        records = (
            self.spark.read.schema(RECORD_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )
        return repartition_small_file(records, self.path, *MESSAGE_ID)

    def glimpse(self) -> DataFrame:
        reader, latest_paths = self.spark.read.schema(RECORD_SCHEMA), [self.path]
        if not files.is_file(self.spark, self.path):
            listing = (
                self.spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .load(self.path)
            )
            listing = listing.orderBy(F.desc("modificationTime")).select("path")
            latest_paths = [row.path for row in listing.take(_GLIMPSE_FILES)]
        samples = [
            reader.parquet(path).limit(_GLIMPSE_FILE_ROWS)
            for path in latest_paths or [self.path]
        ]
        return reduce(lambda acc, df: acc.unionByName(df), samples)

    def stream(self, *, row_hash: bool = False) -> DataFrame:
        reader = self.spark.readStream.schema(RECORD_SCHEMA)
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes(self.spark))
        # The streaming file source accepts only directories and globs, so pass a single file as a glob.
        parent_dir, sep, name = self.path.rpartition("/")
        source_path = (
            f"{parent_dir}{sep}{{{name}}}"
            if files.is_file(self.spark, self.path)
            else self.path
        )
        records = reader.options(**self.options).parquet(source_path)
        if row_hash:
            records = records.withColumn(
                "row_hash", F.xxhash64("_metadata.file_name", "_metadata.row_index")
            )
        return repartition_small_file(records, self.path, *MESSAGE_ID)

    def append(self, messages: DataFrame) -> None:
        """Append messages, assigning each task an unused ``msg_partition`` to keep message IDs unique."""
        max_partition = (
            self.read().agg(F.max("msg_partition")).first()[0]
            if files.exists(self.spark, self.path)
            else None
        )
        records = messages.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary"),
            F.lit(
                self.path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
            ).alias("topic"),
            (
                F.spark_partition_id()
                + (0 if max_partition is None else max_partition + 1)
            ).alias("msg_partition"),
            (F.monotonically_increasing_id() % _IDS_PER_TASK).alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.lit(0).alias("msg_time_type"),
        )
        # With Hadoop's default attempt ID, this write would also commit task output left by a killed write.
        records.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path, "append")


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit for a captured topic: one full input split per core."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def split_kafka_address(address: str) -> tuple[str, str]:
    """Parse ``kafka://host:port[,host:port]/name`` into bootstrap servers and a topic name."""
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return servers, name


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic at a ``kafka://`` address or a filesystem path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, *split_kafka_address(address), options or {})
    return FolderTopic(spark, address, options or {})
