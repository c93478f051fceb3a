"""Checkpoint, trigger and state store configuration for streaming jobs."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fallwatch import files
from fallwatch.session import cached, new_scratch_path
from fallwatch.sinks.outputs import Sink

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Keep state on disk because the enrichment join's state does not fit on the heap. Row counts for progress
# reports are disabled because they would add a read to every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Configuration for one run of a streaming job. Reusing a checkpoint resumes the previous run.

    By default the query runs until stopped, starting each micro-batch as soon as the previous one finishes.
    ``interval`` (such as "5 minutes") sets a processing-time trigger; ``until_caught_up`` stops the query once it
    has processed the data that was available at startup.
    """

    checkpoint: str
    until_caught_up: bool = False
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.until_caught_up and self.interval:
            raise ValueError("A run that ends when it has caught up takes no interval.")

    def append(self, stream: DataFrame, sink: Sink) -> StreamingQuery:
        """Start appending the stream's rows to a sink."""
        return self.start(stream.sparkSession, sink.writer(stream).outputMode("append"))

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output: str,
        *,
        mode: str = "append",
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_id)`` to write each micro-batch under ``output``.

        A ``stateful`` stream commits its state only if every row of the batch is computed. The batch is
        therefore fully materialized here, even when ``handler`` skips it as already written.
        """

        def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                batch_df.count()
                handler(batch_df, batch_id)

        spark = stream.sparkSession
        self._claim(spark, output)
        writer = stream.writeStream.outputMode(mode).foreachBatch(
            materialize_and_handle if stateful else handler
        )
        return self.start(spark, writer)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        with _use_state_defaults(spark):
            return writer.start()

    def finish_open_batch(self, stream: DataFrame, sink: Sink) -> None:
        """Rerun the previous run's uncommitted batch, if any, without starting a new one."""
        spark = stream.sparkSession
        if self._last_logged(spark, "offsets") != self.last_batch(spark):
            writer = (
                sink.writer(stream)
                .outputMode("append")
                .option("checkpointLocation", self.checkpoint)
            )
            with _use_state_defaults(spark):
                query = writer.trigger(once=True).start()
            query.awaitTermination()

    def last_batch(self, spark: SparkSession) -> int | None:
        """Return the ID of the last committed batch."""
        return self._last_logged(spark, "commits")

    def watermark_millis(self, spark: SparkSession) -> int:
        """Return the watermark after the last committed batch, in epoch milliseconds."""
        _version, commit = files.read_bytes(
            spark, f"{self.checkpoint}/commits/{self.last_batch(spark)}"
        ).splitlines()
        return json.loads(commit)["nextBatchWatermarkMs"]

    def _last_logged(self, spark: SparkSession, log_name: str) -> int | None:
        entries = files.glob_paths(spark, f"{self.checkpoint}/{log_name}/[0-9]*")
        return max((int(entry.rpartition("/")[2]) for entry in entries), default=None)

    def _claim(self, spark: SparkSession, output: str) -> None:
        """Bind the checkpoint to an output with a shared random ID, and reject any other pairing.

        A new checkpoint would restart its batch IDs, so an existing output would skip those batches. An existing
        checkpoint would never deliver previously processed records to a new output.
        """
        checkpoint_marker = f"{self.checkpoint}/output.json"
        output_marker = f"{output}/_checkpoint.json"
        checkpoint_meta, output_meta = (
            files.read_json(spark, path) if files.exists(spark, path) else None
            for path in (checkpoint_marker, output_marker)
        )
        if output_meta and (
            not checkpoint_meta or checkpoint_meta.get("id") != output_meta.get("id")
        ):
            owner = output_meta["checkpoint"]
            raise ValueError(
                f"{output} was written with the checkpoint {owner}. A new checkpoint needs a new output."
            )
        if not output_meta and self._last_logged(spark, "offsets") is not None:
            raise ValueError(
                f"{self.checkpoint} has written to another output. A new output needs a new checkpoint."
            )
        if not output_meta:
            pairing_id = uuid.uuid4().hex
            files.write_json(
                spark, checkpoint_marker, {"id": pairing_id, "output": output}
            )
            files.write_json(
                spark, output_marker, {"id": pairing_id, "checkpoint": self.checkpoint}
            )


def state_partitions(spark: SparkSession) -> int:
    """Return a new job's state partition count. In local mode it defaults to the core count, not Spark's 200."""
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started within the block, without overriding session settings."""
    defaults = {
        **_STATE_STORE_SETTINGS,
        _SHUFFLE_PARTITIONS_KEY: state_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_one_off_run(spark: SparkSession, label: str) -> tuple[Run, str]:
    """Return an available-now run config and an output path, both under a new shared scratch directory."""
    scratch_dir = new_scratch_path(spark, label)
    return (
        Run(f"{scratch_dir}/checkpoint", until_caught_up=True),
        f"{scratch_dir}/output",
    )
