"""Stateful helpers shared by streaming jobs: deduplication and high-watermark tracking."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import format_interval
from fallwatch.sinks.tables import SnapshotTable


def deduplicate_stream(
    stream: DataFrame,
    event_time_col: str | None = None,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    State is kept indefinitely unless ``lateness`` sets a watermark delay on ``event_time_col``. Rows older
    than the watermark are then evicted from state, and dropped if they arrive.
    """

    # Nested so that it is serialized by value and executors do not need to import this package.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Streaming deduplication has no map-side step, so a producer stuck resending one payload would overload one task.
    pre_deduplicated = stream.mapInArrow(deduplicate_arrow_batches, stream.schema)
    if lateness is not None:
        pre_deduplicated = pre_deduplicated.withWatermark(
            event_time_col, format_interval(lateness)
        )
    return pre_deduplicated.dropDuplicates()


class HighWatermark:
    """The maximum ``msg_time`` a job has seen, persisted across restarts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, "msg_time timestamp", self._latest)

    def advance(self, records: DataFrame, batch_id: int) -> None:
        self._table.merge(records.select("msg_time"), batch_id)

    def micros(self, before: int | None = None) -> int | None:
        """Return the current value, or that prior to batch ``before``, in epoch microseconds; None if no records yet."""
        return self._table.read(before).agg(F.max(F.unix_micros("msg_time"))).first()[0]

    @staticmethod
    def _latest(records: DataFrame) -> DataFrame:
        return records.agg(F.max("msg_time").alias("msg_time"))
