"""Replay captured topics to a streaming job in message-time order.

A file stream reads files by modification time, regardless of the timestamps they contain. A job that evicts old
state would treat much of a long capture as late data. New input files are therefore sorted by message time, once,
into files with ascending modification times, which the job can read in batches of any size. Topics on a broker
are already ordered.
"""

import sys
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch import files
from fallwatch.schemas import MESSAGE_ORDER
from fallwatch.sources.dataset import union_with_source
from fallwatch.sources.topics import FolderTopic, Topic, max_batch_bytes
from fallwatch.streaming.run import Run

_BATCH_LIMIT_OPTIONS = ("maxFilesPerTrigger", "maxBytesPerTrigger")
_POLL_SECONDS = 5


class OrderedTopic(FolderTopic):
    """A sorted copy of a captured topic, with one directory per batch of input files."""

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Sort the records and atomically write them to a new batch directory, unless it already exists."""
        batch_dir = self.path.replace("batch=*", f"batch={batch_id}")
        if files.exists(self.spark, batch_dir) or records.isEmpty():
            return
        staging_dir = self.path.replace("batch=*", f"_draft-{uuid.uuid4().hex}")
        records.orderBy(*MESSAGE_ORDER, "row_hash").drop("row_hash").write.parquet(
            staging_dir
        )
        existing_mtimes = files.modification_times(self.spark, f"{self.path}/part-*")
        first_mtime = max([int(time.time() * 1000), *existing_mtimes]) + 1
        part_files = sorted(
            files.glob_paths(self.spark, f"{staging_dir}/part-*"),
            key=lambda path: (len(path), path),
        )
        for mtime, part_file in enumerate(part_files, first_mtime):
            files.set_modification_time(self.spark, part_file, mtime)
        files.rename(self.spark, staging_dir, batch_dir)


class _ChainedQuery(StreamingQuery):
    """Wraps a job and the upstream query that sorts its input, so that they stop and fail together."""

    def __init__(self, job: StreamingQuery, sort_query: StreamingQuery) -> None:
        super().__init__(job._jsq)
        self._feeder = sort_query

    def processAllAvailable(self) -> None:
        self._feeder.processAllAvailable()
        super().processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            while (
                not super().awaitTermination(timeout or _POLL_SECONDS)
                and self._feeder.isActive
            ):
                if timeout:
                    return False
        finally:
            if not (self.isActive and self._feeder.isActive):
                self.stop()
        return self._feeder.awaitTermination(timeout)

    def stop(self) -> None:
        self._feeder.stop()
        super().stop()


def start_ordered_replay(
    topics: Sequence[Topic], run: Run, start_query: Callable[..., StreamingQuery]
) -> StreamingQuery:
    """Call ``start_query(*topics)``, replacing each captured topic with a sorted copy stored in the checkpoint."""
    spark = topics[0].spark
    captures = {
        str(index): topic
        for index, topic in enumerate(topics)
        if isinstance(topic, FolderTopic)
    }
    if not captures:
        return start_query(*topics)
    sizes = {
        index: 1 + files.size(spark, capture.path)
        for index, capture in captures.items()
    }
    ordered_topics, streams = {}, {}
    for index, capture in captures.items():
        batch_limits = {
            key: value
            for key, value in capture.options.items()
            if key in _BATCH_LIMIT_OPTIONS
        }
        read_options = {
            key: value
            for key, value in capture.options.items()
            if key not in _BATCH_LIMIT_OPTIONS
        }
        streams[index] = replace(
            capture, options=read_options | {"maxBytesPerTrigger": sys.maxsize}
        ).stream(row_hash=True)
        # Equal fractions of each topic cover similar time ranges, so neither runs ahead and inflates the job's state.
        default_limit = {
            "maxBytesPerTrigger": 1
            + max_batch_bytes(spark) * sizes[index] // sum(sizes.values())
        }
        ordered_topics[index] = OrderedTopic(
            spark,
            f"{run.checkpoint}/ordered/{index}/batch=*",
            batch_limits or default_limit,
        )

    def sort_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the last topic first, so a score is never visible before the records that arrived with it.
        for index, ordered_topic in reversed(ordered_topics.items()):
            ordered_topic.add(
                batch_df.filter(F.col("place") == index).drop("place"), batch_id
            )

    sort_run = replace(run, checkpoint=f"{run.checkpoint}/ordered/checkpoint")
    sort_query = sort_run.start(
        spark, union_with_source("place", streams).writeStream.foreachBatch(sort_batch)
    )
    try:
        if run.until_caught_up:
            sort_query.awaitTermination()
        job = start_query(
            *(
                ordered_topics.get(str(index), topic)
                for index, topic in enumerate(topics)
            )
        )
    except BaseException:
        sort_query.stop()
        raise
    return job if run.until_caught_up else _ChainedQuery(job, sort_query)
