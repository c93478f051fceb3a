"""Parquet tables with idempotent batch writes.

Spark replays a micro-batch if a job stops before the batch is committed. These tables make replays
safe without a transactional table format, and without ever overwriting a file.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fallwatch import files
from fallwatch.functions.clock import utc_date
from fallwatch.session import cached, setting
from fallwatch.sinks.outputs import append_partitioned

# Above this many keys, a pushdown filter costs more than it saves.
MOST_SOUGHT_KEYS = 500

# Rows per Parquet page, which is the granularity of data skipping in a sorted table.
_PAGE_ROW_LIMIT = "500"
# A snapshot is rewritten only once newer data reaches this fraction of its size.
_COMPACTION_THRESHOLD = 0.5


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def _use_int64_timestamps(spark: SparkSession) -> AbstractContextManager:
    """Write timestamps as INT64, because Parquet has no min/max statistics for Spark's default INT96."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def build_pushdown_filter(column: str, keys: DataFrame) -> Column:
    """Build a filter matching at least the rows whose string ``column`` is in ``keys``, a single-column DataFrame.

    Each key gets an equality predicate, so Parquet can skip pages in a table sorted by the column.
    With more than ``MOST_SOUGHT_KEYS`` keys, the filter matches every row and causes a full scan.
    """

    def build_or_predicate(values: Sequence[str]) -> str:
        if len(values) > 1:
            return f"({build_or_predicate(values[: len(values) // 2])} OR {build_or_predicate(values[len(values) // 2 :])})"
        return f"{column} = string(X'{values[0]}')" if values else "false"

    hex_keys = (
        keys.select(F.hex(keys.columns[0]))
        .dropna()
        .distinct()
        .limit(MOST_SOUGHT_KEYS + 1)
        .collect()
    )
    return F.expr(
        build_or_predicate([key for (key,) in hex_keys])
        if len(hex_keys) <= MOST_SOUGHT_KEYS
        else "true"
    )


class BatchAppendTable:
    """An append-only table that commits each batch atomically to its own ``batch=<batch_id>`` directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._written: set[int] = set()

    def numbers(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        batch_dirs = files.glob_paths(self._spark, f"{self._path}/batch=*")
        return sorted(int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs)

    def write(
        self, rows: DataFrame, batch_id: int, metadata: Any = None, **options: str
    ) -> None:
        """Write a batch unless it already exists, staging it in a hidden directory and committing by rename.

        Small ``metadata`` is stored alongside it as JSON, and ``options`` are passed to the Parquet writer.
        """
        if files.exists(self._spark, self._folder(batch_id)):
            return
        staging_path = f"{self._path}/_draft-{uuid.uuid4().hex}"
        rows.select(*self._schema.names).write.options(**options).parquet(staging_path)
        if metadata is not None:
            files.write_json(self._spark, f"{staging_path}/_note.json", metadata)
        files.rename(self._spark, staging_path, self._folder(batch_id))
        self._written.add(batch_id)

    def note(self, batch_id: int) -> Any:
        path = f"{self._folder(batch_id)}/_note.json"
        return (
            files.read_json(self._spark, path)
            if files.exists(self._spark, path)
            else None
        )

    def size(self, batch_id: int) -> int:
        return files.size(self._spark, self._folder(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_dirs = [
            self._folder(batch_id)
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not batch_dirs:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*batch_dirs)

    def discard_before(self, batch_id: int, but: Collection[int] = ()) -> None:
        """Delete earlier batches written by this instance, except those in ``but``. Previous runs' batches are kept."""
        for expired_id in sorted(
            written
            for written in self._written
            if written < batch_id and written not in but
        ):
            files.remove(self._spark, self._folder(expired_id))
            self._written.remove(expired_id)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"


class SnapshotTable:
    """A small table that each batch fully rewrites, so the latest snapshot holds the entire table.

    ``combine`` reduces the union of the previous snapshot and a batch, which share columns, to the new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._versions = BatchAppendTable(spark, path, schema)
        self._combine = combine

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        previous_snapshot = self.read(before=batch_id).select(rows.columns)
        self._versions.write(self._combine(previous_snapshot.union(rows)), batch_id)
        self._versions.discard_before(batch_id - 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the previous one if ``before`` is the latest batch ID."""
        versions = [
            batch_id
            for batch_id in self._versions.numbers()
            if before is None or batch_id < before
        ]
        return self._versions.read(versions[-1:])


class MergeTable:
    """A large merge-on-read table that avoids a full rewrite for each batch.

    ``combine`` reduces rows to the table's content, for example the latest row or the sums per key. It must
    give the same result when applied to subsets first. Each batch is combined before it is written, and every
    ``compact_every`` batches are compacted into a snapshot. Compaction includes earlier snapshots only if they
    are not much larger, and lists the rest in the new snapshot's metadata. Small batches therefore never rewrite
    a large table, and both read and write amplification grow logarithmically with table size.

    ``sorted_by`` sets the sort order of every batch and snapshot, for :func:`build_pushdown_filter`.
    ``keep_batches`` retains the batch directories after compaction.
    """

    compact_every = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        *,
        sorted_by: Sequence[str] = (),
        keep_batches: bool = False,
    ) -> None:
        self._batches = BatchAppendTable(spark, f"{path}/batches", schema)
        self._snapshots = BatchAppendTable(spark, f"{path}/snapshots", schema)
        self._combine = combine
        self._sorted_by = sorted_by
        self._keep_batches = keep_batches

    def has_passed(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been merged."""
        snapshot_ids, delta_ids = self._current_folders()
        return any(merged_id >= batch_id for merged_id in snapshot_ids + delta_ids)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch. Batch IDs must increase; this is a no-op if the same or a later ID was already merged."""
        snapshot_ids, delta_ids = self._current_folders()
        if any(merged_id >= batch_id for merged_id in snapshot_ids + delta_ids):
            return
        if len(delta_ids) >= self.compact_every:
            total_size = sum(map(self._batches.size, delta_ids))
            num_retained = len(snapshot_ids)
            while (
                num_retained
                and total_size
                >= _COMPACTION_THRESHOLD
                * self._snapshots.size(snapshot_ids[num_retained - 1])
            ):
                num_retained -= 1
                total_size += self._snapshots.size(snapshot_ids[num_retained])
            self.compact(num_retained)
        self._write(self._batches, rows, batch_id)

    def compact(self, num_retained: int = 0) -> None:
        """Compact everything except the ``num_retained`` oldest snapshots into a single snapshot.

        Call this only between batches that will not be replayed.
        """
        snapshot_ids, delta_ids = self._current_folders()
        if not delta_ids or len(snapshot_ids + delta_ids) == 1:
            return
        rows = self._snapshots.read(snapshot_ids[num_retained:]).unionByName(
            self._batches.read(delta_ids)
        )
        self._write(self._snapshots, rows, delta_ids[-1], snapshot_ids[:num_retained])
        # Readers may still be using the files just compacted, so delete only the generation before them.
        for previous_id in snapshot_ids[-1:]:
            self._snapshots.discard_before(previous_id, but=snapshot_ids)
            if not self._keep_batches:
                self._batches.discard_before(previous_id + 1)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single recent batch."""
        return self._batches.read([batch_id])

    def parts(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without combining them. Pass the latest batch ID as ``before`` to exclude it."""
        snapshot_ids, delta_ids = self._current_folders(before)
        return self._snapshots.read(snapshot_ids).unionByName(
            self._batches.read(delta_ids)
        )

    def parts_around(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read at least the ``parts`` rows whose first sort column is in ``keys``; see :func:`build_pushdown_filter`."""
        rows = self.parts(before)
        return (
            rows.filter(build_pushdown_filter(self._sorted_by[0], keys))
            if any(self._current_folders(before))
            else rows
        )

    def read(self) -> DataFrame:
        """Read the table's merged content."""
        snapshot_ids, delta_ids = self._current_folders()
        return (
            self._combine(self.parts())
            if len(snapshot_ids + delta_ids) > 1
            else self.parts()
        )

    def _write(
        self,
        table: BatchAppendTable,
        rows: DataFrame,
        batch_id: int,
        retained_ids: list[int] | None = None,
    ) -> None:
        rows = self._combine(rows)
        if not self._sorted_by:
            table.write(rows, batch_id, retained_ids)
            return
        with _use_int64_timestamps(rows.sparkSession):
            table.write(
                rows.orderBy(*self._sorted_by),
                batch_id,
                retained_ids,
                **{"parquet.page.row.count.limit": _PAGE_ROW_LIMIT},
            )

    def _current_folders(
        self, before: int | None = None
    ) -> tuple[list[int], list[int]]:
        """Return the IDs of the active snapshots, oldest first, and of the delta batches written after them."""
        snapshot_ids = self._snapshots.numbers()[-1:]
        delta_ids = [
            batch_id
            for batch_id in self._batches.numbers()
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        retained_ids = self._snapshots.note(snapshot_ids[0]) if snapshot_ids else None
        return (retained_ids or []) + snapshot_ids, [
            batch_id for batch_id in delta_ids if before is None or batch_id < before
        ]


class NotificationChangelog:
    """A changelog of notifications to carers, which late-arriving readings can invalidate.

    Each batch directory under ``batches`` is a change feed for the downstream sender: ``change`` is 1
    when a notification is first raised and -1 when it is retracted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._columns = StructType.fromDDL(schema).names
        self._log = MergeTable(
            spark,
            path,
            f"{schema}, change bigint",
            self._net_changes,
            sorted_by=self._columns,
            keep_batches=True,
        )

    def revise(
        self,
        notifications: DataFrame,
        customers: DataFrame,
        scope: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Replace the active rows selected by ``scope`` with ``notifications``. All must belong to ``customers``."""
        retractions = scope(
            self._log.parts_around(customers, before=batch_id)
        ).withColumn("change", -F.col("change"))
        self._log.merge(
            notifications.withColumn("change", F.lit(1)).unionByName(retractions),
            batch_id,
        )

    def changes(self, batch_id: int) -> DataFrame:
        return self._log.batch(batch_id)

    def standing(self) -> DataFrame:
        """Return the active notifications: those raised and not retracted."""
        return self._log.read().drop("change")

    def _net_changes(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self._columns)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )


class DeduplicatedDailyTable:
    """An append-only table that is partitioned by day and deduplicated on write.

    ``identity`` is the deduplication key. Duplicates have the same ``time`` and therefore the same partition,
    so a batch is checked only against files that overlap its time range, and no other state is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        identity: Sequence[str],
        time: str,
        day: str,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, {day} date, batch int")
        self._identity = list(identity)
        self._time = time
        self._day = day

    def add(self, rows: DataFrame, batch_id: int) -> list[str]:
        """Append the rows not already in the table. Return the distinct days of all input rows, as yyyy-MM-dd."""
        with cached(
            rows.withColumn(self._day, utc_date(F.col(self._time)))
        ) as incoming:
            time_us = F.unix_micros(self._time)
            bounds = incoming.agg(
                F.collect_set(self._day).cast("array<string>"),
                F.min(time_us),
                F.max(time_us),
            )
            days, start_us, end_us = bounds.first()
            if days:
                existing = self.between(days, start_us, end_us)
                new_rows = incoming.dropDuplicates(self._identity).join(
                    existing, self._identity, "left_anti"
                )
                with _use_int64_timestamps(new_rows.sparkSession):
                    append_partitioned(
                        new_rows.withColumn("batch", F.lit(batch_id)),
                        self._path,
                        self._day,
                    )
        return days

    def between(self, days: Collection[str], start_us: int, end_us: int) -> DataFrame:
        """Read the given days within an inclusive range of epoch microseconds, using Parquet predicate pushdown."""
        return self.read(days).filter(
            F.col(self._time).between(
                *(F.timestamp_micros(F.lit(n)) for n in (start_us, end_us))
            )
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given day partitions, or all by default, including the day and batch ID columns."""
        partition_dirs = files.glob_paths(self._spark, f"{self._path}/{self._day}=*")
        partition_dirs = [
            path
            for path in partition_dirs
            if days is None or path.rpartition("=")[2] in days
        ]
        if not partition_dirs:
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*partition_dirs)
        )
