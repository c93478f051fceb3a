"""Partition a corpus into byte-balanced shards using histogram sort (Kale and Krishnan, 1993) in pure Spark SQL.

Rows are ordered by a hex key prefixed with a hash of the text, which randomises the corpus order and keeps
duplicate texts adjacent. A *splitter* is a boundary key with a target amount of data below it. Each round computes
exact cumulative byte and row counts at 256 probes in every interval that still contains an unresolved splitter,
then narrows the interval. Rounds read only keys and sizes. The full rows are shuffled once, at the end.
"""

from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm.tables import (
    read_table,
    shuffle_partitions,
    unused_column_name,
    materialize,
)

SHARDS = 8

_TEXT_DIGITS, _ID_DIGITS, _COPY_DIGITS = 10, 8, 6
_ROUND_DIGITS = 2
_HEX_UPPER_BOUND = "g"
# Splitters within a shard only distribute the sort across tasks, so they can be approximate.
_INNER_TOLERANCE = 0.25


class Probe(NamedTuple):
    """A candidate boundary key, with the exact row and byte counts below it."""

    key: str
    rows: int
    bytes: int


@dataclass
class _Splitter:
    """Search state for a boundary with ``target`` rows or bytes below it. ``probe`` is the interval's lower bound."""

    measure: str
    target: float
    slack: float
    slack_for_copies: float
    probe: Probe = Probe("", 0, 0)
    settled: bool = False

    def narrow(self, probes: list[Probe]) -> None:
        """Accept the nearest probe if it is within tolerance or cannot be improved; otherwise narrow the interval."""
        index = (
            bisect_right(probes, self.target, hi=len(probes) - 1, key=self._amount) - 1
        )
        lower, upper = probes[index : index + 2]
        nearest = min(lower, upper, key=self._miss)
        max_error = (
            self.slack_for_copies if len(lower.key) == _TEXT_DIGITS else self.slack
        )
        is_indivisible = (
            upper.rows - lower.rows == 1
            or len(lower.key) == _TEXT_DIGITS + _ID_DIGITS + _COPY_DIGITS
        )
        self.settled = is_indivisible or self._miss(nearest) <= max_error
        self.probe = nearest if self.settled else lower

    def _amount(self, probe: Probe) -> int:
        return getattr(probe, self.measure)

    def _miss(self, probe: Probe) -> float:
        return abs(self._amount(probe) - self.target)


def _row_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _sort_key() -> Column:
    """Concatenate hashes of the text, id and row position. The position breaks ties between duplicate rows."""
    parts = (
        ("text", _TEXT_DIGITS),
        ("doc_id", _ID_DIGITS),
        (F.monotonically_increasing_id(), _COPY_DIGITS),
    )
    return F.concat(
        *(
            F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(col), 64 - 4 * n)), n, "0")
            for col, n in parts
        )
    )


def _probes(keys: DataFrame, intervals: set[Probe]) -> dict[str, list[Probe]]:
    """Compute one round of probes for each interval. An interval covers all keys prefixed by its lower bound."""
    prefix_length = len(next(iter(intervals)).key)
    prefixes = ", ".join(f"'{interval.key}'" for interval in intervals)
    buckets = keys.filter(f"left(key, {prefix_length}) IN ({prefixes})").groupBy(
        F.substring("key", 1, prefix_length + _ROUND_DIGITS)
    )
    histogram = defaultdict(list)
    for bucket, num_rows, num_bytes in sorted(
        buckets.agg(F.count("*"), F.sum("size")).collect()
    ):
        histogram[bucket[:prefix_length]].append((bucket, num_rows, num_bytes))
    probes = defaultdict(list)
    for prefix, rows_below, bytes_below in intervals:
        for bucket, num_rows, num_bytes in [
            *histogram[prefix],
            (prefix + _HEX_UPPER_BOUND, 0, 0),
        ]:
            probes[prefix].append(Probe(bucket, rows_below, bytes_below))
            rows_below = rows_below + num_rows
            bytes_below = bytes_below + num_bytes
    return probes


def _find_splitters(
    keys: DataFrame,
    shards: int,
    num_tasks: int,
    tolerance: float,
    copies_tolerance: float,
) -> tuple[list[Probe], list[Probe]]:
    """Return (shard splitters, all splitters). The latter adds splitters that balance bytes and rows across tasks."""
    probes = _probes(keys, {Probe("", 0, 0)})
    total = probes[""][-1]
    if not total.rows:
        return [], []

    def make_splitters(
        measure: str, num_parts: int, *tolerances: float
    ) -> list[_Splitter]:
        part_size = getattr(total, measure) / num_parts
        return [
            _Splitter(measure, part_size * n, *(part_size * tol for tol in tolerances))
            for n in range(1, num_parts)
        ]

    shard_splitters = make_splitters(
        "bytes", shards, tolerance, max(tolerance, copies_tolerance)
    )
    task_splitters = [
        s
        for measure in ("bytes", "rows")
        for s in make_splitters(measure, num_tasks, _INNER_TOLERANCE, _INNER_TOLERANCE)
    ]
    unresolved = [*shard_splitters, *task_splitters]
    while unresolved:
        for splitter in unresolved:
            splitter.narrow(probes[splitter.probe.key])
        if unresolved := [splitter for splitter in unresolved if not splitter.settled]:
            probes = _probes(keys, {splitter.probe for splitter in unresolved})
    return sorted(s.probe for s in shard_splitters), sorted(
        {s.probe for s in [*shard_splitters, *task_splitters]}
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array literal from a single string, which is much faster than one expression per value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def _search_bounds(bounds: list[str], key: Column) -> Column:
    """Binary search sorted ``bounds`` for the index of the key's range. The first bound must be below every key."""
    bounds_array = _array_literal(bounds, "string")
    steps = [1 << n for n in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return F.aggregate(_array_literal(steps, "int"), F.lit(0), advance)


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    tolerance: float = 0.001,
    copies_tolerance: float = 0.02,
) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns.

    ``size`` is the UTF-8 byte length of ``text`` plus 1, so null or empty text has size 1. Slots are contiguous
    from 0 within each shard. A boundary deviates from its target by at most ``tolerance`` of a shard or half a
    document. It may deviate by ``copies_tolerance`` to keep duplicate texts together; larger duplicate groups are
    split. Rows with null or duplicate ids are assigned slots as usual. A shard may be empty if there are very few
    rows or one very large row.

    Each shard is sorted by multiple tasks, with each task's starting slot derived from the histogram.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col = unused_column_name(docs, "sort_key")
    range_col = unused_column_name(docs, "key_range")

    def compute_splitters(df: DataFrame) -> tuple[list[Probe], list[Probe]]:
        keys = materialize(df.select(F.col(key_col).alias("key"), "size"), "sort-keys")
        return _find_splitters(
            keys,
            shards,
            shuffle_partitions(docs.sparkSession),
            tolerance,
            copies_tolerance,
        )

    keyed_docs = docs.withColumns({"size": _row_size(), key_col: _sort_key()})
    shard_splitters, all_splitters = compute_splitters(keyed_docs)
    if any(len(probe.key) > _TEXT_DIGITS + _ID_DIGITS for probe in all_splitters):
        # These splitters depend on row positions, which can change on recomputation, so materialize the rows.
        keyed_docs = materialize(keyed_docs, "keyed-rows")
        shard_splitters, all_splitters = compute_splitters(keyed_docs)
    shard_starts = [Probe("", 0, 0), *shard_splitters]
    range_starts = [Probe("", 0, 0), *all_splitters]
    range_to_shard = [bisect_right(shard_splitters, start) for start in range_starts]
    first_slots = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(range_starts, range_to_shard)
    ]
    docs_with_range = keyed_docs.withColumn(
        range_col, _search_bounds([start.key for start in range_starts], F.col(key_col))
    )
    row_offset = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    shard = F.get(_array_literal(range_to_shard, "int"), range_col)
    first_slot = F.get(_array_literal(first_slots, "long"), range_col)
    partitioned_docs = docs_with_range.repartitionById(len(range_starts), range_col)
    return partitioned_docs.withColumns(
        {"shard": shard, "slot": first_slot + row_offset}
    ).drop(key_col, range_col)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard and sorted by slot."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight byte-balanced shards, with a checksum of its text."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
