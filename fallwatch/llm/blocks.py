"""Word and n-gram joins that shuffle compressed blocks of keys instead of one Spark row per key.

One Spark row per word takes ten times the bytes of the text. Here a row holds a *block*: a few named arrays
and the ID of the group they belong to. Documents are stored once in blocks called *bundles*. Each bundle's
distinct keys are hash-partitioned into *shards*, and each shard returns a response per key. Spark does the
grouping in between, and the texts themselves are never shuffled.

There is one shard per bundle, or per few bundles, and a bundle sends each key only once. This limits skew: a
shard receives about that many bundles' worth of keys, and a hot key adds at most one row per bundle.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallwatch.llm.arrays import (
    balanced_slices,
    hash_rows,
    lengths_to_offsets,
    run_starts,
)
from fallwatch.llm.tables import shuffle_cleanup, shuffle_partitions
from fallwatch.llm.words import byte_strings
from fallwatch.llm.workers import Columns, estimate_row_sizes, ship_package

# Session config for the maximum number of blocks that one group's rows are split into per shuffle.
FAN_OUT_CONF_KEY = "spark.fallwatch.blocks.fanOut"
_DEFAULT_FAN_OUT = 512
_SHARDS_PER_CORE = 4

BUNDLE_BYTES = 4 << 20

# Numeric columns are NumPy arrays, and byte strings are Arrow ``large_binary`` arrays.
Block = dict[str, np.ndarray | pa.Array]

_BLOCK_SCHEMA = "block long, payload binary"
# Exceeds the bundle count of any input partition, so partitions can assign bundle IDs independently.
_BUNDLES_PER_PARTITION = 1_000_003


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def lengths_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.diff(offsets), np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _serialize_block(block: Block) -> bytes:
    """Compress a JSON header line followed by the arrays, split into byte planes so small numbers compress well."""
    layout, planes = [], []
    for name, column in block.items():
        for array in (
            lengths_and_bytes(column) if isinstance(column, pa.Array) else [column]
        ):
            layout.append((name, array.dtype.char, array.itemsize, len(array)))
            planes.append(array.view(np.uint8).reshape(-1, array.itemsize).T.ravel())
    return _codec()[0].compress(b"".join([json.dumps(layout).encode(), b"\n", *planes]))


def _deserialize_blocks(payloads: list[bytes]) -> Block | None:
    """Deserialize and concatenate blocks. Return None if there are none."""
    planes, block = defaultdict(list), {}
    for payload in payloads:
        data = _codec()[1].decompress(payload)
        offset = data.index(b"\n") + 1
        for name, dtype, width, count in json.loads(data[:offset]):
            planes[name, dtype].append(
                np.frombuffer(data, np.uint8, width * count, offset).reshape(
                    width, count
                )
            )
            offset += width * count
    for (name, dtype), parts in planes.items():
        array = np.stack(np.concatenate(parts, axis=1), axis=1).view(dtype).ravel()
        block[name] = (
            byte_strings(array, lengths_to_offsets(block[name]))
            if name in block
            else array
        )
    return block or None


def to_block_columns(block_id: int, block: Block) -> Columns:
    return {"block": [block_id], "payload": [_serialize_block(block)]}


def write_bucketed_blocks(blocks_df: DataFrame, path: str) -> DataFrame:
    """Write blocks bucketed by block ID, so that Spark can group them later without a shuffle."""
    spark = blocks_df.sparkSession
    table_name = f"fallwatch_{uuid.uuid4().hex}"
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = blocks_df.write.format("parquet").bucketBy(num_buckets, "block")
    with shuffle_cleanup(spark):
        writer.options(path=path, compression="none").option(
            "parquet.enable.dictionary", "false"
        ).saveAsTable(table_name)
    # The DataFrame retains the bucket spec, so the catalog entry can be dropped. The data files are not deleted.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def cogroup_blocks(
    func: Callable[..., Columns | None],
    stored_df: DataFrame | None,
    *shuffled_dfs: DataFrame,
    schema: str | StructType = _BLOCK_SCHEMA,
) -> DataFrame:
    """Call ``func(block_id, *blocks)`` once per block ID, with a block or None from each input.

    ``stored_df`` is a stored table with one block per ID, or None if there is no such input. Each of
    ``shuffled_dfs`` may have many blocks per ID, which are concatenated in no particular order.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    num_inputs = len(shuffled_dfs)

    def apply_func(block_id: int, *payloads: list[bytes]) -> pa.Table:
        columns = func(block_id, *map(_deserialize_blocks, payloads))
        return (
            arrow_schema.empty_table()
            if columns is None
            else pa.table(dict(columns), schema=arrow_schema)
        )

    def split_by_input(blocks: pa.Table) -> list[list[bytes]]:
        payloads = [[] for _ in range(num_inputs)]
        for input_idx, payload in zip(
            blocks["input"].to_pylist(), blocks["payload"].to_pylist()
        ):
            payloads[input_idx].append(payload)
        return payloads

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["payload"]):
                yield from apply_func(block_id.as_py(), [payload.as_py()]).to_batches()

    def process_group(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        return apply_func(key[0].as_py(), *split_by_input(blocks))

    def process_cogroup(
        key: tuple[pa.Scalar, ...], stored_blocks: pa.Table, blocks: pa.Table
    ) -> pa.Table:
        return apply_func(
            key[0].as_py(),
            stored_blocks["payload"].to_pylist(),
            *split_by_input(blocks),
        )

    if not shuffled_dfs:
        return stored_df.mapInArrow(process_partition, spark_schema)
    tagged_dfs = (
        df.withColumn("input", F.lit(input_idx))
        for input_idx, df in enumerate(shuffled_dfs)
    )
    grouped = reduce(lambda acc, df: acc.unionByName(df), tagged_dfs).groupBy("block")
    if stored_df is None:
        return grouped.applyInArrow(process_group, spark_schema)
    return (
        stored_df.groupBy("block")
        .cogroup(grouped)
        .applyInArrow(process_cogroup, spark_schema)
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


@dataclass(frozen=True)
class Shards:
    """Routes request rows to ``count`` shards, and responses back to the requesting groups.

    Splitting a bundle's keys across too many shards at once would produce blocks too small to compress. Above
    ``fan_out`` shards, rows are therefore routed in several shuffles, one per digit of the destination ID.
    """

    count: int
    fan_out: int

    @classmethod
    def of(cls, spark: SparkSession, count: int) -> "Shards":
        return cls(
            max(1, count),
            max(2, int(spark.conf.get(FAN_OUT_CONF_KEY, str(_DEFAULT_FAN_OUT)))),
        )

    def merged(self, factor: int, cores: int) -> "Shards":
        """Coalesce the shards by up to ``factor``, keeping enough to balance the load across cores.

        Fewer shards mean larger blocks that compress better, and allow a larger corpus before another hop is needed.
        """
        target_count = max(math.ceil(self.count / factor), _SHARDS_PER_CORE * cores)
        return Shards(min(self.count, target_count), self.fan_out)

    def owners(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.count) >> 32).view(np.int64)

    def send(
        self,
        func: Callable[..., Block | None],
        stored_df: DataFrame | None,
        *shuffled_dfs: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` as in ``cogroup_blocks``, then route each output row to the group in its ``to`` column."""
        num_hops = next(n for n in range(1, 64) if self.fan_out**n >= self.count)
        base = math.ceil(self.count ** (1 / num_hops))

        def partition_rows(source_id: int, rows: Block, hop: int) -> Columns:
            span = base**hop
            dest_ids = (
                rows.pop("to")
                if hop == num_hops
                else source_id // span * span + rows["to"] % span
            )
            if (dest_ids[1:] < dest_ids[:-1]).any():
                order = _stable_argsort(dest_ids)
                dest_ids, rows = dest_ids.take(order), {
                    name: column.take(order) for name, column in rows.items()
                }
            starts = np.flatnonzero(run_starts(dest_ids)).tolist()
            parts = (
                {name: rows[name][start:stop] for name in rows}
                for start, stop in pairwise([*starts, len(dest_ids)])
            )
            return {
                "block": dest_ids[starts],
                "payload": list(map(_serialize_block, parts)),
            }

        def run_first_hop(source_id: int, *blocks: Block | None) -> Columns | None:
            rows = func(source_id, *blocks)
            # Bundle IDs have gaps, so routing on unhashed IDs would skew rows toward a few intermediate groups.
            hashed_id = int(hash_rows(np.array([source_id]))[0]) % base**num_hops
            return None if rows is None else partition_rows(hashed_id, rows, 1)

        blocks_df = cogroup_blocks(run_first_hop, stored_df, *shuffled_dfs)
        for hop in range(2, num_hops + 1):
            blocks_df = cogroup_blocks(
                lambda block_id, rows, hop=hop: partition_rows(block_id, rows, hop),
                None,
                blocks_df,
            )
        return blocks_df

    def ask(self, asker: int, hashes: np.ndarray, **columns) -> Block:
        """Build request rows for ``send`` that route distinct keys to their shards, tagged for routing the responses.

        The request IDs in ``ticket`` are consecutive within each shard, so they compress to almost nothing.
        """
        shard_ids = self.owners(hashes)
        order = _stable_argsort(shard_ids)
        columns = {
            name: column.take(order)
            for name, column in {"to": shard_ids, **columns}.items()
        }
        return {
            "asker": np.full(len(shard_ids), asker),
            "ticket": np.arange(len(shard_ids), dtype=np.int32),
            **columns,
        }

    @staticmethod
    def reply(requests: Block, **columns) -> Block:
        """Build response rows for ``send``, one per request row."""
        return {"to": requests["asker"], "ticket": requests["ticket"], **columns}

    def answers(self, responses: Block, hashes: np.ndarray) -> Block:
        """Reorder responses to match the order of the keys passed to ``ask``."""
        response_idx = np.empty(len(hashes), np.int64)
        response_idx[_stable_argsort(self.owners(hashes)).take(responses["ticket"])] = (
            np.arange(len(hashes))
        )
        return {
            name: column.take(response_idx)
            for name, column in responses.items()
            if name != "ticket"
        }


def table_to_block(table: pa.Table) -> Block:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return {"rows": np.frombuffer(sink.getvalue(), np.uint8)}


def block_to_table(bundle: Block) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(bundle["rows"])).read_all()


@dataclass(frozen=True)
class Bundles:
    """The rows of a table with a ``text`` column, stored in blocks with roughly equal amounts of text."""

    blocks: DataFrame
    shards: Shards
    fields: StructType
    names: dict[str, str]

    @classmethod
    def store(
        cls,
        docs_df: DataFrame,
        path: str,
        bundle_bytes: int = BUNDLE_BYTES,
        encode_texts: Callable[[pa.ChunkedArray], Block] | None = None,
    ) -> "Bundles":
        """Bundle and write each partition's rows in one pass without a shuffle, so key skew cannot inflate a bundle.

        If ``encode_texts`` is given, each bundle stores the arrays it returns instead of the texts.
        """
        ship_package(docs_df.sparkSession)

        def bundle_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_id = TaskContext.get().partitionId() * _BUNDLES_PER_PARTITION
            for bundle_id, table in enumerate(
                _rebatch_by_size(batches, bundle_bytes), first_id
            ):
                arrays, table = (
                    (encode_texts(table["text"]), table.drop_columns("text"))
                    if encode_texts
                    else ({}, table)
                )
                yield pa.record_batch(
                    to_block_columns(bundle_id, table_to_block(table) | arrays)
                )

        # Alias the passthrough columns by position, because Arrow functions do not support every column name.
        names = {
            name if name in ("doc_id", "text") else f"_{idx}": name
            for idx, name in enumerate(docs_df.columns)
        }
        docs_df = docs_df.toDF(*names)
        blocks_df = write_bucketed_blocks(
            docs_df.mapInArrow(bundle_partition, _BLOCK_SCHEMA), path
        )
        row_schema = (docs_df.drop("text") if encode_texts else docs_df).schema
        return cls(
            blocks_df,
            Shards.of(docs_df.sparkSession, blocks_df.count()),
            row_schema,
            names,
        )

    def annotated(
        self, func: Callable[..., Columns], schema: str, *shuffled_dfs: DataFrame
    ) -> DataFrame:
        """Return the stored rows plus the columns from ``func(bundle, *blocks)``, replacing any of the same name."""
        added_schema = StructType.fromDDL(schema)
        names = self.names | {name: name for name in added_schema.names}
        output_schema = StructType(
            list(
                {
                    names[field.name].lower(): field
                    for field in [*self.fields, *added_schema]
                }.values()
            )
        )

        def annotate_bundle(_: int, bundle: Block, *blocks: Block | None) -> Columns:
            table = block_to_table(bundle)
            return {
                **dict(zip(table.column_names, table.columns)),
                **func(bundle, *blocks),
            }

        return cogroup_blocks(
            annotate_bundle, self.blocks, *shuffled_dfs, schema=output_schema
        ).toDF(*map(names.get, output_schema.names))


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch into tables with about ``target_bytes`` of text each, or less when other columns are wide."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        row_sizes = estimate_row_sizes(table["text"])
        row_sizes += max(0, table.nbytes - row_sizes.sum()) // max(1, len(table))
        chunks = [
            table[row_slice] for row_slice in balanced_slices(row_sizes, target_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
