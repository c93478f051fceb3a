"""Near-duplicate detection with SimHash fingerprints, using the anchors of a covering code as join keys.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Skewed anchors are split into
tiles, and each task emits a spanning forest instead of all matching pairs. Both preserve the connected components.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm.arrays import balanced_slices, concat_ranges
from fallwatch.llm.covering import BITS, CoveringCode, covering_codes
from fallwatch.llm.tables import (
    read_table,
    shuffle_partitions,
    unused_column_name,
    materialize,
)
from fallwatch.llm.workers import ship_package, with_computed_columns
from fallwatch.operators.components import connected_components
from fallwatch.operators.skew import (
    explode_salts,
    top_n_per_key,
    hash_salt,
    salted_join,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_ROWS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 20
# At or above this many fingerprints, wider fields are worth it: 5x the replication for 70x fewer comparisons.
_LARGE_CORPUS_THRESHOLD = 1 << 28


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    def compute_fingerprints(texts: list[bytes]) -> dict:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    return with_computed_columns(docs, compute_fingerprints, "fingerprint long")


def _replicate_to_anchors(
    fingerprints: DataFrame, codes: list[CoveringCode]
) -> DataFrame:
    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for field, code in enumerate(codes):
                row_indices, anchors, is_home = code.anchors(nodes.view(np.uint64))
                anchors = anchors.view(np.int64) * len(codes) + field
                yield pa.record_batch(
                    {"anchor": anchors, "node": nodes[row_indices], "is_home": is_home}
                )

    return fingerprints.mapInArrow(replicate, "anchor long, node long, is_home boolean")


def _assign_tiles(replicas: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each anchor into tiles and return (tile, node, is_home).

    An anchor's home replicas form the build side and all its replicas form the probe side (``visitors``).
    Each build/probe pair within an anchor shares one tile.
    """

    def count_buckets(row_count: Column) -> Column:
        return F.ceil(row_count / tile_rows).cast("int")

    n_build = count_buckets(F.count_if("is_home")).alias("homes")
    n_probe = count_buckets(F.count("*")).alias("visitors")
    hot_keys = materialize(
        replicas.groupBy("anchor").agg(n_build, n_probe).filter("visitors > 1"),
        "crowded-anchors",
    )
    df = (
        replicas.join(hot_keys, "anchor", "left")
        .fillna(1, ["homes", "visitors"])
        .filter("homes > 0")
    )
    join_sides = F.when(F.col("is_home"), F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(False))
    )
    df = df.withColumn("is_home", F.explode(join_sides))
    df = df.withColumn(
        "own", hash_salt(["node"], F.expr("if(is_home, homes, visitors)"))
    )
    df = df.withColumn("other", explode_salts(F.expr("if(is_home, visitors, homes)")))
    tile = F.xxhash64(
        "anchor", F.expr("if(is_home, own, other)"), F.expr("if(is_home, other, own)")
    )
    return df.select(tile.alias("tile"), "node", "is_home")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_edges(table: pa.Table, max_distance: int) -> pa.Table:
    """Compare each tile's probe and build sides, and link each fingerprint to the minimum of its component."""
    table = table.sort_by("tile")
    tiles, nodes, is_home = (
        table[name].to_numpy() for name in ("tile", "node", "is_home")
    )
    unique_nodes, node_ids = np.unique(nodes, return_inverse=True)
    bits = unique_nodes.view(np.uint64)
    build_ids = node_ids[is_home]
    probe_ids = node_ids[~is_home]
    starts, stops = (
        np.searchsorted(tiles[is_home], tiles[~is_home], side)
        for side in ("left", "right")
    )
    roots = np.arange(len(unique_nodes))
    for batch in balanced_slices(stops - starts, _PAIRS_PER_BATCH):
        pair_counts = stops[batch] - starts[batch]
        left = np.repeat(probe_ids[batch], pair_counts)
        right = build_ids[concat_ranges(starts[batch], pair_counts)]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(roots))
    return pa.table(
        {"a": unique_nodes[has_parent], "b": unique_nodes[roots[has_parent]]}
    )


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    field_threshold: int | None = None,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return (fingerprint, root) for each distinct non-null ``fingerprint``, with one root per connected component.

    ``field_threshold`` and ``tile_rows`` trade shuffle size against comparisons and do not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits.")
    spark = fingerprints.sparkSession
    ship_package(spark)
    partitions = shuffle_partitions(spark)
    nodes = fingerprints.select(F.col("fingerprint").alias("node")).dropna().distinct()
    nodes = materialize(nodes, "distinct-fingerprints")
    count = nodes.count()
    if field_threshold is None:
        field_threshold = 1 if count < _LARGE_CORPUS_THRESHOLD else 2
    codes = covering_codes(max_distance, field_threshold)
    cells = partitions * max(
        1,
        math.ceil(
            count
            * sum(code.replication for code in codes)
            / _ROWS_PER_BATCH
            / partitions
        ),
    )
    tiled = _assign_tiles(
        _replicate_to_anchors(
            nodes.repartition(spark.sparkContext.defaultParallelism), codes
        ),
        tile_rows,
    )
    by_cell = tiled.withColumn(
        "cell", F.pmod("tile", F.lit(cells)).cast("int")
    ).repartitionById(partitions, "cell")
    edges = by_cell.groupBy("cell").applyInArrow(
        lambda table: _spanning_edges(table, max_distance), "a long, b long"
    )
    return connected_components(nodes, edges).withColumnRenamed("node", "fingerprint")


def _min_key_per_group(
    fingerprints: DataFrame, key: str, max_distance: int
) -> DataFrame:
    """Return (fingerprint, least), where ``least`` is the minimum ``key`` in the fingerprint's group."""
    minima = fingerprints.groupBy("fingerprint").agg(F.min(key).alias("own"))
    minima = materialize(
        minima.join(fingerprint_groups(fingerprints, max_distance), "fingerprint"),
        "fingerprint-groups",
    )
    per_group = minima.groupBy("root").agg(F.min("own").alias("least"))
    return salted_join(
        minima, per_group, ["root"], ["fingerprint"], may_broadcast=True
    ).select("fingerprint", "least")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, labelling each connected component with its minimum id.

    Two documents match if their fingerprints are within Hamming distance ``max_distance``. Fingerprints cover
    the full text, with A-Z lower-cased. A text shorter than a shingle counts as one shingle. A text that is null
    or has no words gets fingerprint zero and is matched normally. Duplicate rows are preserved. Rows with a null
    id are matched too, but ``component_id`` is null only if all ids in the group are. Other columns are ignored.
    """
    hashed = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    min_ids = _min_key_per_group(hashed, "doc_id", max_distance)
    labelled = salted_join(
        hashed, min_ids, ["fingerprint"], ["doc_id"], may_broadcast=True
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return labelled.select(
        "doc_id",
        hex_fingerprint.alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group of ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id, ordering nulls last. Ties are broken by a hash of the text.
    """
    key = unused_column_name(docs, "identity")
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    # Match the nullable type of the materialized key, or the join would cast it and shuffle the texts again.
    keyed = docs.withColumn(key, sort_key.cast(docs.select(sort_key).dtypes[0][1]))
    hashed = materialize(
        with_fingerprints(keyed.select(key, "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    grouped = salted_join(
        hashed,
        fingerprint_groups(hashed, max_distance),
        ["fingerprint"],
        [key],
        may_broadcast=True,
    )
    canonical_keys = grouped.groupBy("root").agg(F.min(key).alias(key))
    rank_col = unused_column_name(keyed, "place")
    deduplicated = top_n_per_key(keyed, [key], [F.col(key)], 1, rank_col)
    return deduplicated.join(canonical_keys, key, "left_semi").drop(key, rank_col)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
