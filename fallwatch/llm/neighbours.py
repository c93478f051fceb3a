"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Queries probe leaves in
best-bin-first order. The probe count is calibrated by increasing it until sampled queries reach the target recall
against ground truth from one full scan. Queries and indexed rows are cogrouped into *tiles* of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm.arrays import balanced_slices, run_starts
from fallwatch.llm.kmeans_tree import KMeansTree
from fallwatch.llm.tables import read_table, shuffle_partitions, materialize
from fallwatch.llm.workers import ship_package

QUERY_ID_MODULUS = 50

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_VALUES_PER_BATCH = 1 << 21
_MIN_LEAF_POINTS = 4
_MIN_CELL_ROWS = 256
_GROWTH_FACTOR = 1.1
# Exceeds the rounding error of a matrix product, which can differ between identical vectors.
_ROUNDING_TOLERANCE = 1e-9


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _sample(vectors: DataFrame, rows: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` vectors by hashing their ids."""
    unit_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / (1 << 40)
    sample = (
        vectors.filter(unit_hash < 2 * sample_size / rows)
        .orderBy(unit_hash)
        .limit(sample_size)
        .toArrow()
    )
    return sample if len(sample) else vectors.limit(sample_size).toArrow()


@dataclass(frozen=True)
class _Vectors:
    """Ids and double-precision vectors, each scaled by a power of two, which preserves cosine similarity."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "_Vectors":
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        values = np.zeros((len(rows), max(dimensions, lengths.max(initial=0))))
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            rows["embedding"]
        ).to_numpy()
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            rows["vec_id"].to_numpy(),
            values[:, :dimensions],
            np.sqrt((values * values).sum(axis=1)),
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    @property
    def directions(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def _top_k_indices(
    groups: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` distinct rows in each group, ordered by distance and id."""
    order = np.lexsort((ids, distances, groups))
    order = order[run_starts(groups[order], distances[order], ids[order])]
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < k
    ]


def _candidate_pairs(
    queries: _Vectors, rows: _Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, row) index arrays that cover each query's ``k`` nearest neighbours, including ties."""
    duplicate_groups = np.unique(
        np.ascontiguousarray(rows.values).view(f"V{8 * rows.values.shape[1]}"),
        return_inverse=True,
    )[1]
    # Among duplicate vectors only the smallest ids can make the top k. Keep one extra in case of a self-match.
    eligible = _top_k_indices(
        duplicate_groups.ravel(), rows.ids, np.zeros(len(rows.ids)), k + 1
    )
    ids = rows.ids[eligible]
    unit_vectors = rows[eligible].directions
    for batch_slice in balanced_slices(
        np.full(len(queries.ids), len(ids)), _VALUES_PER_BATCH
    ):
        cosines = queries[batch_slice].directions @ unit_vectors.T
        cosines[queries.ids[batch_slice, None] == ids] = -math.inf
        kth = max(0, len(ids) - k)
        query_idx, row_idx = np.nonzero(
            cosines > np.partition(cosines, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
        yield query_idx + batch_slice.start, eligible[row_idx]


def _rerank_candidates(
    queries: _Vectors, rows: _Vectors, leaves: np.ndarray, pairs: list, k: int
) -> pa.Table:
    """Score candidate pairs by exact cosine similarity and keep the top ``k`` per query."""
    query_idx, row_idx = (np.concatenate(indices) for indices in zip(*pairs))
    scores = np.empty(len(query_idx))
    for batch_slice in balanced_slices(
        np.full(len(query_idx), rows.values.shape[1]), _VALUES_PER_BATCH
    ):
        left = queries[query_idx[batch_slice]]
        right = rows[row_idx[batch_slice]]
        scores[batch_slice] = (left.values * right.values).sum(axis=1) / (
            left.norms * right.norms
        )
    top_k = _top_k_indices(query_idx, rows.ids[row_idx], -scores, k)
    query_idx = query_idx[top_k]
    row_idx = row_idx[top_k]
    scores = scores[top_k]
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": rows.ids[row_idx],
            "score": scores,
            "leaf": leaves[row_idx],
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark applies the limit in each task before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.groupBy("query_id", "rank", "vec_id", "score").agg(
        F.min("leaf").alias("leaf")
    )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall it achieved on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-means tree and all valid vectors with their leaf assignments.

    A row is excluded if its ``vec_id`` is null, or if its ``embedding`` is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, and other columns
    are ignored.
    """

    tree: KMeansTree
    dimensions: int
    rows: DataFrame
    leaf_sizes: dict[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_rows: int = 64,
        sample_values: int = 1 << 22,
    ) -> "NeighbourIndex":
        """Build an index targeting ``leaf_rows`` rows per leaf, fitted on at most ``sample_values`` total components."""
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        ship_package(spark)
        num_vectors, dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        if not num_vectors:
            return cls(
                KMeansTree({}), 1, valid_vectors.withColumn("leaf", F.lit(0)), {}
            )
        sample = _Vectors.of(
            _sample(valid_vectors, num_vectors, max(1, sample_values // dimensions)),
            dimensions,
        )
        leaf_points = max(_MIN_LEAF_POINTS, leaf_rows * len(sample.ids) // num_vectors)
        tree = KMeansTree.fit(
            sample.directions.astype(np.float32), branching, leaf_points
        )
        tree_bc = spark.sparkContext.broadcast(tree)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    tree_bc.value.leaves_of(_Vectors.of(batch, dimensions).directions),
                )

        rows = materialize(
            valid_vectors.mapInArrow(
                assign_leaves, valid_vectors.withColumn("leaf", F.lit(0)).schema
            ),
            "vector-index",
        )
        return cls(tree, dimensions, rows, dict(rows.groupBy("leaf").count().collect()))

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, sample_size: int = 512
    ) -> Calibration:
        """Increase the probe count until sampled queries reach ``target_recall`` with a margin of two standard errors."""
        queries = _filter_valid_vectors(queries)
        num_queries = queries.count()
        if not num_queries or not self.leaf_sizes:
            return Calibration(1, 1.0)
        dimensions = self.dimensions
        sample = _Vectors.of(_sample(queries, num_queries, sample_size), dimensions)
        sample_bc = queries.sparkSession.sparkContext.broadcast(sample)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _Vectors.of(batch, dimensions)
                pairs = list(_candidate_pairs(sample_bc.value, rows, k))
                yield from _rerank_candidates(
                    sample_bc.value, rows, batch["leaf"].to_numpy(), pairs, k
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(brute_force_search, _NEIGHBOURS_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        required_visits = []
        for query_id, unit_vector in zip(sample.ids.tolist(), sample.directions):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bins_first(unit_vector), 1)
            }
            required_visits += [
                leaf_ranks[leaf] for leaf in true_leaves.get(query_id, ())
            ]
        visits = 1
        while True:
            recall = float(np.mean(np.array(required_visits or [1]) <= visits))
            if recall - 2 * math.sqrt(recall * (1 - recall) / len(sample.ids)) >= min(
                target_recall, 1
            ):
                return Calibration(visits, recall)
            visits = math.ceil(visits * _GROWTH_FACTOR)

    def search(
        self, queries: DataFrame, k: int, visits: int, tile_rows: int = 8192
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's top ``k`` neighbours in its first ``visits`` leaves.

        More leaves are probed if needed to find enough candidates. Self-matches are excluded, ties go to the
        smaller id, and ``score`` is the exact cosine similarity. Each tile is limited to roughly ``tile_rows``
        indexed rows and as many queries.
        """
        spark = queries.sparkSession
        dimensions = self.dimensions
        cell_rows = min(
            tile_rows,
            max(
                _MIN_CELL_ROWS,
                sum(self.leaf_sizes.values()) // shuffle_partitions(spark),
            ),
        )
        leaf_to_cell, cell_sizes = self._cells(cell_rows)
        probes = materialize(
            self._probes(queries, k, visits, leaf_to_cell), "vector-probes"
        )
        # Safe to broadcast: both tables have at most one row per leaf, and there are fewer leaves than sampled vectors.
        cells = F.broadcast(
            spark.createDataFrame(list(leaf_to_cell.items()), "leaf int, cell int")
        )
        tilings = [
            (
                cell,
                math.ceil(cell_sizes[cell] / cell_rows),
                math.ceil(num_queries / tile_rows),
            )
            for cell, num_queries in probes.groupBy("cell").count().collect()
        ]

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            tiling = F.broadcast(
                spark.createDataFrame(
                    tilings, "cell int, row_parts int, query_parts int"
                )
            )
            salt = F.pmod(
                F.xxhash64("vec_id", F.monotonically_increasing_id()),
                F.col(f"{side}_parts"),
            ).cast("int")
            df = df.join(tiling, "cell").withColumn(f"{side}_part", salt)
            df = df.withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
            )
            return df.groupBy("cell", "row_part", "query_part")

        def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            tile_queries = _Vectors.of(query_table, dimensions)
            rows = _Vectors.of(index_table, dimensions)
            probe_queries, probe_leaves = (
                fn(query_table["leaves"]).to_numpy()
                for fn in (pc.list_parent_indices, pc.list_flatten)
            )
            leaves = index_table["leaf"].to_numpy()
            pairs = [(np.empty(0, int), np.empty(0, int))]
            for leaf in np.intersect1d(leaves, probe_leaves):
                query_idx, row_idx = probe_queries[
                    probe_leaves == leaf
                ], np.flatnonzero(leaves == leaf)
                pairs += [
                    (query_idx[i], row_idx[j])
                    for i, j in _candidate_pairs(
                        tile_queries[query_idx], rows[row_idx], k
                    )
                ]
            return _rerank_candidates(tile_queries, rows, leaves, pairs, k)

        tiles = group_by_tile(probes, "query", "row").cogroup(
            group_by_tile(self.rows.join(cells, "leaf"), "row", "query")
        )
        return _top_k_per_query(
            tiles.applyInArrow(search_tile, _NEIGHBOURS_SCHEMA), k
        ).drop("leaf")

    def _cells(self, cell_rows: int) -> tuple[dict[int, int], list[int]]:
        """Pack adjacent leaves into cells, so that a query is shuffled once per cell rather than once per leaf."""
        leaf_to_cell, cell_sizes = {}, []
        for leaf, size in sorted(self.leaf_sizes.items()):
            if not cell_sizes or cell_sizes[-1] + size > cell_rows:
                cell_sizes.append(0)
            cell_sizes[-1] += size
            leaf_to_cell[leaf] = len(cell_sizes) - 1
        return leaf_to_cell, cell_sizes

    def _probes(
        self, queries: DataFrame, k: int, visits: int, leaf_to_cell: dict[int, int]
    ) -> DataFrame:
        """Return one row per query and probed cell, listing the leaves to search in that cell."""
        distinct_id_counts = dict(
            self.rows.groupBy("leaf").agg(F.count_distinct("vec_id")).collect()
        )
        routing_bc = queries.sparkSession.sparkContext.broadcast(
            (self.tree, distinct_id_counts, leaf_to_cell)
        )
        dimensions = self.dimensions
        queries = _filter_valid_vectors(queries)

        def route_query(unit_vector: np.ndarray) -> dict[int, list[int]]:
            tree, leaf_sizes, cells = routing_bc.value
            leaves_by_cell, num_candidates = {}, 0
            for rank, leaf in enumerate(tree.best_bins_first(unit_vector)):
                if rank >= visits and num_candidates > k:
                    break
                if leaf in leaf_sizes:
                    leaves_by_cell.setdefault(cells[leaf], []).append(leaf)
                    num_candidates += leaf_sizes[leaf]
            return leaves_by_cell

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, unit_vector in enumerate(
                    _Vectors.of(batch, dimensions).directions
                ):
                    leaves_by_cell = route_query(unit_vector)
                    replicas = batch.take(
                        np.full(len(leaves_by_cell), row_idx)
                    ).append_column("cell", pa.array(leaves_by_cell, pa.int32()))
                    yield replicas.append_column(
                        "leaves",
                        pa.array(leaves_by_cell.values(), pa.list_(pa.int32())),
                    )

        return queries.mapInArrow(
            generate_probes, f"{queries.schema.toDDL()}, cell int, leaves array<int>"
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, target_recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search an index. The result is empty if there are no valid vectors or queries."""
    index = NeighbourIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, target_recall).visits)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )
