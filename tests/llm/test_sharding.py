import zlib
from collections import Counter

import pytest

from fallwatch.llm.sharding import assign_shards, document_shards, write_shards
from tests.compare import physical_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    table,
    write_tables,
)


def make_variable_length_rows(num_rows):
    return [(n, f"{n} " + "é" * (n % 97)) for n in range(num_rows)]


def shard_sizes(assignments):
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in assignments.groupby("shard")
    )
    return assignments.groupby("shard")["size"].sum()


@pytest.mark.parametrize("shards", [1, 8, 13])
def test_shard_boundaries_are_within_tolerance_or_at_nearest_document(spark, shards):
    assignments = assign_shards(
        documents(spark, make_variable_length_rows(5_000)), shards
    ).toPandas()
    sizes = shard_sizes(assignments)
    assert sizes.index.tolist() == list(range(shards))
    boundary_errors = (sizes.cumsum() - sizes.mean() * (sizes.index + 1)).abs()
    assert boundary_errors.max() <= max(
        0.001 * sizes.mean(), assignments["size"].max() / 2
    )


@pytest.mark.parametrize(
    "hot",
    [
        lambda n: (-n, "copy " * 20),
        lambda n: (None, "copy " * 20),
        lambda n: (-n, None),
    ],
)
def test_hot_key_does_not_skew_shards_or_tasks(spark, hot):
    rows = make_variable_length_rows(4_000) + [hot(n) for n in range(2_000)]
    assignments = (
        assign_shards(documents(spark, rows))
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    sizes = shard_sizes(assignments)
    assert len(assignments) == len(rows) and sizes.max() < 1.05 * sizes.mean()
    assert assignments.task.value_counts().max() < len(rows) / 5


def test_small_duplicate_groups_stay_in_one_shard(spark):
    assignments = assign_shards(
        documents(spark, [(n, f"text {n // 10:04}") for n in range(5_030)])
    ).toPandas()
    assert assignments.groupby("text").shard.nunique().max() == 1


def test_written_shards_match_assignments_regardless_of_input_order(spark, tmp_path):
    rows = make_variable_length_rows(500)
    write_shards(documents(spark, rows[::-1]), str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df, *columns) == to_multiset(
        assign_shards(documents(spark, rows)), *columns
    )


def test_document_shards_handles_edge_case_rows_with_one_shuffle_and_no_python_udfs(
    spark, tmp_path
):
    result_df = document_shards(
        spark, write_tables(tmp_path, documents=table(make_edge_case_rows()))
    )
    plan = physical_plan(result_df)
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    )
    assert (
        to_multiset(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert set(shard_sizes(result_df.toPandas()).index) <= set(range(8))
