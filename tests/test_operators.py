"""Test the generic operators against brute-force references on skewed data with one hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fallwatch.operators.components import connected_components, build_edges_by_key
from fallwatch.operators.ordered import (
    MIN_SLICE_ROWS,
    exact_median,
    recent_values,
    running_count,
    running_max,
    running_min,
    running_sum,
    with_window_measures,
    compute_slice_id,
    total,
)
from fallwatch.operators.risk import readings
from fallwatch.operators.skew import find_hot_keys, salted_join
from fallwatch.operators.spans import merge_spans
from fallwatch.operators.typos import fuzzy_join
from fallwatch.plans.score_history import with_rolling_mean
from tests.builders import at, make_df, risk
from tests.compare import assert_rows_equal, physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 200 + [None] * 70 + [""] * 30 + [f"k{i}" for i in range(200)]
    rows = [
        (rng.choice(keys), i, rng.choice([None, *range(-9, 40)])) for i in range(3_000)
    ]
    return spark.createDataFrame(rows, "key string, number int, value int")


@pytest.mark.parametrize(
    ("partitions", "slice_rows"), [(1, 1), (8, 1), (300, 1), (8, 5_000)]
)
def test_window_measures_match_native_window_functions(
    skewed, configure, partitions, slice_rows
):
    value = F.col("value")
    asc_window = Window.partitionBy("key").orderBy("number")
    desc_window = Window.partitionBy("key").orderBy(F.desc("number"))
    expected = to_sorted_tuples(
        skewed.select(
            "*",
            F.row_number().over(asc_window),
            F.sum(value).over(desc_window),
            F.max(value).over(asc_window),
            F.min(value).over(desc_window),
            F.sum(value).over(Window.partitionBy("key")),
            F.reverse(
                F.collect_list(F.struct(value)).over(asc_window.rowsBetween(-4, 0))
            ).value,
            F.reverse(F.collect_list("number").over(desc_window.rowsBetween(-1, 0))),
        )
    )
    configure({"spark.sql.shuffle.partitions": partitions, MIN_SLICE_ROWS: slice_rows})
    actual_df = with_window_measures(
        skewed,
        ["key"],
        ["number"],
        place=running_count(),
        rest=running_sum(value, backwards=True),
        highest=running_max(value),
        lowest=running_min(value, backwards=True),
        whole=total(value),
        last_five=recent_values(value, 5),
        next_two=recent_values(F.col("number"), 2, backwards=True),
    )
    assert_rows_equal(actual_df, expected)


def test_window_measures_handle_ties_without_partition_key(skewed):
    expected_df = skewed.withColumn(
        "upto", F.count("*").over(Window.partitionBy(F.lit(0)).orderBy("value"))
    )
    assert_rows_equal(
        with_window_measures(skewed, [], ["value"], upto=running_count()),
        to_sorted_tuples(expected_df),
    )


def test_hot_key_burst_is_split_into_small_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) key", "if(id % 3 = 0, id / 1e9, id) time"
    )
    slice_sizes_df = df.groupBy(
        "key", compute_slice_id(df, 60_000, ["key"], ["time"])
    ).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 8 / 2


def test_exact_median(skewed):
    groups = defaultdict(list)
    for key, _, value in to_sorted_tuples(skewed.dropna(subset="value")):
        groups[key].append(value)
    expected = [
        (key, float(statistics.median(values)), len(values))
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(skewed, ["key"], "value"), expected)


def test_rolling_mean_keeps_precision_after_extreme_outlier(spark):
    events_df = make_df(
        spark,
        [
            risk("a", 1e30, at()),
            risk("a", 1.5, at(days=31)),
            risk("a", 2.0, at(days=61)),
        ],
    )
    means_df = with_rolling_mean(
        readings(events_df), timedelta(days=30), "mean"
    ).filter("score < 10")
    assert_rows_equal(means_df.select("score", "mean"), [(1.5, 1.5), (2.0, 1.75)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    tags_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k7", 3), (None, 4), ("unused", 5)],
        "key string, tag int",
    )
    assert_rows_equal(
        salted_join(skewed, tags_df, ["key"], ["number"], how),
        to_sorted_tuples(skewed.join(tags_df, "key", how)),
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="once per lane"):
        salted_join(skewed, skewed, ["key"], ["number"], "full")


def test_aqe_can_split_skewed_partitions_of_salted_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    fact_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    dim_df = spark.range(5_000).groupBy((F.col("id") % 1000).alias("key")).count()
    joined_df = (
        salted_join(fact_df, dim_df, ["key"], ["id"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


def test_find_hot_keys(skewed):
    counts = Counter(key for key, _, _ in to_sorted_tuples(skewed))
    assert_rows_equal(
        find_hot_keys(skewed, "key", 0.1),
        [(key, counts[key], 3_000) for key in ("hot", None)],
    )


def test_incremental_span_merge_matches_single_pass(spark):
    minutes = [0, 30, 61, 62, 92, 200, 210, 230, 260, 291]
    readings_df = readings(
        make_df(
            spark,
            (risk("a", i, at(minutes=minute)) for i, minute in enumerate(minutes)),
        )
    )
    spans_df = readings_df.selectExpr(
        "customer",
        "risk_time AS first_time",
        "risk_time AS last_time",
        "1 AS n",
        "score",
    )

    def merge(df):
        return merge_spans(df, timedelta(minutes=30), ["n"])

    sessions = [(0, 30, 2), (61, 92, 3), (200, 260, 4), (291, 291, 1)]
    expected = [
        ("a", at(minutes=start), at(minutes=end), count)
        for start, end, count in sessions
    ]
    assert_rows_equal(merge(spans_df), expected)
    assert_rows_equal(
        merge(
            merge(spans_df.filter("score % 2 = 0")).union(
                merge(spans_df.filter("score % 2 = 1"))
            )
        ),
        expected,
    )


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 900)),
        (1, 1),
        (2, 3),
        (3, 2),
        (2, 3),
    ]
    roots = (
        {0: 0, 1: 1, 2: 2, 3: 2}
        | dict.fromkeys(chain, 100)
        | dict.fromkeys([999, *range(500, 900)], 500)
    )
    nodes_df = spark.createDataFrame([(node,) for node in roots], "node int")
    assert_rows_equal(
        connected_components(nodes_df, spark.createDataFrame(edges, "a int, b int")),
        roots.items(),
    )


def test_shared_key_produces_one_edge_per_node(spark):
    nodes_df = spark.range(1_000).selectExpr("id AS node", "if(id < 900, 0, id) AS key")
    assert_rows_equal(
        build_edges_by_key(nodes_df), [(0, node, 0) for node in range(1, 900)]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_join_returns_exactly_the_pairs_within_one_edit(spark):
    long_text = "".join(random.Random(2).choices("abc", k=150))
    edits = product((0, 2, 149), (("x", 0), ("x", 1), ("", 1)))
    texts = {
        long_text,
        *(
            long_text[:pos] + inserted + long_text[pos + num_deleted :]
            for pos, (inserted, num_deleted) in edits
        ),
    }
    texts |= {
        "".join(chars)
        for length in range(4)
        for chars in product("aé😀", repeat=length)
    }
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    distances = (
        (left, right, edit_distance(left, right))
        for left, right in product(texts, repeat=2)
    )
    assert_rows_equal(
        fuzzy_join(texts_df.toDF("a"), "a", texts_df.toDF("b"), "b"),
        [pair for pair in distances if pair[2] <= 1],
    )
