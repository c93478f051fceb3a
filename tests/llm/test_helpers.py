"""Tests for the array, word and block helpers shared by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fallwatch.llm.arrays import (
    factorize_keys,
    balanced_slices,
    hash_rows,
    rolling_hashes,
    rolling_minima,
    factorize_rows,
)
from fallwatch.llm.blocks import (
    Bundles,
    Shards,
    to_block_columns,
    cogroup_blocks,
    block_to_table,
)
from fallwatch.llm.words import Words, distinct, string_hashes, text_bytes
from fallwatch.llm.workers import ship_package
from tests.compare import physical_plan
from tests.llm.corpus import documents, generate_text


@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 9)
    )
)
def test_factorize_keys_matches_numpy_even_when_only_low_bits_differ(keys):
    keys = np.array(keys, np.uint64)
    for actual, expected in zip(
        factorize_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40, 2**62])] * 3), min_size=1))
def test_factorize_rows_is_exact_when_composite_key_overflows(rows):
    assert factorize_rows(*np.array(rows).T).tolist() == [
        sorted(set(rows)).index(row) for row in rows
    ]


@given(
    st.lists(st.binary(max_size=60) | st.text("ab \0\n", max_size=60).map(str.encode))
)
def test_words_match_builtin_split_and_hash_without_collisions(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_rolling_hash_depends_only_on_window_contents():
    hashes = rolling_hashes(
        hash_rows(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1])), 3
    ).tolist()
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6


@given(st.lists(st.integers(0, 99), max_size=40), st.integers(1, 20))
def test_rolling_minima_match_brute_force(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_minima(np.array(values, int), width).tolist() == expected


@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_balanced_slices_cover_input_within_budget(weights, budget):
    parts = [weights[part] for part in balanced_slices(np.array(weights, int), budget)]
    assert sum(parts, []) == weights
    assert all(sum(part[:-1]) <= budget for part in parts)


@pytest.fixture
def bundles(spark, tmp_path, routing):
    """Return a skewed corpus in which one hot key accounts for a third of all words."""
    rows = [(doc_id, "hot " * 50 + generate_text(100, doc_id)) for doc_id in range(120)]
    return Bundles.store(documents(spark, rows), str(tmp_path / "bundles"), 6_000)


@pytest.mark.parametrize(
    ("count", "merged"), [(1, 1), (20, 20), (100, 32), (1_001, 251)]
)
def test_merging_shards_preserves_parallelism(count, merged):
    assert Shards(count, 512).merged(4, cores=8) == Shards(merged, 512)


def test_lookup_routes_each_key_to_one_shard_without_hot_key_skew(spark, bundles):
    shards = bundles.shards

    def get_distinct_words(bundle):
        return distinct(Words(text_bytes(block_to_table(bundle)["text"])).strings())[0]

    def validate_responses(bundle, responses):
        words = get_distinct_words(bundle)
        results = shards.answers(responses, string_hashes(words))
        is_correct = (
            results["echo"] == words
            and (results["shard"] == shards.owners(string_hashes(words))).all()
        )
        return {"right": pa.repeat(bool(is_correct), len(block_to_table(bundle)))}

    def build_requests(bundle_id, bundle):
        return shards.ask(
            bundle_id,
            string_hashes(get_distinct_words(bundle)),
            word=get_distinct_words(bundle),
        )

    def echo_requests(shard, requests):
        return Shards.reply(
            requests, echo=requests["word"], shard=np.full(len(requests["word"]), shard)
        )

    request_blocks = shards.send(build_requests, bundles.blocks)
    loads_df = cogroup_blocks(
        lambda _, requests: {"keys": [len(requests["word"])]},
        None,
        request_blocks,
        schema="keys long",
    )
    max_load, mean_load, num_shards = loads_df.agg(
        F.max("keys"), F.avg("keys"), F.count("*")
    ).first()
    assert num_shards == shards.count > 9 and max_load < 1.6 * mean_load
    validated_df = bundles.annotated(
        validate_responses,
        "right boolean",
        shards.send(echo_requests, None, request_blocks),
    )
    assert validated_df.filter("`right`").count() == 120
    assert "Bucketed: true" in physical_plan(validated_df)
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_relay_load_is_balanced_with_sparse_bundle_ids(spark):
    ship_package(spark)
    bundle_ids = [
        partition * 1_000_003 + offset
        for partition in range(10)
        for offset in range(10)
    ]
    source_blocks = pa.concat_tables(
        pa.table(to_block_columns(bundle_id, {"to": np.zeros(1, int)}))
        for bundle_id in bundle_ids
    )
    routed_blocks = Shards(100, 10).send(
        lambda _, rows: {**rows, "one": np.ones(1, int)},
        spark.createDataFrame(source_blocks),
    )
    # The last hop produces one block for each relay that forwarded rows to the shard.
    loads_df = cogroup_blocks(
        lambda _, rows: {"n": [len(rows["one"])]}, routed_blocks, schema="n long"
    )
    loads = [row.n for row in loads_df.collect()]
    assert len(loads) == 10 and sum(loads) == 100 and max(loads) <= 20
