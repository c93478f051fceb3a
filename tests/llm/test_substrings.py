import random

import duckdb
import pytest

from fallwatch.llm.blocks import Shards, table_to_block
from fallwatch.llm.substrings import (
    KEPT_WORD_DIGESTS_SQL,
    _Bundle,
    kept_word_digests,
    remove_repeats,
)
from tests.compare import assert_tables_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    split,
    table,
    write_tables,
)


def removed_positions(rows, window):
    """Yield each row's word positions covered by a window that also occurs under a smaller doc_id (brute force)."""
    min_doc_ids = {}
    for doc_id, text in rows:
        words = split(text)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            key = tuple(words[start : start + window])
            min_doc_ids[key] = min(min_doc_ids.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        words = split(text)
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        repeat_starts = [
            start
            for start in starts
            if min_doc_ids[tuple(words[start : start + window])] < doc_id
        ]
        yield {start + offset for start in repeat_starts for offset in range(window)}


def assert_matches_brute_force(spark, rows, window, bundle_bytes):
    indexed_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "n int, doc_id long, text string"
    )
    results = sorted(
        remove_repeats(indexed_df.coalesce(3), window, bundle_bytes).collect()
    )
    for row, (_, text), removed in zip(
        results, rows, removed_positions(rows, window), strict=True
    ):
        assert split(row.text) == [
            word for position, word in enumerate(split(text)) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(split(text)), len(removed))
        assert {
            position for start, stop in row.repeats for position in range(start, stop)
        } == removed
        assert all(
            previous.stop < current.start
            for previous, current in zip(row.repeats, row.repeats[1:])
        )
        assert removed or row.text == text


@pytest.mark.parametrize("window", [1, 9, 12])
def test_two_word_vocabulary_with_many_contexts_per_block(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(70))))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, 900)


def test_edge_case_rows_match_brute_force(spark, routing):
    assert_matches_brute_force(spark, make_edge_case_rows(), 50, 400)


def test_removes_50_word_but_not_49_word_repeats_at_every_alignment(spark):
    rows = []
    for shift in range(26):
        for length in (49, 50):
            passage, doc_id = generate_text(length, 100 * shift + length), len(rows)
            rows += [
                (doc_id, f"{'p ' * shift}{passage} q"),
                (doc_id + 1, f"r r r {passage} s"),
            ]
    results = remove_repeats(documents(spark, rows), bundle_bytes=3_000).collect()
    assert {row.doc_id: row.n_removed for row in results} == {
        doc_id: 50 * (doc_id % 4 == 3) for doc_id, _ in rows
    }


def test_removes_only_shared_phrases_of_at_least_50_words(spark):
    rng = random.Random(0)
    words = split(generate_text(300, 0))
    phrases = [
        words[(start := rng.randrange(200)) : start + length] for length in range(5, 90)
    ]
    rows = [
        (rng.randrange(999), " ".join([generate_text(n % 31, n), *phrase, "end"]))
        for n, phrase in enumerate(phrases)
    ]
    assert_matches_brute_force(spark, rows, 50, 4_000)


def test_bundle_probes_every_span_but_emits_far_fewer_keys_than_words():
    bundle = _Bundle(
        table_to_block(
            table([(doc_id, generate_text(1_000, doc_id)) for doc_id in range(20)])
        ),
        50,
    )
    probes, counts = bundle.probes()
    assert counts.sum() == 20 * 976
    assert len(probes.questions(0, Shards(4, 512))["to"]) < 20_000 / 6


def test_remaining_text_preserves_inner_whitespace(spark):
    rows = [(1, "a b c"), (2, " x\ty\na  b\nc\n\nz w\n"), (3, "x\n\na b c ")]
    results = (
        remove_repeats(documents(spark, rows), window=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in results] == ["a b c", "x\ty\nz w", "x"]


def test_kept_word_digests_match_reference_sql(spark, tmp_path, sample):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 30_000]
    rows += (
        sample("documents").query("n_chars < 1500")[["doc_id", "text"]].values.tolist()
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", table(rows))
            .sql(KEPT_WORD_DIGESTS_SQL)
            .to_arrow_table()
        )
    assert_tables_equal(
        kept_word_digests(spark, write_tables(tmp_path, documents=table(rows))),
        expected,
    )
