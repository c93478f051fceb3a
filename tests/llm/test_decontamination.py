import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fallwatch.llm.decontamination import (
    document_leaks,
    drop_contaminated,
    myers_distance,
    with_leaks,
)
from tests.compare import physical_plan
from tests.llm.corpus import documents, generate_text

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, by dynamic programming."""
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_myers_distance_matches_reference(pattern, text):
    assert myers_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(5, 16)) for _ in range(20)]
    texts = [rng.choices("abcde", k=rng.randrange(60)) for _ in range(150)]
    benchmark = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    actual = (
        with_leaks(docs, benchmark, 0.25, block_bytes=block_bytes)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        [
            (n, edits)
            for n, item in enumerate(items)
            if (edits := reference_edit_distance(item, text)) <= len(item) // 4
        ]
        for text in texts
    ]
    assert [list(map(tuple, row.leaks)) for row in actual] == expected and sum(
        map(len, expected)
    ) > 50


def test_matches_items_within_max_edit_distance_ignoring_case_and_punctuation(spark):
    item = generate_text(30, 1).split()

    def replace_words(positions):
        return " ".join(
            "changed" if i in positions else word for i, word in enumerate(item)
        )

    texts = [
        ", ".join(item).upper(),
        f"{generate_text(50_000, 2)} {replace_words(range(2, 30, 5))}",
        replace_words(range(1, 29, 4)),
    ]
    texts += [" ".join(item[:15]), " ".join(item[15:]), "ka", None, ""]
    edge_case_items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (None, " ".join(item)),
        (8, None),
        (9, ""),
        (10, "ka"),
    ]
    docs, benchmark = documents(spark, list(enumerate(texts))).coalesce(
        1
    ), spark.createDataFrame(edge_case_items, ITEM_SCHEMA)
    actual = [
        list(map(tuple, row.leaks)) for row in with_leaks(docs, benchmark).collect()
    ]
    assert actual == [[(None, 0), (7, 0)], [(None, 6), (7, 6)], *[[]] * 6]
    docs = docs.selectExpr("*", "1 AS leaks")
    assert (
        drop_contaminated(docs, benchmark).collect()
        == docs.filter("doc_id > 1").collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_document_leaks_flags_sample_contamination_without_shuffle(
    spark, sample_dir, sample
):
    items = [" ".join(text.split()) for text in sample("benchmark").text]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in sample("documents")[["doc_id", "text"]].values
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result_df = document_leaks(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    flagged_ids = {row.doc_id for row in result_df.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
