"""Shared tests for all document operators: empty input, invalid UTF-8 and column name collisions."""

import pytest
from pyspark.sql import functions as F

from fallwatch.llm import (
    decontamination,
    katz,
    language,
    pieces,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from tests.llm.corpus import documents, make_edge_case_rows


def languages_of(docs):
    return language.identify_languages(docs, language.LanguageModel.fit(docs))


def toxicity_of(docs):
    labels = docs.selectExpr(
        "doc_id", "int(doc_id = 7) AS toxic", "1 AS text", "2 AS draw"
    )
    return toxicity.score_toxicity(docs, toxicity.ToxicityModel.fit(docs, labels))


# Each operator with the columns that it adds.
OPERATORS = {
    "simhash": (simhash.near_duplicate_groups, {"fingerprint", "component_id"}),
    "language": (languages_of, {"lang_pred", "score"}),
    "substrings": (substrings.remove_repeats, {"n_words", "n_removed", "repeats"}),
    "pieces": (pieces.round_trip, {"ids", "n_tokens", "ids_sha256", "decoded_sha256"}),
    "katz": (
        lambda docs: katz.KatzModel.fit(docs).score(docs),
        {"n_tokens", "n_known", "base_score", "score"},
    ),
    "toxicity": (toxicity_of, {"score", "predicted"}),
    "sharding": (sharding.assign_shards, {"size", "shard", "slot"}),
    "leaks": (
        lambda docs: decontamination.with_leaks(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        {"leaks"},
    ),
}
INTERNAL_COLUMNS = "block payload rows to computed draw toxic key sort_key key_range more_leaks root node _lane place".split()

parametrize_operators = pytest.mark.parametrize(
    ("operator", "added"), OPERATORS.values(), ids=OPERATORS
)


@parametrize_operators
def test_empty_input_returns_empty_result(spark, operator, added):
    result_df = operator(documents(spark, []))
    assert added <= set(result_df.columns) and result_df.collect() == []


@parametrize_operators
def test_overwrites_output_columns_and_preserves_other_columns(spark, operator, added):
    # Synthetic bytes that are not valid UTF-8.
    malformed_text = F.when(
        F.col("doc_id") == 4, F.lit(b"bad \xff\xc3 bytes").cast("string")
    ).otherwise(F.col("text"))
    extra_columns = {name: F.lit("mine") for name in [*INTERNAL_COLUMNS, "odd name.`x"]}
    extra_columns |= {
        "seen": F.timestamp_seconds(F.lit(7)),
        "tags": F.create_map(F.lit("a"), F.array(F.lit(1))),
    }
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"text": malformed_text, **extra_columns}
    )
    result_df = operator(
        docs.withColumns({name.upper(): F.lit("stale") for name in added})
    )
    rows = [row.asDict() for row in result_df.drop("text").collect()]
    original = docs.drop("text").first()
    assert len(rows) == len(make_edge_case_rows()) and len(
        {name.lower() for name in result_df.columns}
    ) == len(result_df.columns)
    assert all(row[name] != "stale" for row in rows for name in added)
    assert all(
        row[name] == original[name]
        for row in rows
        for name in extra_columns.keys() & row.keys()
    )
