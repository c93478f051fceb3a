"""Convert raw documents into token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so no stage is
recomputed and losing an executor only reruns its in-flight tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm import decontamination, language, pieces, simhash, substrings
from fallwatch.llm.tables import read_table, materialize
from fallwatch.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not confidently classified as one of the corpus's labelled languages."""
    return language.filter_by_language(
        docs.select(*DOCUMENT_COLUMNS), language.LanguageModel.fit(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash fingerprints linked by Hamming distance <= 4."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and drop documents that lose all their words."""
    deduped_df = substrings.remove_repeats(docs.select(*DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table, allowing edits to up to 20% of the item's words."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, the token count, and digests of the ids and the decoded text."""
    return pieces.round_trip(docs.select(*DOCUMENT_COLUMNS)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Every stage ignores columns outside ``DOCUMENT_COLUMNS``, accepts nulls in any document column, and returns an
    empty table for empty input. The first stage drops null and empty texts, and the second drops duplicate rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("fallwatch corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
