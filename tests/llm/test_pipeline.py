import os

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fallwatch.llm.pieces import DEFAULT_MODEL
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    write_tables,
)

BENCHMARK_TEXT = generate_text(30, -1)
BENCHMARK = pa.table({"item_id": [1, None], "text": [BENCHMARK_TEXT, None]})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(400, n, lang), lang)
        for n, lang in enumerate(["north", "south"] * 15)
    ]
    duplicate_passage = " ".join(clean_rows[0][1].split()[10:80])
    unique_text = generate_text(200, -2)
    dirty_texts = {
        100: "12 34 !!",
        101: clean_rows[2][1],
        102: f"{unique_text} {duplicate_passage}",
        103: duplicate_passage,
        104: f"{generate_text(99, -3)} {BENCHMARK_TEXT}",
    }
    data_dir = write_tables(
        tmp_path,
        documents=table([*clean_rows, *dirty_texts.items()]),
        benchmark=BENCHMARK,
    )
    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.toArrow().schema == DOCUMENT_SCHEMA
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    expected_dirty_ids = [
        [101, 102, 103, 104],
        [102, 103, 104],
        [102, 104],
        [102],
        [102],
    ]
    assert ids_by_stage == [[*range(30), *ids] for ids in expected_dirty_ids]
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    texts = {row.doc_id: tokenizer.decode(row.ids) for row in docs.collect()}
    assert texts == {doc_id: text for doc_id, text, _ in clean_rows} | {
        102: unique_text
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    input_table = table([*make_edge_case_rows(), (11, BENCHMARK_TEXT, None)])
    for column in ("score", "fingerprint", "n_removed", "leaks", "ids"):
        input_table = input_table.append_column(
            column, pa.nulls(len(input_table), pa.string())
        )
    actual = stage(
        spark,
        spark.createDataFrame(input_table),
        write_tables(tmp_path, benchmark=BENCHMARK),
    ).collect()
    dropped_counts = {
        "language_id": 4,
        "simhash_near_dedup": 6,
        "substring_dedup": 1,
        "decontamination": 1,
    }
    assert len(actual) == len(input_table) - dropped_counts.get(name, 0)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=table([]), benchmark=BENCHMARK)
        ).collect()
        == []
    )
