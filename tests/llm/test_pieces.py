import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fallwatch.llm.pieces import (
    DEFAULT_MODEL,
    crosses_word_boundary,
    decode,
    encode,
    token_digests,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, table, write_tables


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_encode_and_decode_match_sentencepiece(spark, library, routing):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "a",
        "é",
        "中",
        "😀",
        "12",
        ".",
        "�",
        "<unk>",
    ]
    rows = make_edge_case_rows() + [
        (0, "".join(rng.choices(parts, k=rng.randrange(12)))) for _ in range(500)
    ]
    actual = decode(encode(documents(spark, rows), bundle_bytes=4_000)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert (
            row.decoded == library.decode(row.ids) == (row.text or "").replace("▁", " ")
        )


def test_encodes_long_text_with_all_distinct_words(spark, library):
    text = " ".join(f"w{number:x}" for number in range(150_000))
    assert encode(documents(spark, [(1, text)])).first().ids == library.encode(
        text, add_eos=True
    )


def test_null_and_empty_texts_encode_to_eos_only(spark):
    docs = documents(spark, [(1, None), (2, "")])
    assert [row.ids for row in encode(docs).collect()] == [[2], [2]]
    assert [row.ids for row in encode(docs, add_end=False).collect()] == [[], []]


def test_decode_skips_nulls(spark, library):
    ids = library.encode("so it is")
    ids_df = spark.createDataFrame([(None,), ([],), ([None, *ids],)], "ids array<int>")
    assert [row.decoded for row in decode(ids_df).collect()] == [None, "", "so it is"]


def test_crosses_word_boundary_only_when_marker_follows_non_marker():
    assert [
        crosses_word_boundary(piece) for piece in ("▁▁▁", "▁▁a", "a", "a▁", "▁of▁the")
    ] == [0, 0, 0, 1, 1]


def test_token_digests_match_sentencepiece(spark, tmp_path, library, sample):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = (
        make_edge_case_rows() + sample("documents")[["doc_id", "text"]].values.tolist()
    )
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = [
        (
            n,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for n, ids in encoded
    ]
    assert_rows_equal(
        token_digests(spark, write_tables(tmp_path, documents=table(rows))), expected
    )
