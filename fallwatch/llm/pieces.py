"""SentencePiece encoding and decoding using a lookup table of the corpus's distinct chunks.

SentencePiece represents whitespace with the marker "▁". If no piece has a marker after a non-marker character,
no piece can cross a word boundary. A text can then be split into *chunks*, each a word with its leading markers,
that are tokenised independently. Each distinct chunk in the corpus is encoded once, in the shard that owns it,
and its token ids are joined back to every occurrence.
"""

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fallwatch.llm.arrays import lengths_to_offsets
from fallwatch.llm.blocks import (
    Block,
    Bundles,
    Shards,
    lengths_and_bytes,
    block_to_table,
)
from fallwatch.llm.tables import read_table
from fallwatch.llm.words import byte_strings, distinct, string_hashes, text_bytes
from fallwatch.llm.workers import Columns, ship_package
from fallwatch.session import new_scratch_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger bundles deduplicate more chunks locally, which reduces shuffle volume.
_BUNDLE_BYTES = 8 << 20
# A shard receives only deduplicated chunks, so it can hold several bundles' worth.
_BUNDLES_PER_SHARD = 4
_CHUNKS_PER_BATCH = 1 << 16
_WORD_BOUNDARY_MARKER = "▁"
# Protobuf bytes that disable normalisation when appended to a model: field 3 (the normaliser) with an empty
# character map (2), no dummy prefix (3) and no whitespace removal (4).
_NO_NORMALISER = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def crosses_word_boundary(piece: str) -> bool:
    return _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)


def _read_model(path: str | None) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


@lru_cache(maxsize=4)
def _load_processor(model: bytes, normalising: bool = True) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=model if normalising else model + _NO_NORMALISER, num_threads=1
    )


class _Chunks:
    """A bundle's dictionary-encoded chunks: the distinct values, a code per occurrence, and each text's offset."""

    def __init__(self, bundle: Block, model: bytes) -> None:
        processor = _load_processor(model)
        normalised = [
            processor.normalize(text) or b""
            for text in text_bytes(block_to_table(bundle)["text"])
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        first, second, third = _WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        text_starts = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-1) != 3]] = (
            is_boundary[text_starts]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(boundaries, text_starts)
        self.distinct, self.codes = distinct(byte_strings(data, boundaries))
        self.hashes = string_hashes(self.distinct)

    def ids(
        self, encoded_chunks: pa.Array, id_dtype: np.dtype, eos_id: int | None
    ) -> pa.ListArray:
        """Assemble each text's token ids from the packed ids of the distinct chunks."""
        lengths, data = lengths_and_bytes(encoded_chunks.take(self.codes))
        ids = data.view(id_dtype)
        offsets = lengths_to_offsets(lengths)[self.offsets] // id_dtype.itemsize
        if eos_id is not None:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def _encode_chunks(chunks: pa.Array, model: bytes, id_dtype: np.dtype) -> pa.Array:
    """Encode each chunk as token ids packed into bytes. Batching limits the number of live Python objects."""
    encoded_batches = []
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        ids = _load_processor(model, normalising=False).encode(
            chunks.slice(start, _CHUNKS_PER_BATCH).to_pylist()
        )
        flat_ids = np.fromiter(chain.from_iterable(ids), id_dtype)
        encoded_batches.append(
            byte_strings(
                flat_ids.view(np.uint8),
                lengths_to_offsets([len(chunk_ids) for chunk_ids in ids])
                * id_dtype.itemsize,
            )
        )
    return pa.concat_arrays(encoded_batches)


def _encode_documents(
    docs: DataFrame,
    model: bytes,
    add_end: bool,
    bundle_bytes: int,
    build_columns: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Encode the texts and add the columns returned by ``build_columns(ids, processor)`` for each bundle."""
    processor = _load_processor(model)
    if any(
        crosses_word_boundary(processor.id_to_piece(token_id))
        for token_id in range(processor.vocab_size())
    ):
        raise ValueError(
            "This model has pieces that cross white space, so its words cannot be segmented apart."
        )
    if add_end and processor.eos_id() < 0:
        raise ValueError("This model has no end id.")
    eos_id = processor.eos_id() if add_end else None
    id_dtype = np.min_scalar_type(processor.vocab_size())
    bundles = Bundles.store(
        docs, new_scratch_path(docs.sparkSession, "bundles"), bundle_bytes
    )
    sc = docs.sparkSession.sparkContext
    shards = bundles.shards.merged(_BUNDLES_PER_SHARD, sc.defaultParallelism)
    model_bc = sc.broadcast(model)

    def request_token_ids(bundle_id: int, bundle: Block) -> Block:
        chunks = _Chunks(bundle, model_bc.value)
        return shards.ask(bundle_id, chunks.hashes, chunk=chunks.distinct)

    def encode_requests(_: int, requests: Block) -> Block:
        chunks, codes = distinct(requests["chunk"])
        return Shards.reply(
            requests, ids=_encode_chunks(chunks, model_bc.value, id_dtype).take(codes)
        )

    def join_token_ids(bundle: Block, responses: Block | None) -> Columns:
        chunks = _Chunks(bundle, model_bc.value)
        encoded_chunks = (
            shards.answers(responses, chunks.hashes)["ids"]
            if responses
            else pa.array([], pa.large_binary())
        )
        return build_columns(
            chunks.ids(encoded_chunks, id_dtype, eos_id),
            _load_processor(model_bc.value),
        )

    return bundles.annotated(
        join_token_ids,
        schema,
        shards.send(
            encode_requests, None, shards.send(request_token_ids, bundles.blocks)
        ),
    )


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    add_end: bool = True,
    bundle_bytes: int = _BUNDLE_BYTES,
) -> DataFrame:
    """Add or replace ``ids`` with the token ids that the sentencepiece library produces for each full ``text``.

    ``model_path`` is a file on the driver, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. Null or
    empty text yields only the EOS id. All rows are preserved, including duplicates, and no id column is required.
    """
    return _encode_documents(
        docs,
        _read_model(model_path),
        add_end,
        bundle_bytes,
        lambda ids, _: {"ids": ids},
        "ids array<int>",
    )


def _decode_ids(
    ids: pa.ListArray, processor: SentencePieceProcessor
) -> list[str | None]:
    return [
        (
            processor.decode(token_ids.values.drop_null().to_numpy().tolist())
            if token_ids.is_valid
            else None
        )
        for token_ids in ids
    ]


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. A null array yields null, and null ids are skipped."""
    ship_package(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(_read_model(model_path))

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.array(_decode_ids(ids, _load_processor(model_bc.value)), pa.string())

    return df.withColumn("decoded", decode_udf("ids"))


def _compute_digests(ids: pa.ListArray, processor: SentencePieceProcessor) -> Columns:
    id_strings = pa.array(
        [f"{token_id} " for token_id in range(processor.vocab_size())]
    )

    def hash_token_ids(token_ids: pa.ListScalar) -> str:
        formatted_ids = id_strings.take(token_ids.values)
        return hashlib.sha256(
            formatted_ids.buffers()[2][
                : pc.sum(pc.binary_length(formatted_ids)).as_py() - 1
            ]
        ).hexdigest()

    return {
        "ids": ids,
        "n_tokens": pc.list_value_length(ids),
        "ids_sha256": [hash_token_ids(token_ids) for token_ids in ids],
        "decoded_sha256": [
            hashlib.sha256(text.encode()).hexdigest()
            for text in _decode_ids(ids, processor)
        ],
    }


def round_trip(
    docs: DataFrame, model_path: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Like ``encode``, but also add ``n_tokens`` and digests for comparing two tokenised copies of a corpus.

    ``ids_sha256`` hashes the space-separated decimal ids, and ``decoded_sha256`` hashes the decoded text.
    """
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", ids array<int>" if keep_ids else ""
    )
    return _encode_documents(
        docs, _read_model(model_path), True, _BUNDLE_BYTES, _compute_digests, schema
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        keep_ids=False,
    ).drop("text")
