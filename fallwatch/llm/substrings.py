"""Exact substring deduplication: remove passages found in an earlier document, using fixed-block anchors.

When documents are split into non-overlapping *blocks* of half a window, a duplicate span of at least ``window``
words must contain a whole block of the earlier document. The search has three steps:

1. Index the blocks and probe the index with every rolling block-length span. A probe that matches a block of
   an earlier document is a *hit*.
2. Extend each hit, and each block that was hit, to every full window that contains it. An extension is a
   confirmed duplicate if a block of an earlier document has the same extension.
3. Merge overlapping extensions into maximal duplicate spans.

The join key for blocks and probes is their *anchor*, the minimum hash of the half-block n-grams they contain.
Equal spans have equal anchors, as do most adjacent spans, so only about one key per seven words is shuffled.

Extensions are matched on 128-bit digests instead of comparing hits and blocks pairwise. This finds the right match
when many earlier documents contain a block, at a cost linear rather than quadratic in the number of copies.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm.arrays import (
    coverage_mask,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    rolling_minima,
    run_starts,
    sort_with_indices,
)
from fallwatch.llm.blocks import BUNDLE_BYTES, Block, Bundles, Shards, block_to_table
from fallwatch.llm.tables import read_table, materialize
from fallwatch.llm.words import Words, distinct, text_bytes
from fallwatch.llm.workers import Columns
from fallwatch.session import new_scratch_path

WINDOW_WORDS = 50

# Anchors only generate candidates, so a short hash is enough: a collision costs time but cannot affect the result.
_ANCHOR_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)
_NO_DOCUMENT = np.iinfo(np.int64).max
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start long, stop long>>"

KEPT_WORD_DIGESTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS MATERIALIZED (FROM split), windows AS (
    SELECT line, doc_id, start, md5(array_to_string(words[start:start + 49], ' ')) AS passage
    FROM (SELECT *, unnest(range(1, len(words) - 48)) AS start FROM numbered)
), repeated AS (
    SELECT line, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT line, unnest(range(start, start + 50)) AS place FROM repeated
), kept AS (
    SELECT line, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
    ANTI JOIN removed USING (line, place)
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM numbered LEFT JOIN kept USING (line)
"""


def _key_array(keys: Block) -> pa.Array:
    """Pack keys made of one or two 64-bit columns into a single Arrow array for lookups."""
    if "low" not in keys:
        return pa.array(keys["high"])
    halves = np.column_stack([keys["high"], keys["low"]])
    return pa.Array.from_buffers(
        pa.binary(16), len(halves), [None, pa.py_buffer(halves)]
    )


def _take_rows(columns: Block, selection: np.ndarray) -> Block:
    return {name: column[selection] for name, column in columns.items()}


def _probe_index(
    index: Block, probes: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of the probes found in ``index``, their key ids, and each key's minimum ``holder``."""
    keys, codes = distinct(_key_array(index))
    min_doc_ids = np.full(len(keys), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, index["holder"])
    key_ids = pc.index_in(_key_array(probes), keys).fill_null(-1).to_numpy()
    matched = np.flatnonzero(key_ids >= 0)
    return matched, key_ids[matched], min_doc_ids[key_ids[matched]]


class _KeyedSpans:
    """Keyed word spans in one bundle. All act as probes; indexed spans also carry their document id in ``holder``."""

    def __init__(
        self,
        starts: np.ndarray,
        doc_ids: np.ndarray,
        indexed: np.ndarray,
        **keys: np.ndarray,
    ) -> None:
        self.starts = starts
        self.doc_ids = doc_ids
        self.indexed = indexed
        self.rows = {**keys, "holder": np.where(indexed, doc_ids, _NO_DOCUMENT)}

    def questions(self, bundle_id: int, shards: Shards) -> Block:
        """Build one lookup request per key, with the minimum document id that indexes it in this bundle."""
        rows = _take_rows(self.rows, sort_with_indices(self.rows["high"])[1])
        doc_ids = rows.pop("holder")
        key_starts = np.flatnonzero(run_starts(*rows.values()))
        rows = _take_rows(rows, key_starts) | {
            "holder": np.minimum.reduceat(doc_ids, key_starts)
        }
        return {
            "to": shards.owners(rows["high"]),
            "asker": np.full(len(key_starts), bundle_id),
            **rows,
        }

    def matches(self, responses: Block | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of spans indexed by an earlier document, and of indexed spans that were hit."""
        index = _take_rows(self.rows, self.indexed)
        if responses:
            index = {
                name: np.concatenate([responses[name], column])
                for name, column in index.items()
            }
        matched, key_ids, min_doc_ids = _probe_index(index, self.rows)
        is_hit = min_doc_ids < self.doc_ids[matched]
        is_shared = (
            key_ids < len(responses["holder"]) if responses else False
        ) | np.isin(key_ids, key_ids[is_hit])
        return (
            self.starts[matched[is_hit]],
            self.starts[matched[is_shared & self.indexed[matched]]],
        )


def _find_first_documents(_: int, asked: Block) -> Block:
    """Answer lookup requests with the minimum document id of each indexed key that several bundles share."""
    matched, key_ids, min_doc_ids = _probe_index(
        _take_rows(asked, asked["holder"] != _NO_DOCUMENT), asked
    )
    is_shared = np.bincount(key_ids)[key_ids] > 1
    responses = _take_rows(asked, matched[is_shared])
    return {"to": responses.pop("asker"), **responses, "holder": min_doc_ids[is_shared]}


class _Bundle:
    """A tokenized bundle of documents, with a method for each step of the duplicate search."""

    def __init__(self, bundle: Block, window: int) -> None:
        self.rows = rows = block_to_table(bundle)
        self.window = window
        self.block = (window + 1) // 2
        self.texts = text_bytes(rows["text"])
        self.words = words = Words(self.texts)
        self.hashes = words.hashes()
        self.doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(0).to_numpy()
        self.searched = words.counts * rows["doc_id"].is_valid().to_numpy()

    def probes(self) -> tuple[_KeyedSpans, np.ndarray]:
        """Return the rolling block-length spans and the number of spans that each entry represents.

        Block-aligned spans are indexed. Consecutive unaligned spans with the same anchor collapse into one entry.
        """
        counts = np.maximum(self.searched - self.block + 1, 0)
        blocks = self.searched // self.block
        starts = concat_ranges(self.words.offsets[:-1], counts)
        aligned = np.zeros(counts.sum(), bool)
        aligned[
            np.repeat(lengths_to_offsets(counts)[:-1], blocks)
            + self.block * concat_ranges(np.zeros_like(blocks), blocks)
        ] = True
        ngram_size = (self.block + 1) // 2
        min_hashes = rolling_minima(
            rolling_hashes(self.hashes, ngram_size), self.block - ngram_size + 1
        ).take(starts)
        heads = np.flatnonzero(run_starts(min_hashes, aligned) | aligned)
        doc_ids = np.repeat(self.doc_ids, counts)[heads]
        anchors = hash_rows(min_hashes[heads]) & _ANCHOR_MASK
        return _KeyedSpans(
            starts[heads], doc_ids, aligned[heads], high=anchors
        ), np.diff(heads, append=len(starts))

    def extensions(self, probe_responses: Block | None) -> _KeyedSpans:
        """Extend hits to full windows keyed by digest. Windows around a matched block are indexed."""
        probes, counts = self.probes()
        hit_mask, block_mask = (
            self._windows_around(
                match_starts, counts[np.searchsorted(probes.starts, match_starts)]
            )
            for match_starts in probes.matches(probe_responses)
        )
        starts = np.flatnonzero(hit_mask | block_mask)
        text_indices = np.searchsorted(self.words.offsets, starts, "right") - 1
        in_bounds = (
            starts + self.window
            <= self.words.offsets[text_indices] + self.searched[text_indices]
        )
        starts, text_indices = starts[in_bounds], text_indices[in_bounds]
        hashes = self.hashes.tobytes()
        width = 8 * self.window
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(hashes[start : start + width])
                for start in (8 * starts).tolist()
            ]
        )
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T.copy()
        return _KeyedSpans(
            starts, self.doc_ids[text_indices], block_mask[starts], high=high, low=low
        )

    def _windows_around(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return coverage_mask(
            np.maximum(starts - self.block + 1, 0), starts + counts, len(self.words)
        )

    def without_repeats(
        self, probe_responses: Block | None, extension_responses: Block | None
    ) -> Columns:
        words = self.words
        duplicate_starts, _ = self.extensions(probe_responses).matches(
            extension_responses
        )
        rows = np.searchsorted(words.offsets, duplicate_starts, "right") - 1
        is_span_start = run_starts(rows) | (
            np.diff(duplicate_starts, prepend=0) > self.window
        )
        starts = duplicate_starts[is_span_start]
        stops = duplicate_starts[np.roll(is_span_start, -1)] + self.window
        spans_by_row = [[] for _ in self.texts]
        for row, start, stop in zip(
            rows[is_span_start].tolist(), starts.tolist(), stops.tolist()
        ):
            spans_by_row[row].append((start, stop))
        texts = [
            self._cut(row, spans) if spans else self.texts[row]
            for row, spans in enumerate(spans_by_row)
        ]
        return {
            "text": pa.array(
                texts, pa.binary(), mask=self.rows["text"].is_null().to_numpy()
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": [
                sum(stop - start for start, stop in spans) for spans in spans_by_row
            ],
            "repeats": [
                [(start - offset, stop - offset) for start, stop in spans]
                for offset, spans in zip(words.offsets.tolist(), spans_by_row)
            ],
        }

    def _cut(self, row: int, spans: list[tuple[int, int]]) -> bytes:
        """Return a row's text with the given word spans and their trailing whitespace removed."""
        words, segments = self.words, []
        position = words.offsets[row]
        end = words.offsets[row + 1]
        for start, stop in [*spans, (end, end)]:
            if position < start:
                segment_end = (
                    words.starts[start] if start < end else words.stops[end - 1]
                )
                segments.append(words.data[words.starts[position] : segment_end])
            position = stop
        return b"".join(segments).rstrip()


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove from ``text`` every span of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. All rows and their other columns are preserved.
    Adds or replaces ``n_words``, ``n_removed`` and ``repeats`` (the half-open word spans that were removed).
    The remaining text keeps its line breaks, and a text without duplicate spans is unchanged.

    Null and empty texts have no words and are unchanged. Rows with a null id are excluded from matching, and
    rows with the same id are not deduplicated against each other. Texts are searched in full, however long.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    bundles = Bundles.store(
        docs, new_scratch_path(docs.sparkSession, "bundles"), bundle_bytes
    )
    shards = bundles.shards

    def probe(bundle_id: int, bundle: Block) -> Block:
        probes, _ = _Bundle(bundle, window).probes()
        return probes.questions(bundle_id, shards)

    def extend(bundle_id: int, bundle: Block, responses: Block | None) -> Block:
        return (
            _Bundle(bundle, window).extensions(responses).questions(bundle_id, shards)
        )

    def deduplicate(bundle: Block, *responses: Block | None) -> Columns:
        return _Bundle(bundle, window).without_repeats(*responses)

    hits = materialize(
        shards.send(_find_first_documents, None, shards.send(probe, bundles.blocks)),
        "anchor-hits",
    )
    window_matches = shards.send(
        _find_first_documents, None, shards.send(extend, bundles.blocks, hits)
    )
    return bundles.annotated(deduplicate, _RESULT_SCHEMA, hits, window_matches)


def kept_word_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number of duplicate words removed, and a digest of the rest."""
    deduped = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )
