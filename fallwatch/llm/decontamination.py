"""Benchmark contamination detection using fuzzy word-level matching.

An item may match with up to k word-level edits. If it is split into k + 1 segments, at least one must match
exactly. Documents are therefore scanned for exact segments, and only the window around a hit is compared with the
full item, using Myers's bit-parallel edit distance (1999). The documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm.arrays import hash_rows, rolling_hashes
from fallwatch.llm.tables import read_table, unused_column_name
from fallwatch.llm.words import Words, distinct, decode_lowercase, text_bytes
from fallwatch.llm.workers import with_computed_columns
from fallwatch.session import IterationCheckpoint

ERROR_RATE = 0.2
MIN_WORDS = 5

_BLOCK_BYTES = 16 << 20
_ITEM_BYTES = 32
_PREFILTER_BITS = 24
_LEAKS_TYPE = "array<struct<item_id long, edits int>>"


def myers_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    One column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = full_mask ^ full_mask >> 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _words(texts: list[bytes]) -> Words:
    return Words.made_of(str.isalnum, [decode_lowercase(text) for text in texts])


def _merge_ranges(starts: Iterable[int], length: int) -> Iterator[tuple[int, int]]:
    """Merge equal-length ranges into non-overlapping (start, stop) ranges."""
    merged_start, *remaining_starts = sorted(starts)
    merged_stop = merged_start + length
    for start in remaining_starts:
        if start > merged_stop:
            yield merged_start, merged_stop
            merged_start = start
        merged_stop = start + length
    yield merged_start, merged_stop


class _PieceIndex:
    """Benchmark items encoded as word IDs, with an index from segment hash to item and offset."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int) -> None:
        words = _words(text_bytes(items["text"]))
        self.vocabulary, self.symbols = distinct(words.strings())
        self.offsets = words.offsets
        self.item_ids = items["item_id"].to_pylist()
        self.budgets = np.floor(words.counts * error_rate + 1e-9).astype(np.int64)
        segments_by_length = defaultdict(list)
        for item_idx in np.flatnonzero(words.counts >= max(1, min_words)).tolist():
            num_words, num_segments = (
                int(words.counts[item_idx]),
                int(self.budgets[item_idx]) + 1,
            )
            for start, stop in pairwise(
                num_words * i // num_segments for i in range(num_segments + 1)
            ):
                segments_by_length[stop - start].append((item_idx, start))
        self.pieces = {}
        self.sieve = np.zeros(1 << _PREFILTER_BITS - 3, np.uint8)
        for length, segments in segments_by_length.items():
            item_idx, start = np.array(segments).T
            hashes = rolling_hashes(hash_rows(self.symbols), length)[
                words.offsets[item_idx] + start
            ]
            order = np.argsort(hashes)
            self.pieces[length] = hashes[order], item_idx[order], start[order]
            np.bitwise_or.at(self.sieve, *self._sieve_places(hashes))

    @staticmethod
    def _sieve_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's byte index and bit mask in the prefilter bitset, which avoids most binary searches."""
        bit_idx = (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
        return bit_idx >> 3, np.uint8(1) << (bit_idx & 7).astype(np.uint8)

    def _piece_hits(
        self, words: Words, word_ids: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return the item's candidate start positions for each (text, item) pair that shares an exact segment."""
        hits = defaultdict(set)
        word_hashes = hash_rows(word_ids)
        for length, (segment_hashes, item_indices, starts) in self.pieces.items():
            hashes = rolling_hashes(word_hashes, length)
            byte_idx, bit_mask = self._sieve_places(hashes)
            positions = np.flatnonzero(self.sieve[byte_idx] & bit_mask)
            lows, highs = (
                np.searchsorted(segment_hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            for position, low, high in np.stack([positions, lows, highs], axis=1)[
                lows < highs
            ].tolist():
                for item_idx, start in zip(
                    item_indices[low:high].tolist(), starts[low:high].tolist()
                ):
                    hits[int(words.text_index[position]), item_idx].add(
                        position - start
                    )
        return hits

    def leaks(self, texts: list[bytes]) -> list[list[tuple[int | None, int]]]:
        words = _words(texts)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), candidate_starts in self._piece_hits(
            words, word_ids
        ).items():
            pattern, max_edits = (
                self.symbols[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ].tolist(),
                self.budgets[item_idx],
            )
            text_start, text_stop = words.offsets[text_idx : text_idx + 2]
            edits = min(
                myers_distance(
                    pattern,
                    word_ids[
                        max(text_start, start - max_edits) : min(
                            text_stop, stop - max_edits
                        )
                    ].tolist(),
                )
                for start, stop in _merge_ranges(
                    candidate_starts, len(pattern) + 2 * max_edits
                )
            )
            if edits <= max_edits:
                leaks[text_idx].append((self.item_ids[item_idx], edits))
        return leaks


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = _BLOCK_BYTES,
    column: str = "leaks",
) -> DataFrame:
    """Add ``column``, a sorted array of (item_id, edits) for the benchmark items found anywhere in ``text``.

    Words are lowercased alphanumeric runs, so punctuation and whitespace are ignored. An item of n words matches
    with at most ``error_rate`` * n edits. Null items and items shorter than ``min_words`` words are skipped to
    avoid false positives. Duplicate items are listed once, and a null item ID is reported as null.
    Null or empty texts have no matches. All input rows are preserved, including duplicates.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1.")
    spark = docs_df.sparkSession
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    temp_col = unused_column_name(docs_df, f"more_{column}")
    checkpoint = IterationCheckpoint(spark, "leaks")
    docs_df = docs_df.withColumn(column, F.array().cast(_LEAKS_TYPE))
    for block_id in range(num_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = spark.sparkContext.broadcast(
            _PieceIndex(block_items, error_rate, min_words)
        )
        docs_df = checkpoint.advance(docs_df) if block_id else docs_df
        docs_df = with_computed_columns(
            docs_df,
            lambda texts, index=index: {temp_col: index.value.leaks(texts)},
            f"{temp_col} {_LEAKS_TYPE}",
        )
        docs_df = docs_df.withColumn(
            column, F.sort_array(F.array_union(column, temp_col))
        ).drop(temp_col)
    return docs_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = unused_column_name(docs_df, "leaks")
    return (
        with_leaks(docs_df, benchmark_df, error_rate, column=leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item IDs and minimum edit distance."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs_df, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "array_min(leaks.edits) AS edits",
    )
