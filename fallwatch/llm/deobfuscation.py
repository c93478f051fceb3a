"""Noisy-channel decoding of words obfuscated by leetspeak, spacing or repeated letters.

Each input character has a few candidate decodings: keep it, substitute a lookalike letter, or delete it. The
candidates for a span of text form a lattice. The Viterbi algorithm finds the most likely path under the channel
costs combined with a character language model fitted on the corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from fallwatch.llm.words import (
    Words,
    character_class,
    code_points,
    distinct,
    from_code_points,
    decode_lowercase,
)
from fallwatch.llm.workers import ship_package, text_slices, with_computed_columns

# The letters that a digit or symbol commonly stands for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*~/"

# Channel costs, as the negative natural log probability of each operation.
_LOOKALIKE_COST = 2.5
_SEPARATOR_COST = 1.5
_DOUBLING_COST = 8.0
_STRETCHING_COST = 0.3
_THIRD_LETTER_COST = 4.0
_INNER_SYMBOL_COST = 3.0
_TRAILING_SYMBOL_COST = 1.0

_HISTORY_LENGTH = 3
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SPACE, _NEWLINE = ord(" "), ord("\n")
_WORD_START = sum(_SPACE << _CODE_POINT_BITS * i for i in range(_HISTORY_LENGTH))
_SLOT_BITS = 21
_ANY_SYMBOL = 0
# A history's maximum interpolation weight against the lower-order estimate, and the count at which it gets half that.
_MAX_TRUST, _HALF_TRUST_COUNT = 0.95, 3
_UNSEEN_CHARACTER = 0.01

_SPAN_CHARACTERS = 96
_LATTICE_CHARACTERS = 1 << 17


def _hash_slots(
    histories: np.ndarray, length: int, symbols: np.ndarray | int
) -> np.ndarray:
    """Map each symbol and the last ``length`` characters of its history to a count slot by multiplicative hashing."""
    contexts = histories & np.uint64((1 << _CODE_POINT_BITS * length) - 1)
    hashes = (contexts * np.uint64(0x9E3779B97F4A7C15) ^ symbols) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _count_characters(texts: list[bytes], counts: np.ndarray) -> None:
    vocabulary, word_ids = distinct(
        Words.made_of(str.isalpha, [decode_lowercase(text) for text in texts]).strings()
    )
    chars = code_points(b" ".join([*vocabulary.to_pylist(), b""]).decode()).astype(
        np.uint64
    )
    lengths = np.diff(np.flatnonzero(chars == _SPACE), prepend=-1)
    weights = np.repeat(np.bincount(word_ids), lengths)
    pos_in_word = concat_ranges(np.zeros_like(lengths), lengths)
    histories = np.zeros(len(chars), np.uint64)
    for lag in range(_HISTORY_LENGTH, 0, -1):
        histories = histories << _CODE_POINT_BITS | np.where(
            pos_in_word >= lag, np.roll(chars, lag), _SPACE
        )
    for length in range(_HISTORY_LENGTH + 1):
        np.add.at(counts, _hash_slots(histories, length, chars), weights)
        np.add.at(counts, _hash_slots(histories, length, _ANY_SYMBOL), weights)


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character 4-gram model of words. Counts are hashed into a fixed-size table (8 MiB)."""

    counts: np.ndarray

    @classmethod
    def fit(cls, docs_df: DataFrame) -> "CharacterModel":
        """Fit on every word in the ``text`` column. Nulls are ignored, and an empty corpus gives a uniform model."""
        ship_package(docs_df.sparkSession)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(1 << _SLOT_BITS, np.int64)
            for batch in batches:
                for texts in text_slices(batch["text"]):
                    _count_characters(texts, counts)
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts_df = docs_df.select(F.col("text").cast("binary")).mapInArrow(
            count_ngrams, "slot long, count long"
        )
        totals = (
            partial_counts_df.groupBy("slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(1 << _SLOT_BITS, np.float32)
        counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def costs(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its history. A space marks the end of a word."""
        probs = np.full(len(symbols), _UNSEEN_CHARACTER)
        for length in range(_HISTORY_LENGTH + 1):
            total = self.counts[_hash_slots(histories, length, _ANY_SYMBOL)]
            count = np.minimum(
                self.counts[_hash_slots(histories, length, symbols)], total
            )
            probs += _MAX_TRUST * (count - total * probs) / (total + _HALF_TRUST_COUNT)
        return -np.log(probs)


@cache
def _ascii_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return lookup tables indexed by ASCII code: up to two lookalike letters, and a separator flag."""
    lookalikes = np.zeros((128, 2), np.uint64)
    for char, letters in LOOKALIKES.items():
        lookalikes[ord(char), : len(letters)] = code_points(letters)
    return lookalikes, np.isin(np.arange(128), code_points(SEPARATORS))


def _build_lattice(
    chars: np.ndarray, span_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's four candidates (itself, two lookalikes, 0 for deletion) and costs (inf if invalid)."""
    lookalikes, is_separator = (
        table[np.minimum(chars, 127)] for table in _ascii_tables()
    )
    is_letter = character_class(str.isalpha)[chars]
    prev_idx = np.arange(len(chars)) - 1 - (np.roll(is_separator, 1) & ~is_separator)
    is_repeat = (chars == chars[prev_idx]) & (chars != _NEWLINE)
    is_third_or_later = is_repeat & is_repeat[prev_idx]
    is_elongated = is_third_or_later.copy()
    is_elongated[prev_idx[is_third_or_later]] = True
    letter_cumsum = np.cumsum(is_letter | (lookalikes[:, 0] > 0) & ~is_repeat)
    is_inner = letter_cumsum < np.repeat(
        letter_cumsum[span_ends], np.diff(span_ends, prepend=-1)
    )
    keep_costs = np.select(
        [
            is_letter & is_third_or_later,
            is_letter | (chars <= _SPACE),
            is_repeat,
            is_inner,
        ],
        [_THIRD_LETTER_COST, 0, _STRETCHING_COST, _INNER_SYMBOL_COST],
        _TRAILING_SYMBOL_COST,
    )
    delete_costs = np.select(
        [is_elongated, is_separator & is_inner, is_repeat],
        [_STRETCHING_COST, _SEPARATOR_COST, _DOUBLING_COST],
        np.inf,
    )
    costs = np.column_stack(
        [keep_costs, np.where(lookalikes > 0, _LOOKALIKE_COST, np.inf), delete_costs]
    )
    return np.column_stack([chars, lookalikes, np.zeros_like(chars)]), costs


def viterbi(spans: Sequence[str], model: CharacterModel) -> list[str]:
    """Return the most likely decoding of each span. Spans must be non-empty and free of control characters.

    All spans are decoded in lockstep, one character per step. A state is the last three decoded letters, and only
    the lowest-cost path into each state is kept. A span's trailing newline merges all its paths into one state.
    """
    chars = code_points("\n".join([*spans, ""])).astype(np.uint64)
    span_ends = np.flatnonzero(chars == _NEWLINE)
    candidates, channel_costs = _build_lattice(chars, span_ends)
    is_letter = character_class(str.isalpha)
    pos = np.append(0, span_ends[:-1] + 1)
    state = np.full(len(pos), _WORD_START, np.uint64)
    cost = np.zeros(len(pos))
    path = np.arange(len(pos))
    trellis = []
    while len(pos):
        in_word = state & _CODE_POINT_MASK != _SPACE
        is_valid = np.isfinite(channel_costs[pos])
        is_valid[:, -1] &= in_word
        source, arc = np.nonzero(is_valid)
        pos = pos[source]
        state = state[source]
        in_word = in_word[source]
        candidate = candidates[pos, arc]
        symbol = np.where(is_letter[candidate], candidate, _SPACE)
        is_scored = (candidate != 0) & (in_word | (symbol != _SPACE))
        cost = (
            cost[source]
            + channel_costs[pos, arc]
            + is_scored * model.costs(state, symbol)
        )
        next_state = (state << _CODE_POINT_BITS | symbol) & np.uint64(
            (1 << _CODE_POINT_BITS * _HISTORY_LENGTH) - 1
        )
        state = np.where(
            candidate == 0,
            state,
            np.where(symbol == _SPACE, np.uint64(_WORD_START), next_state),
        )
        order = np.lexsort((cost, state, pos))
        best = order[run_starts(pos[order], state[order])]
        trellis.append((path[source[best]], pos[best], candidate[best]))
        path = np.flatnonzero(chars[pos[best]] != _NEWLINE)
        pos = pos[best[path]] + 1
        state = state[best[path]]
        cost = cost[best[path]]
    decoded = np.zeros_like(chars)
    path = np.empty(0, np.int64)
    for backpointers, pos, candidate in reversed(trellis):
        path = np.append(path, np.flatnonzero(chars[pos] == _NEWLINE))
        decoded[pos[path]] = candidate[path]
        path = backpointers[path]
    return from_code_points(decoded[decoded != 0]).split("\n")[:-1]


def _find_ambiguous_spans(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of spans that contain a letter and have more than one possible decoding.

    A span is a word, or three or more single characters separated by single spaces. Everywhere else the
    lattice has only one path. Very long spans are split into consecutive chunks for decoding.
    """
    edges = np.flatnonzero(np.diff(chars > _SPACE, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return starts, stops
    is_single_char = ~character_class(str.isalnum)[chars[starts + 1]]
    merge_mask = (
        (starts[1:] - starts[:-1] == 2)
        & (chars[stops[:-1]] == _SPACE)
        & is_single_char[1:]
    )
    merge_mask = np.concatenate([[False], merge_mask, [False]])
    merge_mask &= np.roll(merge_mask, 1) | np.roll(merge_mask, -1)
    starts = starts[~merge_mask[:-1]]
    stops = stops[~merge_mask[1:]]
    lookalikes, is_separator = _ascii_tables()
    ascii_codes = np.minimum(chars, 127).astype(np.uint8)
    is_ambiguous = is_separator[ascii_codes]
    is_ambiguous[stops - 1] = False
    is_ambiguous |= (lookalikes[:, 0] > 0)[ascii_codes] | (chars == np.roll(chars, 1))
    bounds = np.column_stack([starts, stops]).ravel()
    flags = np.bitwise_or.reduceat(
        is_ambiguous + 2 * character_class(str.isalpha)[chars].view(np.uint8), bounds
    )[::2]
    starts = starts[flags == 3]
    stops = stops[flags == 3]
    num_chunks = -(-(stops - starts) // _SPAN_CHARACTERS)
    starts = np.repeat(starts, num_chunks) + _SPAN_CHARACTERS * concat_ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    return starts, np.minimum(starts + _SPAN_CHARACTERS, np.repeat(stops, num_chunks))


def deobfuscate(texts: Sequence[bytes], model: CharacterModel) -> list[str]:
    """Lowercase each text and replace its ambiguous spans with their most likely decodings."""
    lines = [decode_lowercase(text) + "\n" for text in texts]
    joined_text = "".join(lines)
    starts, stops = _find_ambiguous_spans(code_points(joined_text))
    bounds = [0, *np.column_stack([starts, stops]).ravel().tolist(), len(joined_text)]
    parts = [joined_text[start:stop] for start, stop in pairwise(bounds)]
    spans = list(dict.fromkeys(parts[1::2]))
    decoded_by_span = {}
    for batch in balanced_slices(
        np.fromiter(map(len, spans), np.int64), _LATTICE_CHARACTERS
    ):
        decoded_by_span.update(zip(spans[batch], viterbi(spans[batch], model)))
    parts[1::2] = map(decoded_by_span.get, parts[1::2])
    cumulative_deletions = lengths_to_offsets(
        stops - starts - np.fromiter(map(len, parts[1::2]), np.int64)
    )
    line_starts = lengths_to_offsets([len(line) for line in lines])
    line_starts -= cumulative_deletions[np.searchsorted(starts, line_starts)]
    restored = "".join(parts)
    return [
        restored[start : stop - 1] for start, stop in pairwise(line_starts.tolist())
    ]


def with_restored_text(docs_df: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace ``restored`` by applying ``deobfuscate`` to the full ``text``. Null text is treated as empty."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs_df,
        lambda texts: {"restored": deobfuscate(texts, broadcast_model.value)},
        "restored string",
    )
