"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

import sys
from collections.abc import Callable, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

from fallwatch.llm.arrays import hash_rows, lengths_to_offsets

_SHORT_WORD_BYTES = 16
_PREFIX_MASKS = (
    np.arange(_SHORT_WORD_BYTES) < np.arange(_SHORT_WORD_BYTES + 1)[:, None]
).astype(np.uint8) * 255


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``: return the distinct values in order of first appearance, and their indices."""
    encoded = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def string_hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(points: np.ndarray) -> str:
    return points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")


@cache
def character_class(belongs: Callable[[str], bool]) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a predicate such as ``str.isalpha``."""
    return np.fromiter(map(belongs, map(chr, range(sys.maxunicode + 1))), bool)


def decode_lowercase(text: bytes) -> str:
    return text.decode(errors="replace").lower()


class Words:
    """A batch of texts split on ASCII whitespace (bytes 9 to 13 and 32) into one flat sequence of words.

    The words of text ``i`` range from ``offsets[i]`` to ``offsets[i + 1]``. ``starts``, ``stops`` and
    ``text_starts`` are byte offsets into ``data``, which holds the texts joined by spaces.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b" ".join(texts), np.uint8)
        self._solid = (self.data != 32) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(self._solid, prepend=False, append=False))
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def made_of(cls, belongs: Callable[[str], bool], texts: Sequence[str]) -> "Words":
        """Tokenize into runs of characters that satisfy ``belongs``, treating all others as delimiters."""
        is_word_char = character_class(belongs)
        masked_texts = (
            np.where(is_word_char[points], points, 32)
            for points in map(code_points, texts)
        )
        return cls([from_code_points(points).encode() for points in masked_texts])

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are read as two integers, so only long ones need a Python loop."""
        lengths = self.stops - self.starts
        padded = self.data.tobytes() + bytes(_SHORT_WORD_BYTES)
        halves = np.ndarray(len(self.data), f"V{_SHORT_WORD_BYTES}", padded, strides=1)[
            self.starts
        ].view(np.uint64)
        halves = halves.reshape(-1, 2) & _PREFIX_MASKS.view(np.uint64).take(
            lengths, axis=0, mode="clip"
        )
        hashes = hash_rows(halves[:, 0], halves[:, 1], lengths)
        long = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        bounds = zip(self.starts[long].tolist(), self.stops[long].tolist())
        hashes[long] = np.fromiter(
            (xxhash.xxh3_64_intdigest(padded[start:stop]) for start, stop in bounds),
            np.uint64,
        )
        return hashes

    def strings(self) -> pa.Array:
        return byte_strings(
            self.data[self._solid], lengths_to_offsets(self.stops - self.starts)
        )
