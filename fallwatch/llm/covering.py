"""Anchor points for a Hamming-distance join (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

The anchors are the codewords of a code with covering radius 1, so every bit string has a *home* anchor at most
one bit away. A string within a threshold of another is at most threshold + 1 from the other's home. Replicating
each string to all anchors within that distance therefore gives every matching pair a common join key.

With all 64 bits and a threshold of 4, that would be 130,000 anchors per string. The bits are therefore split into
fields, each with its own code and a share of the threshold, so that a matching pair matches in at least one field.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from fallwatch.llm.arrays import concat_ranges

BITS = 64
COVERING_RADIUS = 1


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code on ``width`` bits starting at bit ``shift``, lengthened by repeating its parity-check columns."""

    shift: int
    width: int
    threshold: int

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's syndrome: 0 for a codeword, otherwise flipping bit ``syndrome - 1`` gives a codeword."""
        num_checks = (self.width + 1).bit_length() - 1
        syndromes = np.zeros(len(words), np.uint8)
        for check in range(num_checks):
            mask = sum(
                1 << bit
                for bit in range(self.width)
                if (bit % (2**num_checks - 1) + 1) >> check & 1
            )
            syndromes |= (np.bitwise_count(words & np.uint64(mask)) & 1) << check
        return syndromes

    @cached_property
    def _flips(self) -> tuple[np.ndarray, np.ndarray]:
        """All XOR masks with up to radius + threshold bits set, and their syndromes, sorted by syndrome."""
        weights = range(COVERING_RADIUS + self.threshold + 1)
        bits = [1 << bit for bit in range(self.width)]
        masks = np.array(
            [
                sum(subset)
                for weight in weights
                for subset in combinations(bits, weight)
            ],
            np.uint64,
        )
        masks = masks[np.argsort(self.syndromes(masks), kind="stable")]
        return masks, self.syndromes(masks)

    @property
    def replication(self) -> float:
        """The replication factor: the mean number of anchors per fingerprint."""
        masks, syndromes = self._flips
        return len(masks) / (int(syndromes[-1]) + 1)

    def anchors(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, anchor, is_home) for each codeword within radius + threshold of a fingerprint's field."""
        words = fingerprints >> np.uint64(self.shift) & np.uint64(2**self.width - 1)
        masks, syndromes = self._flips
        starts, stops = (
            np.searchsorted(syndromes, self.syndromes(words), side)
            for side in ("left", "right")
        )
        row_idx = np.repeat(np.arange(len(words)), stops - starts)
        mask_idx = concat_ranges(starts, stops - starts)
        return row_idx, words[row_idx] ^ masks[mask_idx], mask_idx == starts[row_idx]


def covering_codes(max_distance: int, field_threshold: int) -> list[CoveringCode]:
    """Return the fewest codes with thresholds up to ``field_threshold`` that cover all pairs within ``max_distance``.

    To exceed every field's threshold, a pair must differ in at least ``max_distance + 1`` bits.
    """
    num_fields = math.ceil((max_distance + 1) / (field_threshold + 1))

    def get_field_share(total: int, field_idx: int) -> int:
        return total // num_fields + (field_idx < total % num_fields)

    widths = [get_field_share(BITS, field_idx) for field_idx in range(num_fields)]
    return [
        CoveringCode(
            sum(widths[:i]), widths[i], get_field_share(max_distance + 1, i) - 1
        )
        for i in range(num_fields)
    ]
