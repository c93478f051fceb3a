"""Suffix array construction and repeated-shingle detection over the concatenated tokens of a set of pages."""

import numpy as np

from fallwatch.llm.arrays import run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, by prefix doubling (Larsson and Sadakane, 2007).

    A suffix's rank is the position where its group of ties begins. Each round sorts only the groups still tied.
    """
    size = len(tokens)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied[key_order]]
        is_group_start = run_starts(keys[key_order])
        ranks[suffixes] = 1 + np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def shingle_page_frequencies(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, count the distinct pages containing the shingle of ``length`` tokens that starts there.

    Every page must end in a unique sentinel token so that matches cannot cross page boundaries.
    Suffixes that start with the same shingle are adjacent in the suffix array.
    """
    order = build_suffix_array(tokens)
    matching = np.arange(1, len(order))
    for offset in range(length):
        matching = matching[
            tokens[order[matching] + offset] == tokens[order[matching - 1] + offset]
        ]
    is_group_start = np.ones(len(order), bool)
    is_group_start[matching] = False
    shingle_ids = np.cumsum(is_group_start) - 1
    page_count = page_ids.max(initial=0) + 1
    shingle_page_keys = np.sort(shingle_ids * page_count + page_ids[order])
    frequencies = np.empty(len(order), np.int64)
    frequencies[order] = np.bincount(
        shingle_page_keys[run_starts(shingle_page_keys)] // page_count
    )[shingle_ids]
    return frequencies
