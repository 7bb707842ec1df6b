"""Build the suffix array and bounded longest common prefix (LCP) array for a block of bytes.

The LCP array is derived from the Burrows-Wheeler transform, following Beller, Gog, Ohlebusch and
Schnattinger (2013), with each level of their queue vectorized as a single array.
"""

import numpy as np

from tillhouse.llm.batches import ranges

_INITIAL_PREFIX_BYTES = 7


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, the empty suffix first.

    Each pass sorts the suffixes that are still tied, using a key that packs as many subsequent
    prefix ranks as fit into one integer.
    """
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = (
        np.ndarray(n + 1, ">u8", padded, strides=(1,)) >> np.uint64(8) << np.uint64(8)
    )
    keys = prefixes | np.minimum(np.arange(n, -1, -1), _INITIAL_PREFIX_BYTES).astype(
        np.uint64
    )

    suffix_array = np.arange(n + 1)
    tied = np.arange(n + 1)
    rank = np.empty(n + 1, np.int64)
    depth = _INITIAL_PREFIX_BYTES
    rank_bits = (n + 1).bit_length()
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffix_array[tied][key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_group_start
        )

        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes]
        for part in range(1, 63 // rank_bits):
            keys = keys << rank_bits | rank.take(suffixes + part * depth, mode="clip")
        depth *= 63 // rank_bits
    return suffix_array


def burrows_wheeler(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Compute the BWT: each suffix's preceding byte plus one, or a zero sentinel at offset 0."""
    return np.append(np.uint16(0), data + np.uint16(1))[suffix_array]


def build_bounded_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute each sorted suffix's LCP length with its predecessor, capped at ``threshold``.

    Level ``n`` holds intervals of rows that share a prefix of ``n`` bytes. Prepending each symbol
    in an interval to its prefix gives the intervals of the next level. If a new interval ends at
    a row where no shorter prefix's interval ended, the LCP at that row is ``n``. Only those
    intervals are extended further. Rows not reached within ``threshold`` levels have an LCP of at
    least ``threshold``.
    """
    n = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_same_symbol = np.diff(bwt[symbol_order]) == 0
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, n), np.int32)
    lf_mapping[symbol_order] = np.arange(n)
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    )
    next_occurrence[symbol_order] = np.append(
        np.where(is_same_symbol, symbol_order[1:], n), n
    )

    lcp = np.full(n + 1, threshold, np.int32)
    lcp[[0, n]] = 0
    starts, stops = np.array([0]), np.array([n])
    for level in range(threshold):
        sizes = stops - starts
        rows = ranges(starts, sizes)
        # The new intervals do not overlap, so sorting pairs each start with its stop.
        starts = np.sort(
            lf_mapping[rows.compress(prev_occurrence[rows] < starts.repeat(sizes))]
        )
        stops = (
            np.sort(
                lf_mapping[rows.compress(next_occurrence[rows] >= stops.repeat(sizes))]
            )
            + 1
        )
        is_new = lcp[stops] == threshold
        starts = starts.compress(is_new)
        stops = stops.compress(is_new)
        if not len(stops):
            break
        lcp[stops] = level
    return lcp[:n]


def mark_repeat_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` bytes starts.

    A position's weight is the number of occurrences it represents, or zero if it is not a valid start.
    """
    suffix_array = build_suffix_array(data)
    lcp = build_bounded_lcp_array(burrows_wheeler(data, suffix_array), length)
    interval_ids = np.empty(len(suffix_array), np.int64)
    interval_ids[suffix_array] = np.cumsum(lcp < length)
    n_occurrences = np.bincount(interval_ids[:-1], weights)
    return (n_occurrences[interval_ids[:-1]] > 1) & (weights > 0)
