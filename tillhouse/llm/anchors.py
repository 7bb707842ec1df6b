"""Split texts into overlapping segments, so identical substrings can be routed to the same task.

A window is a fixed-length substring. Its anchor (minimizer) is the minimum hash of its substrings
that are ``slack`` bytes shorter, so identical windows have the same anchor at any position.
Adjacent windows usually share an anchor too, and each such run of windows forms a segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import ranges, find_run_starts

WINDOWS_AT_ONCE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte range in the shared buffer, and anchor."""

    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine values for sliding windows of ``width`` into values for windows of ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _compute_anchors(data: np.ndarray, length: int, slack: int) -> np.ndarray:
    """Compute the anchor of every window in the byte array."""
    width = min(8, length - slack)
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) - width + 1, "<u8", padded, strides=(1,))
    hashes = mix(uint64_view & np.uint64(256**width - 1))
    hashes = _widen_windows(
        hashes, width, length - slack, lambda left, right: mix(left) + right
    )
    return _widen_windows(hashes, 1, slack + 1, np.minimum)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, slack: int
) -> Segments:
    """Split concatenated texts, each at least ``length`` bytes long, into segments.

    Every window of a text belongs to exactly one segment, which has at most ``length`` windows.
    """
    run_starts, run_anchors = [], []
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        anchors = _compute_anchors(
            data[chunk_start : chunk_start + WINDOWS_AT_ONCE + length - 1],
            length,
            slack,
        )
        local_starts = find_run_starts(anchors)
        run_starts.append(chunk_start + local_starts)
        run_anchors.append(anchors[local_starts])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)

    past_last_window = offsets[1:] - length + 1
    splits = np.sort(
        np.concatenate(
            [run_starts[find_run_starts(run_anchors)], offsets[:-1], past_last_window]
        )
    )
    text_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
    n_segments = np.where(
        splits[:-1] < past_last_window[text_indices], -(-np.diff(splits) // length), 0
    )
    starts = (
        splits[:-1].repeat(n_segments)
        + ranges(np.zeros_like(n_segments), n_segments) * length
    )
    stops = np.minimum(starts + length, splits[1:].repeat(n_segments)) + length - 1
    anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return Segments(
        text_indices.repeat(n_segments), starts, stops, anchors.view(np.int64)
    )
