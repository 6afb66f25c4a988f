"""Split texts by minimizer so identical windows can be shuffled to the same partition (Roberts et al., 2004).

A window's *anchor* (minimizer) is the minimum hash of its ``num_kmers`` substrings (k-mers), each
``window_size - num_kmers + 1`` bytes long. It depends only on the window's bytes, and adjacent windows usually
share it. A *segment* is a run of windows with the same anchor, so every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from loanloom.llm.arrays import split_ranges, uint64_windows

MIN_ANCHOR_BYTES = 8
WINDOWS_PER_BATCH = 2**15

# The standard odd 64-bit golden ratio constant for multiplicative (Fibonacci) hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Byte ranges in ascending order. Only ``periodic`` segments can contain duplicate windows."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_kmers: int
) -> Segments:
    """Split texts into segments of at most ``num_kmers`` windows. Windows never cross text boundaries."""
    change_positions, anchors, repeat_positions = _find_anchor_changes(
        data, window_size, num_kmers
    )
    starts = np.union1d(change_positions, offsets[offsets < len(data)])
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    stops = np.minimum(
        np.append(starts[1:], len(data))[: len(starts)], text_ends - window_size + 1
    )
    starts, stops, _ = split_ranges(
        starts[starts < stops], stops[starts < stops], num_kmers
    )
    return Segments(
        starts,
        stops + window_size - 1,
        anchors[np.searchsorted(change_positions, starts, "right") - 1].view(np.int64),
        np.searchsorted(repeat_positions, starts, "right")
        < np.searchsorted(repeat_positions, stops),
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, num_kmers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor change positions, the new anchors, and positions where only a repeated k-mer prevents a change."""
    changes = [np.zeros(0, np.int64)]
    new_anchors = [np.zeros(0, np.uint64)]
    repeats = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        # Each batch overlaps the next by one window.
        hashes = _substring_hashes(
            data[start : start + WINDOWS_PER_BATCH + window_size],
            window_size - num_kmers + 1,
        )
        anchors = _sliding_window_min(hashes, num_kmers)
        is_unchanged = anchors[1:] == anchors[:-1]
        change_indices = np.flatnonzero(np.concatenate([[start == 0], ~is_unchanged]))
        changes.append(start + change_indices)
        new_anchors.append(anchors[change_indices])
        repeats.append(
            start
            + 1
            + np.flatnonzero(
                is_unchanged & (hashes[: len(is_unchanged)] == anchors[:-1])
            )
        )
    return np.concatenate(changes), np.concatenate(new_anchors), np.concatenate(repeats)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, combining the hashes of shorter substrings by prefix doubling."""
    hashes = uint64_windows(data)[: len(data) - MIN_ANCHOR_BYTES + 1].copy()
    hashed_length = MIN_ANCHOR_BYTES
    hashes *= _HASH_MULTIPLIER
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes = mixed
        hashed_length = hashed_length + step
    return hashes


def _sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
