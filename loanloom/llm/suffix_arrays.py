"""Suffix array search for repeated windows in the texts of a single task.

The texts are split into shards that fit in the CPU cache. Each shard's suffixes are sorted, and adjacent suffixes
with a long common prefix are repeats within the shard. The shards' sorted windows are then merged by binary search,
which finds the repeats across shards.
"""

from bisect import bisect_left
from collections import deque
from itertools import pairwise

import numpy as np

from loanloom.llm.arrays import uint64_windows, iter_batch_slices, concat_ranges

SHARD_BYTES = 2**19
# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1
KASAI_LANE = 32
WINDOWS_PER_SEARCH = 2048


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting").

    Suffixes with the same first ``depth`` bytes form a group and share its rank. Each round sorts only the groups
    that still have ties, by the rank ``depth`` bytes ahead, which doubles the depth.
    """
    size, bits = len(text), len(text).bit_length()
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    keys, depth = _pack_prefixes(text, 63 - bits)
    # Rank 0 is reserved for the empty suffix.
    ranks = np.zeros(size + 1, np.int32)
    positions = np.arange(size)
    slots = np.arange(1, size + 1, dtype=np.int32)
    while len(positions):
        keys <<= bits
        keys |= positions
        keys.sort()
        positions = keys & (2**bits - 1)
        keys >>= bits
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = group_ranks = np.maximum.accumulate(
            slots * is_group_start[:-1]
        )
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[unsorted]
        slots = slots[unsorted]
        keys = (group_ranks[unsorted].astype(np.int64) << bits) | ranks[
            positions + depth
        ]
        depth *= 2
    suffix_array = np.empty(size + 1, np.int32)
    suffix_array[ranks] = np.arange(size + 1, dtype=np.int32)
    return suffix_array[1:]


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_length``.

    In text order, the LCP drops by at most one per position, so each comparison resumes from the previous result
    (Kasai et al.). The scan is vectorized across thousands of short lanes of the text, eight bytes at a time.
    """
    size = len(text)
    words = uint64_windows(text).copy()
    predecessors = np.full(size, size, np.int32)
    lcp = np.zeros(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lane_lcp = np.zeros(-(-size // KASAI_LANE), np.int64)
    for step in range(KASAI_LANE):
        positions = np.arange(step, size, KASAI_LANE)
        prev_positions = predecessors[step::KASAI_LANE].astype(np.int64)
        limits = np.minimum(size - np.maximum(positions, prev_positions), max_length)
        lane_lcp = np.maximum(lane_lcp[: len(positions)] - 1, 0)
        active = np.flatnonzero(lane_lcp < limits)
        while len(active):
            match_lengths = lane_lcp[active]
            diff_bits = (
                words[positions[active] + match_lengths]
                ^ words[prev_positions[active] + match_lengths]
            )
            match_lengths += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            lane_lcp[active] = match_lengths
            active = active[(diff_bits == 0) & (match_lengths < limits[active])]
        lcp[step::KASAI_LANE] = lane_lcp = np.minimum(lane_lcp, limits)
    return lcp[suffix_array]


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    window: int,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """Return a mask of the positions whose next ``window`` bytes lie within one text and occur more than once.

    ``frequencies`` gives the number of occurrences of each text.
    """
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    weights = np.zeros(len(data), np.uint8)
    weights[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(frequencies, 2), window_counts
    )
    is_repeated = np.zeros(len(data), bool)
    shards = deque()
    for shard_slice in iter_batch_slices(offsets, shard_bytes):
        start = offsets[shard_slice.start]
        stop = offsets[shard_slice.stop]
        distinct, repeats = _find_shard_windows(
            data[start:stop], weights[start:stop], window
        )
        is_repeated[start + repeats] = True
        shards.append(start + distinct)
    windows = np.ndarray(max(len(data) - window + 1, 0), f"S{window}", data, strides=1)
    while len(shards) > 1:
        merged, repeats = _merge_sorted_windows(
            windows, shards.popleft(), shards.popleft()
        )
        is_repeated[repeats] = True
        shards.append(merged)
    return is_repeated


def _pack_prefixes(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into ``key_bits`` bits using a compacted alphabet. Return the keys and prefix length."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0, dtype=np.int16)
    width = max(int(codes[-1]).bit_length(), 1)
    depth = key_bits // width
    symbols = np.pad(codes.take(text), (0, depth))
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys <<= width
        keys |= symbols[offset : offset + len(text)]
    return keys, depth


def _find_shard_windows(
    text: np.ndarray, weights: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct window, sorted by window, and all positions of windows with total weight > 1."""
    suffix_array = build_suffix_array(text)
    valid_indices = np.flatnonzero(weights[suffix_array])
    window_ids = np.cumsum(
        build_lcp_array(text, suffix_array, window) < window, dtype=np.int32
    )[valid_indices]
    positions = suffix_array[valid_indices]
    return (
        positions[np.diff(window_ids, prepend=0) > 0],
        positions[np.bincount(window_ids, weights[positions])[window_ids] > 1],
    )


def _merge_sorted_windows(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted lists of distinct windows. Return the result and both sides' positions of shared windows.

    Splitters first range-partition both lists, so only a few thousand windows are copied at a time.
    """
    splitters = np.sort(
        windows[
            np.concatenate([left[::WINDOWS_PER_SEARCH], right[::WINDOWS_PER_SEARCH]])
        ]
    )
    left_splits, right_splits = (
        [
            *(
                bisect_left(side, splitter, key=windows.__getitem__)
                for splitter in splitters
            ),
            len(side),
        ]
        for side in (left, right)
    )
    insert_indices = np.zeros(len(right), np.int64)
    is_shared = np.zeros(len(right), bool)
    for (low, high), (start, stop) in zip(
        pairwise(left_splits), pairwise(right_splits)
    ):
        left_windows = windows[left[low:high]]
        right_windows = windows[right[start:stop]]
        local_indices = np.searchsorted(left_windows, right_windows)
        insert_indices[start:stop] = low + local_indices
        if low < high:
            is_shared[start:stop] = (
                left_windows.take(local_indices, mode="clip") == right_windows
            )
    merged = np.insert(left, insert_indices[~is_shared], right[~is_shared])
    return merged, np.concatenate([left[insert_indices[is_shared]], right[is_shared]])
