"""Simple-8b word-aligned encoding (Anh and Moffat, "Index compression using 64-bit words"), with escapes.

The top four bits of a 64-bit word select how many ids its other 60 bits hold, starting from the lowest bits. A slot
of all ones is an *escape*: its id is stored in a separate array, so one rare token doesn't widen the adjacent slots.
Ids are split into word-aligned blocks, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from loanloom.llm.arrays import concat_ranges

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SELECTOR_SHIFT = 60
BLOCK_IDS = 1024

_MASKS = 2**WIDTHS - 1
# The smallest id that each selector has to escape.
_LIMITS = np.maximum(_MASKS, 1)


class EncodedBlocks(NamedTuple):
    """The packed words and escaped ids of consecutive blocks, with per-block counts of each."""

    words: np.ndarray
    escapes: np.ndarray
    word_counts: np.ndarray
    escape_counts: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Pack unsigned ids of up to 32 bits. Escapes keep the input dtype, and the last block is zero-padded."""
    ids = np.pad(ids, (0, -len(ids) % BLOCK_IDS))
    best_selectors = _choose_selectors(ids)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    counts = COUNTS[best_selectors[starts]]
    limits = np.repeat(_LIMITS[selectors], counts)
    slots = np.minimum(ids, limits) << _slot_shifts(selectors)
    words = np.add.reduceat(slots, starts).view(np.uint64) | (
        selectors.astype(np.uint64) << SELECTOR_SHIFT
    )
    escape_indices = np.flatnonzero(ids >= limits)
    block_offsets = np.arange(0, len(ids) + 1, BLOCK_IDS)
    return EncodedBlocks(
        words,
        ids[escape_indices],
        np.diff(starts.searchsorted(block_offsets)),
        np.diff(escape_indices.searchsorted(block_offsets)),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode whole blocks into ids, vectorized across words."""
    selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
    counts = COUNTS[selectors]
    masks = np.repeat(_MASKS[selectors], counts)
    slots = (np.repeat(words.view(np.int64), counts) >> _slot_shifts(selectors)) & masks
    ids = slots.astype(escapes.dtype)
    ids[(slots == masks) & (masks > 0)] = escapes
    return ids


def _slot_shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of each slot within its word."""
    counts = COUNTS[selectors]
    return concat_ranges(0, counts) * np.repeat(WIDTHS[selectors], counts)


def _choose_selectors(ids: np.ndarray) -> np.ndarray:
    """Choose the selector with the fewest bits per id for a word starting at each id, allowing at most one escape."""
    options = [
        (selector, n_escapes)
        for selector, width in enumerate(WIDTHS)
        for n_escapes in range(2 if width else 1)
    ]
    options.sort(
        key=lambda option: (
            (64 + 8 * ids.itemsize * option[1]) / COUNTS[option[0]],
            option[1],
        ),
        reverse=True,
    )
    remaining_in_block = np.tile(
        np.minimum(np.arange(BLOCK_IDS, 0, -1), 255).astype(np.uint8),
        len(ids) // BLOCK_IDS,
    )
    best_ranks = np.zeros(len(ids), np.uint8)
    for selector, (count, limit) in enumerate(zip(COUNTS.tolist(), _LIMITS.tolist())):
        overflow_counts = _forward_rolling_sums((ids >= limit).view(np.uint8), count)
        for rank, (option_selector, n_escapes) in enumerate(options):
            if option_selector == selector:
                np.maximum(
                    best_ranks,
                    (
                        (overflow_counts <= n_escapes) & (remaining_in_block >= count)
                    ).view(np.uint8)
                    * np.uint8(rank),
                    out=best_ranks,
                )
    return np.array([selector for selector, _ in options], np.uint8).take(best_ranks)


def _forward_rolling_sums(values: np.ndarray, window: int) -> np.ndarray:
    """Sum the ``window`` values starting at each position, using recursive doubling."""
    if window == 1:
        return values
    half_sums = _forward_rolling_sums(values, window // 2)
    sums = half_sums.copy()
    sums[: -(window // 2)] += half_sums[window // 2 :]
    if window % 2:
        sums[: 1 - window] += values[window - 1 :]
    return sums


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS > 0]
    return np.flatnonzero(is_start)
