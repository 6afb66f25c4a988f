"""Marginalise over all segmentations of words into vocabulary pieces (Kudo, "Subword Regularization").

A word's *lattice* has a node at each byte boundary and an edge for every matching piece. The computation is
vectorised across thousands of words, with one numpy operation per (offset, length) group of edges.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from loanloom.llm.arrays import to_buffers, parent_indices

# Probabilities are scaled by this factor for each byte of a piece. If every single byte has a probability of at least
# 1e-8, the sums for a word of up to MAX_WORD_BYTES bytes stay within the range of a double.
BYTE_SCALE = 1e4
MAX_WORD_BYTES = 64

# Sorted keys (256 * parent + byte) and piece ids. Key n leads to node n + 1; id n is that node's piece, or -1 if none.
Trie = tuple[np.ndarray, np.ndarray]


def build_piece_trie(vocabulary: Iterable[bytes]) -> Trie:
    """Build a trie of the vocabulary pieces plus all single bytes, so that every word has a segmentation."""
    pieces = {*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))}
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
        key=lambda p: (len(p), p),
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(sorted(pieces))}
    keys = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
    return np.array(keys, np.int32), np.array(
        [piece_ids.get(prefix, -1) for prefix in prefixes[1:]], np.int32
    )


def piece_count(trie: Trie) -> int:
    """Return the number of pieces in the trie. Piece ids are assigned in byte order."""
    return int(trie[1].max()) + 1


class Lattices:
    """Segmentation lattices for a batch of words, each at most ``MAX_WORD_BYTES`` bytes long."""

    def __init__(self, words: pa.Array, trie: Trie):
        data, offsets = to_buffers(words)
        self._lengths = np.diff(offsets)
        self._first_nodes = offsets[:-1] + np.arange(len(words))
        self._last_nodes = self._first_nodes + self._lengths
        self._node_count = len(data) + len(words)
        self._edges = [
            edges
            for _, edges in sorted(
                _edges(data, offsets, trie), key=lambda item: item[0]
            )
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood under each column of piece probabilities using the forward algorithm."""
        return (
            np.log(self._forward(probabilities)[self._last_nodes])
            - np.log(BYTE_SCALE) * self._lengths[:, None]
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using the forward-backward algorithm."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._node_count)
        backward[self._last_nodes] = word_counts / forward[self._last_nodes]
        counts = np.zeros(len(probabilities))
        for length, nodes, pieces in reversed(self._edges):
            edge_backward = (
                probabilities[pieces] * BYTE_SCALE**length * backward[nodes + length]
            )
            backward[nodes] += edge_backward
            np.add.at(counts, pieces, forward[nodes] * edge_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        sums = np.zeros((self._node_count, *probabilities.shape[1:]))
        sums[self._first_nodes] = 1
        for length, nodes, pieces in self._edges:
            sums[nodes + length] += (
                probabilities.take(pieces, axis=0)
                * BYTE_SCALE**length
                * sums.take(nodes, axis=0)
            )
        return sums


def _edges(
    data: np.ndarray, offsets: np.ndarray, trie: Trie
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(offset, (length, start nodes, piece ids))`` for each offset within a word and each piece length."""
    keys, piece_ids = trie
    word_indices = parent_indices(offsets)
    relative_offsets = (np.arange(len(data)) - offsets[word_indices]).astype(np.uint8)
    starts = np.argsort(relative_offsets, kind="stable")
    max_lengths = offsets[word_indices[starts] + 1] - starts
    trie_nodes = np.zeros(len(data), np.int32)
    length = 1
    while len(starts):
        lookup_keys = 256 * trie_nodes + data[starts + length - 1]
        key_indices = np.minimum(
            np.searchsorted(keys, lookup_keys), len(keys) - 1
        ).astype(np.int32)
        in_trie = keys[key_indices] == lookup_keys
        matches = np.flatnonzero(in_trie & (piece_ids[key_indices] >= 0))
        for group in np.split(
            matches, np.flatnonzero(np.diff(relative_offsets[starts[matches]])) + 1
        ):
            if len(positions := starts[group]):
                yield int(relative_offsets[positions[0]]), (
                    length,
                    positions + word_indices[positions],
                    piece_ids[key_indices[group]],
                )
        active = np.flatnonzero(in_trie & (max_lengths > length))
        starts = starts[active]
        max_lengths = max_lengths[active]
        trie_nodes = key_indices[active] + 1
        length = length + 1
