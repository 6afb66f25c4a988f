"""Byte-pair encoding of a batch of words in a single trie traversal.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization"). It is therefore enough to track the last token of each prefix, which can be derived
from those of shorter prefixes. A depth-first traversal computes it once for all words that share the prefix.
"""

from collections.abc import Iterable, Mapping, Sequence

# Maps the next symbol to a child node, or directly to the word if only one has that prefix. '' marks end of word.
Trie = dict[str, "Trie | str"]


class TrieEncoder:
    """Encodes words that are already mapped to the vocabulary's alphabet.

    Tokens are identified internally by rank: single symbols first, then merged tokens in merge order.
    """

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._symbols = {
            symbol: rank
            for rank, symbol in enumerate(s for s in vocabulary if len(s) == 1)
        }
        ranks = dict(self._symbols)
        self._right_parts = [None] * len(self._symbols)
        self._merges = {}
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} doesn't make a new token out of earlier ones"
                )
            self._merges[ranks[left], ranks[right]] = ranks[left + right] = len(ranks)
            self._right_parts.append(ranks[right])
        self._ids = [vocabulary[token] for token in ranks]
        self._lengths = [len(token) for token in ranks]

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return a mapping from each distinct word to its token ids."""
        encodings, last_tokens, merge_cache = {}, [], {}
        stack = [(0, symbol, node) for symbol, node in _build_trie(words).items()]
        while stack:
            depth, symbol, node = stack.pop()
            del last_tokens[depth:]
            if isinstance(node, str):
                self._extend(last_tokens, node[depth:], merge_cache)
                encodings[node] = self._read_back(last_tokens)
            else:
                self._extend(last_tokens, symbol, merge_cache)
                stack += [(depth + 1, *child) for child in node.items()]
        return encodings

    def _extend(
        self,
        last_tokens: list[int],
        symbols: str,
        merge_cache: dict[tuple[int, int], int],
    ) -> None:
        """Append the last token of each new prefix, found by merging its final symbol left until no merge applies."""
        for symbol in symbols:
            token = self._symbols[symbol]
            prefix_length = len(last_tokens) + 1
            while token_start := prefix_length - self._lengths[token]:
                pair = last_tokens[token_start - 1], token
                if (merged := merge_cache.get(pair)) is None:
                    merged = merge_cache[pair] = self._first_crossing(*pair)
                if merged == token:
                    break
                token = merged
            last_tokens.append(token)

    def _first_crossing(self, left: int, right: int) -> int:
        """Return the first merge of ``right`` with a prefix whose encoding ends in ``left``, or ``right`` if none.

        Each token on the right spine of ``left``'s merge tree ends the prefix until its parent merge consumes it.
        """
        merged, parent_rank = right, len(self._ids)
        while left is not None:
            merge_rank = self._merges.get((left, right), parent_rank)
            if merge_rank < parent_rank:
                merged = merge_rank
            left, parent_rank = self._right_parts[left], left
        return merged

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._ids[token])
            end -= self._lengths[token]
        return ids[::-1]


def _build_trie(words: Iterable[str]) -> Trie:
    root: Trie = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(symbol := word[depth : depth + 1], word)
        ) != word:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
    return root
