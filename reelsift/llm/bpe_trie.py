"""BPE encoding over a trie of words.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Storing the last
token of each prefix at its trie node is therefore enough to recover the encoding of every word. That token
is the only one that ends at the node and that BPE would not merge with the preceding token
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_NUM_BYTE_VALUES = 256
_NO_TOKEN = -1


class MergeTable(NamedTuple):
    """BPE lookup tables with tokens numbered by rank: the 256 byte tokens, then one token per merge.

    `by_bytes` omits unreachable tokens, which BPE never produces because an earlier merge takes precedence.
    """

    parts: list[tuple[int, int] | None]
    merged: dict[tuple[int, int], int]
    by_bytes: dict[bytes, int]
    ids: np.ndarray

    @classmethod
    def of(
        cls, token_bytes: list[bytes], merges: list[tuple[bytes, bytes]]
    ) -> "MergeTable":
        by_bytes = {bytes([byte]): byte for byte in range(_NUM_BYTE_VALUES)}
        parts = [None] * _NUM_BYTE_VALUES
        for left, right in merges:
            if (
                left not in by_bytes
                or right not in by_bytes
                or left + right in by_bytes
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token of earlier ones"
                )
            by_bytes[left + right] = len(parts)
            parts.append((by_bytes[left], by_bytes[right]))
        token_to_id = {
            token: token_id
            for token_id, token in reversed(list(enumerate(token_bytes)))
        }
        merged = {pair: token for token, pair in enumerate(parts) if pair}
        table = cls(
            parts,
            merged,
            by_bytes,
            np.array([token_to_id[token] for token in by_bytes], np.int32),
        )
        reachable = [True] * _NUM_BYTE_VALUES
        for (left, right), token in merged.items():
            reachable.append(
                reachable[left]
                and reachable[right]
                and table._stay_apart(left, right, token)
            )
        return table._replace(
            by_bytes={
                text: token for text, token in by_bytes.items() if reachable[token]
            }
        )

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether `right` can directly follow `left` in a valid BPE encoding."""
        return left == _NO_TOKEN or self._stay_apart(left, right, len(self.parts))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Undo merges at the token boundary, latest first, and check that no merge across it would apply earlier."""
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_VALUES and right < _NUM_BYTE_VALUES:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


class WordTrie:
    """A trie of distinct words, stored as branches in depth-first order.

    Each word adds one branch. `forks` holds the byte length of each word's common prefix with the previous word.
    """

    def __init__(self, sorted_words: Iterable[bytes]):
        self.words: list[bytes] = []
        self.forks: list[int] = []
        for word in sorted_words:
            self.insert(word)

    def insert(self, word: bytes) -> None:
        """Append a word and record its common prefix length. The word must sort after all existing words."""
        prefix_length = 0
        for byte, prev_byte in zip(word, self.words[-1] if self.words else b""):
            if byte != prev_byte:
                break
            prefix_length += 1
        self.words.append(word)
        self.forks.append(prefix_length)

    def encode(self, merges: MergeTable) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the token count per word. Each node is computed once."""
        lookup_token = merges.by_bytes.get
        pair_cache = {}
        vocab_size = len(merges.parts)
        # For each node on the current path, the last token of its prefix and the depth where that token starts.
        path = [(_NO_TOKEN, 0)]
        tokens, counts = [], []
        for word, prefix_length in zip(self.words, self.forks):
            del path[prefix_length + 1 :]
            start = path[prefix_length][1]
            for depth in range(prefix_length + 1, len(word) + 1):
                # Try extending the parent's token first (the common case), then shorter tokens, then longer ones.
                parent_start = start
                while True:
                    token = lookup_token(word[start:depth])
                    if token is not None:
                        previous = path[start][0]
                        is_valid = pair_cache.get(previous * vocab_size + token)
                        if is_valid is None:
                            is_valid = pair_cache[previous * vocab_size + token] = (
                                merges.can_follow(previous, token)
                            )
                        if is_valid:
                            break
                    start = (
                        start + 1
                        if parent_start <= start < depth - 1
                        else min(start, parent_start) - 1
                    )
                path.append((token, start))
            reversed_tokens, depth = [], len(word)
            while depth:
                token, depth = path[depth]
                reversed_tokens.append(token)
            tokens += reversed(reversed_tokens)
            counts.append(len(reversed_tokens))
        return merges.ids[tokens], np.array(counts, np.int64)
