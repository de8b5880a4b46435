"""Suffix automaton over a set of passages (Blumer et al., 1985), used to compute matching statistics."""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every contiguous word sequence in its passages.

    `repeated` holds, for each state, the length of its longest suffix that occurs at least twice.
    """

    edges: list[dict[Hashable, int]]
    links: list[int]
    repeated: list[int]

    @classmethod
    def of(
        cls, passages: Iterable[Sequence[Hashable]], counts: Iterable[int]
    ) -> "SuffixAutomaton":
        """Build the automaton incrementally from `passages` and their occurrence `counts`."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        repeated_states = {0}
        last = 0
        for words, count in zip(passages, counts):
            # None is the end-of-passage sentinel. It equals no word, so matches cannot span passages.
            for word in (*words, None):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                if count > 1:
                    repeated_states.add(last)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = edges[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(edges)
                    edges.append(edges[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = links[last] = clone
                    while state >= 0 and edges[state][word] == target:
                        edges[state][word] = clone
                        state = links[state]
        # The target of a suffix link has more end positions than its source, so it occurs at least twice.
        repeated_states.update(links)
        repeat_lengths = [
            lengths[state if state in repeated_states else link]
            for state, link in enumerate(links)
        ]
        return cls(edges, links, repeat_lengths)

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return, for each word, the length of the longest sequence ending there that occurs at least twice in the passages."""
        edges, links, repeat_lengths = self
        match_lengths, state, length = [], 0, 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = repeat_lengths[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(
                length if length < repeat_lengths[state] else repeat_lengths[state]
            )
        return match_lengths
