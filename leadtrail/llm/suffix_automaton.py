"""Word-level suffix automaton for a single reference shard (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognizes word sequences that occur at least twice in the given passages.

    Each passage is paired with its occurrence count in the corpus.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        self.edges: list[dict | None] = [{}]
        self.link = [-1]
        self.length = [0]
        self.occurrences = [0]
        for words, copies in passages:
            state = ROOT
            for word in words:
                state = self._extend(state, word)
                self.occurrences[state] += copies
        states_by_length = sorted(
            range(1, len(self.link)), key=self.length.__getitem__, reverse=True
        )
        for state in states_by_length:
            self.occurrences[self.link[state]] += self.occurrences[state]
            if self.occurrences[state] < 2:
                self.edges[state] = None

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest recognized sequence ending at each word."""
        edges = self.edges
        link = self.link
        length = self.length
        state, match_length, statistics = ROOT, 0, []
        for word in words:
            while True:
                target = edges[state].get(word)
                if target is not None and edges[target] is not None:
                    state, match_length = target, match_length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            statistics.append(match_length)
        return statistics

    def _extend(self, state: int, word: Hashable) -> int:
        edges, link = self.edges, self.link
        if word in edges[state]:
            return self._follow_exactly(state, word)
        new_state = self._add_state({}, ROOT, self.length[state] + 1)
        while state >= ROOT and word not in edges[state]:
            edges[state][word] = new_state
            state = link[state]
        if state >= ROOT:
            link[new_state] = self._follow_exactly(state, word)
        return new_state

    def _follow_exactly(self, state: int, word: Hashable) -> int:
        """Return an edge's target state, cloning it if it also represents longer sequences."""
        edges = self.edges
        link = self.link
        length = self.length
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = self._add_state(edges[target].copy(), link[target], length[state] + 1)
        link[target] = clone
        while state >= ROOT and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    def _add_state(self, edges: dict, link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.occurrences.append(0)
        return len(self.link) - 1
