"""SentencePiece word segmentation using Aho-Corasick matching and Viterbi decoding."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

ROOT = 0
# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
CACHED_PAIRS = 2**18


class PieceAutomaton:
    """Finds the best-scoring segmentation of a word in one pass over its characters.

    Set ``merges`` for a BPE vocabulary, where scores are merge priorities. A segmentation matches
    the BPE output if and only if running BPE on the characters of each adjacent pair of pieces
    reproduces that pair, so Viterbi considers only those transitions.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self.scores, self.merges = scores, merges
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.may_follow = lru_cache(CACHED_PAIRS)(self._survives_merging)

        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        self.text = sorted(prefixes, key=len)
        state_by_prefix = {prefix: state for state, prefix in enumerate(self.text)}
        self.edges: list[dict[str, int]] = [{} for _ in self.text]
        self.failure = [ROOT] * len(self.text)
        # Output links: the state of the longest piece that is a suffix of each state's text.
        self.output = [ROOT] * len(self.text)
        for state, prefix in enumerate(self.text[1:], 1):
            parent = state_by_prefix[prefix[:-1]]
            if parent != ROOT:
                self.failure[state] = self._advance(self.failure[parent], prefix[-1])
            self.edges[parent][prefix[-1]] = state
            self.output[state] = (
                state if prefix in scores else self.output[self.failure[state]]
            )

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece.

        Sort the input for speed: the trellis is reused for the common prefix of consecutive words.
        """
        # After each character: the automaton state, the best score, and that path's last piece.
        trellis, prev_word = [(ROOT, 0.0, "")], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del trellis[prefix_len + 1 :]
            self._extend(trellis, word[prefix_len:])
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(trellis[end][2])
                end -= len(pieces[-1])
            yield pieces[::-1]

    def _extend(self, trellis: list[tuple[int, float, str]], chars: str) -> None:
        scores = self.scores
        text = self.text
        output = self.output
        failure = self.failure
        may_follow = self.may_follow if self.merges else None
        state = trellis[-1][0]
        for char in chars:
            state = self._advance(state, char)
            best_score = (
                -math.inf if char in scores else trellis[-1][1] + self.unknown_score
            )
            best_piece, match = char, output[state]
            while match != ROOT:
                piece = text[match]
                _, score, prev_piece = trellis[-len(piece)]
                score += scores[piece]
                if score > best_score and (
                    not may_follow or may_follow(prev_piece, piece)
                ):
                    best_score, best_piece = score, piece
                match = output[failure[match]]
            trellis.append((state, best_score, best_piece))

    def _advance(self, state: int, char: str) -> int:
        edges = self.edges
        while state != ROOT and char not in edges[state]:
            state = self.failure[state]
        return edges[state].get(char, ROOT)

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])
