"""Subword segmentation using Viterbi search over an Aho-Corasick automaton.

The search takes a single pass. After each character, the automaton's output links list the pieces
that end there, and each of them relaxes that position's best score. For a unigram model the best
path is the encoding.

A BPE model's scores are merge priorities, and its encoding is the unique path on which every pair
of adjacent pieces is reproduced by running BPE merges on the pair's characters. For such a model
the search rejects all other transitions. In both cases, the result matches the segmentation that
the model was trained to produce.
"""

import math
from collections import deque
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

UNKNOWN_PENALTY = 10.0
UNKNOWN_STATE = 0
INSIDE_PIECE = -1

_CODE_POINT_BITS = 21
_LONG_WORD_THRESHOLD = 256
_MAX_CACHED_PAIRS = 1 << 20


class AhoCorasickAutomaton:
    """A trie of pieces with failure and output links. State 0 is the root (the empty string)."""

    def __init__(self, pieces: list[str]):
        self.spelling = [""]
        self.edges = {}
        children = [[]]
        for piece in pieces:
            state = 0
            for character in piece:
                edge = state << _CODE_POINT_BITS | ord(character)
                if edge not in self.edges:
                    self.edges[edge] = len(children)
                    self.spelling.append(self.spelling[state] + character)
                    children[state].append(len(children))
                    children.append([])
                state = self.edges[edge]

        # For each state: its longest proper suffix that is a state, the longest that is a piece,
        # and the longest piece that it ends with, itself included.
        self.failure, self.output, self.first_match = np.zeros(
            (3, len(children)), np.int64
        )
        vocabulary, queue = set(pieces), deque([0])
        while queue:
            parent = queue.popleft()
            for state in children[parent]:
                code_point = ord(self.spelling[state][-1])
                suffix = (
                    self.step(self.failure.item(parent), code_point) if parent else 0
                )
                self.failure[state], self.output[state] = (
                    suffix,
                    self.first_match[suffix],
                )
                is_piece = self.spelling[state] in vocabulary
                self.first_match[state] = state if is_piece else self.output[state]
            queue += children[parent]
        self._edge_index = pd.Index(list(self.edges))

    def step(self, state: int, code_point: int) -> int:
        """Return the next state after consuming one code point."""
        while state and (state << _CODE_POINT_BITS | code_point) not in self.edges:
            state = self.failure.item(state)
        return self.edges.get(state << _CODE_POINT_BITS | code_point, 0)

    def step_all(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Vectorized version of ``step``. Edge n leads to state n + 1."""
        next_states = (
            self._edge_index.get_indexer(states << _CODE_POINT_BITS | code_points) + 1
        )
        failed = np.flatnonzero((next_states == 0) & (states != 0))
        if len(failed):
            next_states[failed] = self.step_all(
                self.failure[states[failed]], code_points[failed]
            )
        return next_states


class ViterbiSegmenter:
    """Segments words into pieces, each identified by its automaton state.

    An out-of-vocabulary character may be emitted on its own as ``UNKNOWN_STATE``.
    """

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self.scores, self.is_bpe = scores, is_bpe
        self.automaton = AhoCorasickAutomaton(list(scores))
        prefixes = self.automaton.spelling
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._score = np.array([scores.get(text, unknown_score) for text in prefixes])
        self._length = np.array([max(len(text), 1) for text in prefixes])
        ends_in_piece = [text[-1:] in scores for text in prefixes]
        self._fallback = np.where(ends_in_piece, -np.inf, unknown_score)
        self._verdicts = pd.Series({UNKNOWN_STATE: True})
        self._new_verdicts = {}

    def split(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ending at each code point, or ``INSIDE_PIECE`` if none ends there.

        Words are delimited by ``offsets`` and processed as a batch, one character position per
        vector operation. The rare very long word would not benefit from vectorization, so it goes
        through a scalar version of the same search.
        """
        piece_ends = np.full(len(code_points), INSIDE_PIECE)
        lengths = np.diff(offsets)
        for word in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            word_slice = slice(offsets[word], offsets[word + 1])
            self._search_one(code_points[word_slice].tolist(), piece_ends[word_slice])
        short_words = np.flatnonzero(lengths <= _LONG_WORD_THRESHOLD)
        short_words = short_words[
            np.argsort(-lengths[short_words].astype(np.int16), kind="stable")
        ]
        self._search_all(
            code_points, offsets[short_words], lengths[short_words], piece_ends
        )
        self._index_new_verdicts()
        return piece_ends

    def _search_all(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        piece_ends: np.ndarray,
    ) -> None:
        """Run a vectorized Viterbi search over words sorted by descending length.

        Lattice cell ``column_offsets[n] + word`` corresponds to the word's first n characters.
        """
        active_counts = np.bincount(lengths)[::-1].cumsum()[::-1]
        column_offsets = np.append(0, active_counts.cumsum())
        best_scores = np.zeros(column_offsets[-1])
        last_pieces = np.full(column_offsets[-1], UNKNOWN_STATE)
        states = np.zeros(len(starts), np.int64)
        for end, count in enumerate(active_counts[1:], 1):
            states = self.automaton.step_all(
                states[:count], code_points[starts[:count] + end - 1]
            )
            end_scores = best_scores[column_offsets[end] :][:count]
            end_pieces = last_pieces[column_offsets[end] :][:count]
            end_scores[:] = (
                best_scores[column_offsets[end - 1] :][:count] + self._fallback[states]
            )
            words = np.arange(count)
            match = self.automaton.first_match[states]
            while len(matched := np.flatnonzero(match)):
                words, match = words[matched], match[matched]
                prev_cells = column_offsets[end - self._length[match]] + words
                score = best_scores[prev_cells] + self._score[match]
                improved = np.flatnonzero(score > end_scores[words])
                if self.is_bpe:
                    improved = improved[
                        self._all_survive(
                            last_pieces[prev_cells[improved]], match[improved]
                        )
                    ]
                end_scores[words[improved]], end_pieces[words[improved]] = (
                    score[improved],
                    match[improved],
                )
                match = self.automaton.output[match]

        words, remaining = np.arange(len(starts)), lengths
        while len(unfinished := np.flatnonzero(remaining)):
            words = words[unfinished]
            remaining = remaining[unfinished]
            pieces = piece_ends[starts[words] + remaining - 1] = last_pieces[
                column_offsets[remaining] + words
            ]
            remaining = remaining - self._length[pieces]

    def _search_one(self, code_points: list[int], piece_ends: np.ndarray) -> None:
        is_valid_pair = lru_cache(1 << 16)(self._survive)
        piece_length = self._length.item
        best_scores = [0.0]
        last_pieces = [UNKNOWN_STATE]
        state = 0
        for code_point in code_points:
            state = self.automaton.step(state, code_point)
            end_score = best_scores[-1] + self._fallback.item(state)
            end_piece = UNKNOWN_STATE
            match = self.automaton.first_match.item(state)
            while match:
                score = best_scores[-piece_length(match)] + self._score.item(match)
                if score > end_score and (
                    not self.is_bpe
                    or is_valid_pair(last_pieces[-piece_length(match)], match)
                ):
                    end_score, end_piece = score, match
                match = self.automaton.output.item(match)
            best_scores.append(end_score)
            last_pieces.append(end_piece)

        remaining = len(code_points)
        while remaining:
            piece_ends[remaining - 1] = last_pieces[remaining]
            remaining -= piece_length(last_pieces[remaining])

    def _all_survive(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``_survive``, backed by a bounded cache."""
        pairs = left * len(self._score) + right
        cache_indices = self._verdicts.index.get_indexer(pairs)
        is_valid = self._verdicts.to_numpy()[cache_indices]
        cache_misses = np.flatnonzero(cache_indices < 0)
        uncached_pairs = pairs[cache_misses].tolist()
        for pair in set(uncached_pairs).difference(self._new_verdicts):
            self._new_verdicts[pair] = self._survive(*divmod(pair, len(self._score)))
        is_valid[cache_misses] = list(map(self._new_verdicts.get, uncached_pairs))
        return is_valid

    def _index_new_verdicts(self) -> None:
        if self._new_verdicts:
            cached = self._verdicts.iloc[:_MAX_CACHED_PAIRS]
            self._verdicts = pd.concat([cached, pd.Series(self._new_verdicts)])
            self._new_verdicts = {}

    def _survive(self, left: int, right: int) -> bool:
        """Return whether BPE merges on the pair's characters, best score first, reproduce it."""
        pieces = [
            self.automaton.spelling[state]
            for state in (left, right)
            if state != UNKNOWN_STATE
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -math.inf:
                break
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return symbols == pieces
