"""Backtracking byte-pair encoding (BPE), vectorized across words.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's concatenated text gives the same two tokens. Merges therefore never need to be
applied. The encoder takes the longest matching token, tries shorter ones while the match is
incompatible with the previous token, and backtracks when none is left. Only one compatible sequence
can reach a given position, so each match is tried at most once and encoding takes linear time.

Tokens are numbered here in creation order: first the base symbols, then one per merge. A symbol is
a byte, or ``WORD_END`` plus the byte for the last byte of a word.
"""

from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd

from playtide.llm import arrays

WORD_END = 256
NUM_SYMBOLS = 512
SEPARATOR = NUM_SYMBOLS
NO_TOKEN = -1

_LANE_SYMBOLS = 256
_TABLE_BITS = 20

# Break-even point: one vectorized NumPy step costs about as much as a scalar step over this many words.
WORDS_IN_STEP = 64


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return (left << 24) | right


class LongestMatchAutomaton:
    """An Aho-Corasick automaton over the reversed tokens.

    Scanning a text backwards gives the longest token that starts at each position.
    """

    def __init__(self, vocab: dict[tuple[int, ...], int]):
        suffixes = {
            sequence[start:] for sequence in vocab for start in range(len(sequence))
        }
        states = {
            suffix: state
            for state, suffix in enumerate([(), *sorted(suffixes, key=len)])
        }
        parents = np.array([states[suffix[1:]] for suffix in states])
        symbols = np.array([suffix[0] if suffix else SEPARATOR for suffix in states])
        depths = np.array([len(suffix) for suffix in states])
        self.reach = int(depths[-1])
        self.edges = pd.Index(_pack_pair(parents, symbols))
        self.fallback = np.zeros(len(states), np.int64)
        self.token = np.array([vocab.get(suffix, NO_TOKEN) for suffix in states])
        for depth in range(2, self.reach + 1):
            level = np.flatnonzero(depths == depth)
            self.fallback[level] = self._step(
                self.fallback[parents[level]], symbols[level]
            )
            non_terminal = level[self.token[level] == NO_TOKEN]
            self.token[non_terminal] = self.token[self.fallback[non_terminal]]

    def find(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token at each position, scanning overlapping lanes of the text in lockstep."""
        lane_starts = np.arange(0, len(symbols), _LANE_SYMBOLS)
        padded = np.concatenate(
            [symbols, np.full(_LANE_SYMBOLS + self.reach, SEPARATOR)]
        )
        states = np.zeros((_LANE_SYMBOLS + self.reach + 1, len(lane_starts)), np.int64)
        for pos in reversed(range(min(len(symbols), _LANE_SYMBOLS + self.reach))):
            states[pos] = self._step(states[pos + 1], padded[lane_starts + pos])
        return self.token[states[:_LANE_SYMBOLS].T.ravel()[: len(symbols)]]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        states = np.where(symbols == SEPARATOR, 0, states)
        next_states = self.edges.get_indexer(_pack_pair(states, symbols))
        unmatched = np.flatnonzero(next_states == NO_TOKEN)
        while len(unmatched := unmatched[states[unmatched] > 0]):
            states[unmatched] = self.fallback[states[unmatched]]
            next_states[unmatched] = self.edges.get_indexer(
                _pack_pair(states[unmatched], symbols[unmatched])
            )
            unmatched = unmatched[next_states[unmatched] == NO_TOKEN]
        return np.maximum(next_states, 0)


class BacktrackingEncoder:
    """A BPE encoder equivalent to applying ``merges`` in order. Each merge is a pair of earlier tokens."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        parts = np.array(
            [(symbol, symbol) for symbol in range(NUM_SYMBOLS)] + list(merges)
        )
        self.left, self.right = parts.T.copy()
        self.merges = pd.Index(_pack_pair(self.left, self.right)[NUM_SYMBOLS:])
        merged_ids = np.arange(NUM_SYMBOLS, len(parts))
        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        boundary_intact = self._stay_apart(
            self.left[merged_ids], self.right[merged_ids], merged_ids
        )
        sequences = [(symbol,) for symbol in range(NUM_SYMBOLS)]
        reachable = [True] * NUM_SYMBOLS
        for (left, right), is_intact in zip(merges, boundary_intact, strict=True):
            sequences.append(sequences[left] + sequences[right])
            reachable.append(is_intact and reachable[left] and reachable[right])
        vocab = {
            sequence: token
            for token, sequence in enumerate(sequences)
            if reachable[token]
        }
        self.matches = LongestMatchAutomaton(vocab)
        self.lengths = np.array([len(sequence) for sequence in sequences])
        self.next_shorter = np.array(
            [_longest_prefix(sequence, vocab) for sequence in sequences]
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the tokens and per-word offsets."""
        text = np.insert(symbols.astype(np.int64), offsets[1:], SEPARATOR)
        starts = offsets + np.arange(len(offsets))
        longest_match = self.matches.find(text)
        ending_at = np.full(len(text), NO_TOKEN)
        pos = starts[:-1]
        token = longest_match[pos]
        while len(unfinished := np.flatnonzero(token != NO_TOKEN)) >= WORDS_IN_STEP:
            pos, token = pos[unfinished], token[unfinished]
            is_compatible = self._compatible(ending_at[pos], token)
            accepted = np.flatnonzero(is_compatible)
            rejected = np.flatnonzero(~is_compatible)
            end = pos[accepted] + self.lengths[token[accepted]]
            ending_at[end] = token[accepted]
            pos[accepted], token[accepted] = end, longest_match[end]
            token[rejected] = self.next_shorter[token[rejected]]
            while len(rejected := rejected[token[rejected] == NO_TOKEN]):
                prev_token = ending_at[pos[rejected]]
                ending_at[pos[rejected]] = NO_TOKEN
                pos[rejected] -= self.lengths[prev_token]
                token[rejected] = self.next_shorter[prev_token]
        self._finish_words(
            pos[unfinished], token[unfinished], longest_match.data, ending_at.data
        )
        ends = np.flatnonzero(ending_at != NO_TOKEN)
        return ending_at[ends], np.searchsorted(ends, starts)

    def _finish_words(
        self,
        places: np.ndarray,
        tokens: np.ndarray,
        longest_match: memoryview,
        ending_at: memoryview,
    ) -> None:
        """Encode the remaining words in a scalar loop, resuming each from its position and candidate token."""
        lengths = self.lengths.data
        next_shorter = self.next_shorter.data
        is_compatible = lru_cache(maxsize=1 << 16)(self._is_compatible)
        for pos, token in zip(places.tolist(), tokens.tolist(), strict=True):
            while token != NO_TOKEN:
                if ending_at[pos] == NO_TOKEN or is_compatible(ending_at[pos], token):
                    pos += lengths[token]
                    ending_at[pos], token = token, longest_match[pos]
                    continue
                while (token := next_shorter[token]) == NO_TOKEN:
                    token, ending_at[pos] = ending_at[pos], NO_TOKEN
                    pos -= lengths[token]

    @cached_property
    def _merged(self) -> dict[int, int]:
        return {
            pair: token for token, pair in enumerate(self.merges.tolist(), NUM_SYMBOLS)
        }

    def _is_compatible(self, left: int, right: int) -> bool:
        """Check a single pair against all merges. This is the scalar version of ``_stay_apart``."""
        id_limit = len(self.left)
        while self._merged.get(_pack_pair(left, right), id_limit) >= id_limit:
            if left < NUM_SYMBOLS and right < NUM_SYMBOLS:
                return True
            if left > right:
                id_limit, left = left, self.right.item(left)
            else:
                id_limit, right = right + 1, self.left.item(right)
        return False

    @cached_property
    def _table(self) -> np.ndarray:
        """Direct-mapped compatibility cache: each slot holds the last pair hashed to it and its result."""
        return np.full(1 << _TABLE_BITS, NO_TOKEN)

    def _compatible(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(before + 1, token)
        slots = (
            (pairs.view(np.uint64) * arrays.GOLDEN_GAMMA) >> (64 - _TABLE_BITS)
        ).view(np.int64)
        entries = self._table[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            id_limit = np.full(len(misses), len(self.left))
            is_compatible = self._stay_apart(
                before[misses].clip(min=0), token[misses], id_limit
            )
            entries[misses] = (
                (pairs[misses] << 1) | is_compatible | (before[misses] == NO_TOKEN)
            )
            self._table[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, id_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge with a token id below ``id_limit`` crosses the boundary of each token pair.

        Undoing the newer token's merge gives the pair that was adjacent at the boundary before it.
        Identical merges apply left to right, so one across the boundary precedes one to its right.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            merge_rank = self.merges.get_indexer(_pack_pair(left, right))
            crosses_boundary = (merge_rank != NO_TOKEN) & (
                merge_rank + NUM_SYMBOLS < id_limit
            )
            is_compatible[pending[crosses_boundary]] = False
            can_split = ~crosses_boundary & (np.maximum(left, right) >= NUM_SYMBOLS)
            pending = pending[can_split]
            left = left[can_split]
            right = right[can_split]
            left_is_newer = left > right
            id_limit = np.where(left_is_newer, left, right + 1)
            left = np.where(left_is_newer, self.right[left], left)
            right = np.where(left_is_newer, right, self.left[right])
        return is_compatible


def _longest_prefix(
    sequence: tuple[int, ...], vocab: dict[tuple[int, ...], int]
) -> int:
    prefixes = (sequence[:end] for end in range(len(sequence) - 1, 0, -1))
    return next((vocab[prefix] for prefix in prefixes if prefix in vocab), NO_TOKEN)
