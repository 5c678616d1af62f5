"""Vectorized byte-pair encoding using speculative tokenization and verification.

A token sequence is a word's encoding if and only if each adjacent pair re-encodes to itself (van
Antwerpen and Neubeck, 2024), so a cheap greedy tokenization can be verified pair by pair.
Words are lists of base token ids, passed as a flat array and per-word lengths.
"""

import heapq
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from starlode.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)

_LONG_WORD_THRESHOLD = 256


class MergeRules:
    """The ``(left, right, result)`` merge rules of a vocabulary, in priority order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], vocab_size: int):
        self._n_ids, self._never = vocab_size, len(rules)
        self._left, self._right, self._result = (
            np.array(rules, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * vocab_size + self._right)
        ranks = np.arange(len(rules))
        self._rank_of = np.full(vocab_size, -1)
        self._rank_of[self._result] = ranks
        operands_defined = (
            np.maximum(self._rank_of[self._left], self._rank_of[self._right]) < ranks
        )
        if not (operands_defined & (self._rank_of[self._result] == ranks)).all():
            raise ValueError(
                "each token must have one merge rule, after those of its parts"
            )
        self._build_trie(rules)

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words and return the flattened tokens and the token count per word."""
        word_ids = lengths_to_parent_indices(lengths)
        positions, tokens = self.speculate(symbols, lengths)
        boundaries = np.flatnonzero(~run_start_mask(word_ids[positions]))
        failed = np.zeros(len(lengths), bool)
        failed[
            word_ids[
                positions[
                    boundaries[
                        ~self.compatible(tokens[boundaries - 1], tokens[boundaries])
                    ]
                ]
            ]
        ] = True

        token_at = np.full(len(symbols), -1)
        token_at[positions] = tokens
        fallback_mask = (failed & (lengths <= _LONG_WORD_THRESHOLD))[word_ids]
        token_at[fallback_mask] = self.merge_exactly(
            symbols[fallback_mask], word_ids[fallback_mask]
        )
        offsets = lengths_to_offsets(lengths)
        for word_id in np.flatnonzero(failed & (lengths > _LONG_WORD_THRESHOLD)):
            span = slice(offsets[word_id], offsets[word_id + 1])
            token_at[span] = self._merge_long_word(symbols[span].tolist())
        is_token_start = token_at >= 0
        return token_at[is_token_start], np.bincount(
            word_ids[is_token_start], minlength=len(lengths)
        )

    def speculate(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match and return the start positions and tokens."""
        offsets = lengths_to_offsets(lengths)
        word_end = np.repeat(offsets[1:], lengths)
        starts = np.arange(len(symbols))
        longest_match = symbols.copy()
        next_start = starts + 1
        nodes = np.zeros_like(starts)
        depth = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes * self._n_ids + symbols[starts + depth])
                + 1
            )
            depth += 1
            tokens = self._token_of_node[nodes]
            matched = starts[tokens >= 0]
            longest_match[matched], next_start[matched] = (
                tokens[tokens >= 0],
                matched + depth,
            )
            active = (nodes > 0) & (starts + depth < word_end[starts])
            starts, nodes = starts[active], nodes[active]

        is_token_start = np.zeros(len(symbols), bool)
        cursor = offsets[:-1][lengths > 0]
        while len(cursor):
            is_token_start[cursor] = True
            cursor = next_start[cursor][next_start[cursor] < word_end[cursor]]
        return np.flatnonzero(is_token_start), longest_match[is_token_start]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair re-encodes to itself.

        The merges that built the two tokens are undone in reverse order. A pair is incompatible if,
        at any step, a rule across their boundary would have applied before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pair_indices):
            merges_across = self._rank(left, right) < rank_limit
            is_compatible[pair_indices[merges_across]] = False
            left_rank = self._rank_of[left]
            right_rank = self._rank_of[right]
            undo_left = left_rank > right_rank
            # Equal ranks merge left to right, so a cross-boundary merge precedes one on its right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            pending = np.flatnonzero(
                ~merges_across & (np.maximum(left_rank, right_rank) >= 0)
            )
            if not len(pending):
                break
            left = np.where(undo_left, self._right[left_rank], left)[pending]
            right = np.where(undo_left, right, self._left[right_rank])[pending]
            pair_indices = pair_indices[pending]
            rank_limit = rank_limit[pending]
        return is_compatible

    def merge_exactly(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply merges in priority order and return the token starting at each position, or -1."""
        token_at = symbols.copy()
        positions = np.arange(len(symbols))
        tokens = symbols
        while len(positions):
            word_starts = np.flatnonzero(run_start_mask(word_ids))
            ranks = np.append(self._rank(tokens[:-1], tokens[1:]), self._never)
            ranks[word_starts - 1] = self._never
            min_rank = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ranks)),
            )
            active = min_rank < self._never
            to_merge = np.flatnonzero(active & (ranks == min_rank))
            # In a run such as "aaaa", only every other pair merges.
            run_start = np.maximum.accumulate(
                to_merge * run_start_mask(to_merge - np.arange(len(to_merge)))
            )
            to_merge = to_merge[(to_merge - run_start) % 2 == 0]
            token_at[positions[to_merge]], token_at[positions[to_merge + 1]] = (
                self._result[ranks[to_merge]],
                -1,
            )
            active[to_merge + 1] = False
            positions = positions[active]
            word_ids = word_ids[active]
            tokens = token_at[positions]
        return token_at

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Heap-based :meth:`merge_exactly` for a long word, where one pass per rule is too slow."""
        end, heap = len(tokens), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == end:
                return None
            return self._ranks_by_pair.get(
                tokens[pos] * self._n_ids + tokens[next_pos[pos]]
            )

        def push_candidates(positions: Iterable[int]) -> None:
            for pos in positions:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(range(end))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._result[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidates((prev_pos[pos], pos))
        return tokens

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._n_ids + right)
        return np.where(ranks < 0, self._never, ranks)

    def _build_trie(self, rules: Sequence[tuple[int, int, int]]) -> None:
        """Build a trie of tokens keyed by their base symbols, excluding unreachable tokens."""
        token_symbols: dict[int, tuple[int, ...]] = {}
        for left, right, result in rules:
            token_symbols[result] = token_symbols.get(
                left, (left,)
            ) + token_symbols.get(right, (right,))
        lengths = np.array(
            [len(sequence) for sequence in token_symbols.values()], np.int64
        )
        symbols = np.array(
            [id_ for sequence in token_symbols.values() for id_ in sequence], np.int64
        )
        merged = self.merge_exactly(symbols, lengths_to_parent_indices(lengths))[
            lengths_to_offsets(lengths)[:-1]
        ]

        edges: dict[int, int] = {}
        terminal_nodes = {}
        for token in self._result[merged == self._result].tolist():
            node = 0
            for symbol in token_symbols[token]:
                node = edges.setdefault(node * self._n_ids + symbol, len(edges) + 1)
            terminal_nodes[node] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_of_node = np.full(len(edges) + 1, -1)
        self._token_of_node[list(terminal_nodes)] = list(terminal_nodes.values())
