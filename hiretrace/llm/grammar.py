"""Find minimum-cost paths through a small automaton for a batch of symbol sequences.

Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000) compresses the sequences
into one grammar in which every rule is a pair of symbols. A symbol's *transfer matrix* holds the
cost of consuming it between each pair of states, and a rule's matrix is the min-plus product of its
children's matrices. A substring shared by many sequences is therefore solved only once.

Each matrix entry is encoded as ``cost * states + rank``. The rank orders the paths that leave a
state, and breaks ties without expanding any path. Paths are stored as ropes: a rule records only
the intermediate state between its children, which identifies one entry in each child's matrix.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np

# The cost of an impossible transition. Sums are clamped to this value to prevent overflow.
INFINITE_COST = 2**56

_BORDER, _MERGED = -1, -2

Pair = tuple[int, int]


def re_pair(
    sequences: Iterable[Sequence[int]], num_terminals: int
) -> tuple[list[Pair], list[int]]:
    """Return the Re-Pair rules for non-empty sequences, and the root symbol of each sequence.

    Rule ``n`` is the symbol ``num_terminals + n``. The most frequent adjacent pair is replaced
    until no pair repeats. Each sequence's remaining symbols are then merged into a balanced tree.
    """
    symbols = [
        _BORDER,
        *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
    ]
    rules = _replace_frequent_pairs(symbols, num_terminals)
    roots, remaining = [], []
    for symbol in symbols[1:]:
        if symbol >= 0:
            remaining.append(symbol)
        elif symbol == _BORDER:
            while len(remaining) > 1:
                remaining = [
                    (
                        rules.setdefault(pair, num_terminals + len(rules))
                        if pair[1:]
                        else pair[0]
                    )
                    for pair in batched(remaining, 2)
                ]
            roots.append(remaining.pop())
    return list(rules), roots


def _replace_frequent_pairs(symbols: list[int], num_terminals: int) -> dict[Pair, int]:
    """Rewrite ``symbols`` in place, as a linked list, and return the symbol of each new rule."""
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols)))
    occurrences, rules = defaultdict(set), {}
    for pos, pair in enumerate(pairwise(symbols)):
        occurrences[pair].add(pos)

    queue = []

    def enqueue(pairs: Iterable[Pair]) -> None:
        for pair in pairs:
            if len(occurrences[pair]) > 1 and _BORDER not in pair:
                heapq.heappush(queue, (-len(occurrences[pair]), pair))

    enqueue(occurrences)
    while queue:
        neg_count, pair = heapq.heappop(queue)
        if -neg_count > len(occurrences[pair]):
            enqueue([pair])
            continue
        rule = rules[pair] = num_terminals + len(rules)
        new_pairs = set()
        for first in sorted(occurrences[pair]):
            if (
                first not in occurrences[pair]
            ):  # Overlaps the previous occurrence, as in 'aaa'
                continue
            left, second = prev_pos[first], next_pos[first]
            right = next_pos[second]
            for pos in (left, first, second):
                occurrences[symbols[pos], symbols[next_pos[pos]]].discard(pos)
            symbols[first], symbols[second] = rule, _MERGED
            next_pos[first], prev_pos[right] = right, first
            for pos in (left, first):
                new_pairs.add(new_pair := (symbols[pos], symbols[next_pos[pos]]))
                occurrences[new_pair].add(pos)
        enqueue(new_pairs)
    return rules


class TransferMatrices:
    """Transfer matrices and path ropes for a grammar of ``sequences``, given terminal matrices.

    For each terminal, distinct paths from a state must have different end states or different
    ranks. Cost ties are broken by the lower rank at the point where the paths diverge.
    """

    def __init__(
        self, terminal_matrices: np.ndarray, sequences: Iterable[Sequence[int]]
    ):
        self._terminals = len(terminal_matrices)
        self._states = terminal_matrices.shape[1]
        self.rules, self.roots = re_pair(sequences, self._terminals)
        heights = [0] * self._terminals
        for left, right in self.rules:
            heights.append(1 + max(heights[left], heights[right]))

        self.matrices = np.resize(
            terminal_matrices, (len(heights), *terminal_matrices.shape[1:])
        )
        self._between = np.zeros(self.matrices.shape, np.int8)
        children = np.array(self.rules)
        heights = np.array(heights)
        for height in range(1, heights.max(initial=0) + 1):
            symbols = np.flatnonzero(heights == height)
            left, right = self.matrices[children[symbols - self._terminals].T]
            self.matrices[symbols], self._between[symbols] = self._products(left, right)

    def cost(self, symbol: int, start: int, end: int) -> int:
        """Return the minimum cost of consuming ``symbol`` from state ``start`` to state ``end``."""
        return self.matrices.item(symbol, start, end) // self._states

    def path(self, symbol: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield (terminal, start state, end state) along the minimum-cost path for ``symbol``."""
        stack = [(symbol, start, end)]
        while stack:
            symbol, start, end = step = stack.pop()
            if symbol < self._terminals:
                yield step
            else:
                left, right = self.rules[symbol - self._terminals]
                mid_state = self._between.item(step)
                stack += (right, mid_state, end), (left, start, mid_state)

    def _products(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min-plus product of each matrix pair, and each path's intermediate state."""
        num_states = self._states
        right_cost, right_rank = np.divmod(right[:, None], num_states)
        # Axes are (rule, start, middle, end). Values sort by cost, then left rank, then right rank.
        candidates = (
            left[..., None] + right_cost * num_states
        ) * num_states + right_rank
        cost, order = np.divmod(candidates.min(axis=2), num_states * num_states)
        rank = order.argsort(axis=2, kind="stable").argsort(axis=2)
        return np.minimum(cost, INFINITE_COST) * num_states + rank, candidates.argmin(
            axis=2
        )
