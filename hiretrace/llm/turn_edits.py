"""Minimum-cost edit scripts that make conversation roles alternate, computed in repair tasks.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant exchanges. Each turn is encoded as a letter of :data:`SYMBOLS`. An edit *script* has
one letter per operation: K keeps a turn, D deletes it, U and A reassign it to the user or the
assistant, and u and a insert an empty turn with that role. Its *audit* string reduces these to D,
I(nsert), K and R(erole). Cost ties are broken by the lexicographically smallest audit string.

A *passage* is the (start state, end state) pair of a segment of turns, encoded as one integer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from hiretrace.llm.arrays import lengths_to_offsets, chunk_ranges
from hiretrace.llm.grammar import INFINITE_COST, TransferMatrices

# System, user, assistant and other turns (uppercase if truncated), a turn that must be deleted,
# and the end-of-conversation marker.
ROLE_LETTERS, UNUSABLE, END = "suax", "-", "$"
SYMBOLS = ROLE_LETTERS + ROLE_LETTERS.upper() + UNUSABLE + END

# END transitions back to START, so a complete conversation has passage 0.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = _STATES = range(4)
_NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (START, END): START,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_ASSISTANT, END): START,
}

# Translation from edit script letters to audit letters. Other letters are unchanged.
AUDIT_LETTERS = ("uaUA", "IIRR")

# Number of symbols batched into one grammar, which uses on the order of 100 bytes per symbol.
GRAMMAR_SYMBOLS = 2**17


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and the surcharge must not be negative"
            )


class EditPlanner:
    """Plans edits for columns of symbol strings, sharing one grammar per batch of strings."""

    def __init__(self, costs: EditCosts):
        n_states = len(_STATES)
        audit_table = str.maketrans(*AUDIT_LETTERS)
        self._matrices = np.full(
            (len(SYMBOLS), n_states, n_states), INFINITE_COST * n_states
        )
        self._scripts = {}
        # Insertions are attributed to the following turn, so a segment's audit strings are
        # prefix-free and their relative order does not depend on what follows.
        for (symbol_id, symbol), start in product(enumerate(SYMBOLS), _STATES):
            transitions = sorted(
                _enumerate_transitions(symbol, start, costs),
                key=lambda t: t[1].translate(audit_table),
            )
            best = {t[2]: t for t in reversed(sorted(transitions, key=lambda t: t[0]))}
            for rank, (cost, script, end) in enumerate(
                t for t in transitions if t == best[t[2]]
            ):
                self._matrices[symbol_id, start, end] = cost * n_states + rank
                self._scripts[symbol_id, start, end] = script

    def matrices(self, symbols: pa.Array) -> pa.Array:
        """Return the flattened transfer matrix of each string."""
        by_text = {
            text: solver.matrices[root].ravel()
            for text, solver, root in self._solve(symbols)
        }
        return pa.array(
            [by_text[text] for text in symbols.to_pylist()], pa.list_(pa.int64())
        )

    def scripts(self, symbols: pa.Array, passages: pa.Array) -> pa.Array:
        """Return the minimum-cost ``script`` and its ``cost`` for each (string, passage) pair."""
        plans = {}
        for text, passage in (
            rows := list(zip(symbols.to_pylist(), passages.to_pylist()))
        ):
            plans.setdefault(text, {})[passage] = None
        for text, solver, root in self._solve(symbols):
            for passage in plans[text]:
                entry = root, *divmod(passage, len(_STATES))
                script = "".join(map(self._scripts.get, solver.path(*entry)))
                plans[text][passage] = script, solver.cost(*entry)
        plan_type = pa.struct({"script": pa.string(), "cost": pa.int64()})
        return pa.array([plans[text][passage] for text, passage in rows], plan_type)

    def _solve(self, symbols: pa.Array) -> Iterator[tuple[str, TransferMatrices, int]]:
        texts = symbols.unique().to_pylist()
        for start, end in chunk_ranges(
            np.array([len(text) for text in texts]), GRAMMAR_SYMBOLS
        ):
            batch = texts[start:end]
            solver = TransferMatrices(
                self._matrices, ([*map(SYMBOLS.index, text)] for text in batch)
            )
            yield from ((text, solver, root) for text, root in zip(batch, solver.roots))


def chained_matrices(chains: pa.Array) -> pa.Array:
    """Compose the transfer matrices of each chain of consecutive segments into one matrix."""
    composed = [solver.matrices[root].ravel() for solver, root in _solve_chains(chains)]
    return pa.array(composed, pa.list_(pa.int64()))


def chained_passages(chains: pa.Array, passages: pa.Array) -> pa.Array:
    """Return each segment's passage, given its chain's transfer matrices and overall passage."""
    n_states = len(_STATES)
    segment_passages = [
        [
            start * n_states + end
            for _, start, end in solver.path(root, *divmod(passage, n_states))
        ]
        for (solver, root), passage in zip(_solve_chains(chains), passages.to_pylist())
    ]
    return pa.array(segment_passages, pa.list_(pa.int32()))


def _solve_chains(chains: pa.Array) -> Iterator[tuple[TransferMatrices, int]]:
    lengths = chains.value_lengths().to_numpy()
    for start, end in chunk_ranges(lengths, GRAMMAR_SYMBOLS):
        entries = chains[start:end].flatten().flatten().to_numpy()
        spans = (
            range(*pair)
            for pair in pairwise(lengths_to_offsets(lengths[start:end]).tolist())
        )
        solver = TransferMatrices(
            entries.reshape(-1, len(_STATES), len(_STATES)), spans
        )
        yield from ((solver, root) for root in solver.roots)


def _enumerate_transitions(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, str, int]]:
    """Yield (cost, script, end state) for each transition on a symbol with up to two insertions."""
    cost, insertions = 0, ""
    penalty = costs.truncated if symbol.isupper() else 0
    for _ in range(3):
        role = "a" if state == AFTER_USER else "u"
        if (next_state := _NEXT_STATE.get((state, symbol.lower()))) is not None:
            yield cost + penalty, insertions + (
                "" if symbol == END else "K"
            ), next_state
        if symbol != END:
            yield cost + costs.delete, insertions + "D", state
        if symbol.isalpha():
            yield cost + costs.rerole + penalty, insertions + role.upper(), _NEXT_STATE[
                state, role
            ]
        cost = cost + costs.insert
        insertions = insertions + role
        state = _NEXT_STATE[state, role]
