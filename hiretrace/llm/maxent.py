"""Numerical core of a hashed maximum-entropy language model, operating on batches of token hashes.

The model uses a class-based hierarchical softmax (Goodman, "Classes for Fast Maximum Entropy
Training", 2001): it predicts a token's class, then its subclass, and so on down to the token, with
a few branches at each node. Each context feature is hashed together with the path so far to a
weight row with one column per branch (Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models", 2011). The rows are added to the branches' log frequencies, so zero
weights give the unigram model.

Tasks store exponentiated weights, so a branch's unnormalized probability is a simple product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from hiretrace.llm.arrays import ranges, run_bounds, run_sums

# Branching factor of the class tree. One row of weights fills a cache line.
BRANCHES, BRANCH_BITS = 16, 4

# The first tree level, the second, and all deeper levels use three separate sets of weight rows.
TIERS = 3

# Tokens per gradient step, and the length of the contiguous runs sampled from across the texts.
BATCH_TOKENS, RUN_TOKENS = 2048, 16

# Tokens per scoring batch. Does not affect scores.
SCORING_TOKENS = 4096

# A row's step size is 1 / (BASE_PRECISION + prior visits / BRANCHES + visits in this batch). This
# approximates a Newton step under a Gaussian prior and never exceeds the batch's mean gradient.
BASE_PRECISION = 8.0

# Precision added per visit when merging task updates. It exceeds 1 / BRANCHES because a token's
# features fit the same residual, and tasks cannot see each other's corrections.
CURVATURE = 0.08

# Bound on a branch's summed feature weights, so its unnormalized probability fits in float32.
MAX_LOGIT = 40.0

_MULTIPLIER = np.uint64(0x9E3779B185EBCA87)
_PREFIX_SUM_MATRIX = np.tri(BRANCHES, dtype=np.float32)


@dataclass(frozen=True)
class Feature:
    """A context feature: the tokens, or their classes, at the given distances before the target."""

    distances: tuple[int, ...]
    of_classes: bool = False


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters that bound the model's size, regardless of the corpus."""

    features: tuple[Feature, ...] = (
        Feature((1,)),
        Feature((1, 2)),
        Feature((2,)),
        Feature((1, 2, 3), of_classes=True),
    )
    # Number of hash bits used to identify a token.
    token_bits: int = 22
    # Each feature has 2 ** hash_bits rows per tier.
    hash_bits: int = 14

    @property
    def rows(self) -> int:
        """The number of rows in the weight matrix."""
        return TIERS * len(self.features) << self.hash_bits

    @property
    def reach(self) -> int:
        """The context length in tokens."""
        return max(max(feature.distances) for feature in self.features)


class ClassTree(NamedTuple):
    """A class hierarchy roughly balanced by mass. A *slot* is ``BRANCHES * class + branch``.

    Stores each token's slot and top-level class, and each class's slot in its parent (-1 for the
    root), tier and unigram branch probabilities.
    """

    slots: np.ndarray
    top_classes: np.ndarray
    parents: np.ndarray
    tiers: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(
        cls, tokens: np.ndarray, masses: np.ndarray, total_mass: int, n_ids: int
    ) -> ClassTree:
        """Assign a slot to each of ``tokens``, keeping adjacent tokens close in the tree.

        All other token IDs below ``n_ids`` share one slot with the remainder of ``total_mass``.
        """
        masses = np.append(masses, total_mass - masses.sum()).astype(np.int64)
        members = np.arange(len(masses))
        classes = np.zeros(len(masses), np.int64)
        slots, parents, probs, top = np.zeros(len(masses), np.int32), [[-1]], [], None
        while len(members):
            bounds = run_bounds(classes)
            mass = masses[members]
            sizes = np.diff(bounds)
            prefix_sums = np.cumsum(mass) - mass
            starts = np.repeat(bounds[:-1], sizes)
            totals = np.repeat(run_sums(mass, bounds), sizes)
            by_mass = (
                BRANCHES
                * (2 * (prefix_sums - prefix_sums[starts]) + mass)
                // (2 * totals)
            )
            fits_node = np.repeat(sizes <= BRANCHES, sizes)
            new_slots = BRANCHES * classes + np.where(
                fits_node, np.arange(len(mass)) - starts, by_mass
            )
            slots[members], top = new_slots, new_slots if top is None else top
            bins = new_slots - BRANCHES * classes[0]
            probs.append(np.bincount(bins, mass / totals, BRANCHES * len(sizes)))

            # A slot with multiple tokens becomes a class at the next level.
            counts = np.diff(bounds := run_bounds(new_slots))
            shared = np.flatnonzero(counts > 1)
            members = members[np.repeat(counts > 1, counts)]
            classes = np.repeat(
                sum(map(len, parents)) + np.arange(len(shared)), counts[shared]
            )
            parents.append(new_slots[bounds[shared]])

        token_index = np.full(n_ids, len(tokens))
        token_index[tokens] = np.arange(len(tokens))
        depths = np.repeat(np.arange(len(parents)), [len(level) for level in parents])
        probs = np.concatenate(probs).reshape(-1, BRANCHES).astype(np.float32)
        tiers, parents = np.minimum(depths, TIERS - 1).astype(np.uint8), np.concatenate(
            parents
        )
        return cls(
            slots[token_index], top.astype(np.uint8)[token_index], parents, tiers, probs
        )


class MaxEnt:
    """A model over a class tree, initialized from a copy of ``weights`` and per-row ``visits``."""

    def __init__(
        self,
        architecture: Architecture,
        tree: ClassTree,
        weights: np.ndarray,
        visits: np.ndarray,
    ):
        self.architecture, self.tree = architecture, tree
        bound = MAX_LOGIT / len(architecture.features)
        self._factors = _allocate_aligned_rows(len(weights))
        np.exp(np.clip(weights, -bound, bound, out=self._factors), out=self._factors)
        self._first_slots = BRANCHES * np.searchsorted(tree.tiers, range(TIERS))
        self._earlier_visits = visits
        self._all_visits = visits.astype(float)

    @property
    def visits(self) -> np.ndarray:
        """The number of training updates to each row since this instance was created."""
        return self._all_visits - self._earlier_visits

    @property
    def weights(self) -> np.ndarray:
        """A copy of the current weights."""
        return np.log(self._factors)

    def log_gains(
        self, tokens: np.ndarray, offsets: np.ndarray, n_context: int = 0
    ) -> np.ndarray:
        """Return the natural log of each token's model-to-unigram probability ratio.

        The first ``n_context`` tokens are used only as context, here and in :meth:`learn`.
        """
        contexts = self._contexts(tokens, offsets)
        gains = np.zeros(len(tokens))
        order = np.arange(n_context, len(tokens))
        for positions, slots, _, factors in self._choices(
            contexts, tokens, order, SCORING_TOKENS
        ):
            flat_idx = np.arange(0, factors.size, BRANCHES) + (slots & BRANCHES - 1)
            scores = self.tree.shares.take(slots >> BRANCH_BITS, axis=0)
            scores *= factors
            gains[positions] += np.log(
                factors.take(flat_idx) / (scores @ _PREFIX_SUM_MATRIX[-1])
            )
        return gains[n_context:]

    def learn(
        self, tokens: np.ndarray, offsets: np.ndarray, n_context: int = 0
    ) -> None:
        """Run one pass of gradient ascent on the log-likelihood, in shuffled mini-batches.

        The gradient at a node is the one-hot target minus the predicted distribution. One sample
        is an unbiased estimate of that distribution, so an update touches only two weights per row.
        """
        contexts = self._contexts(tokens, offsets)
        rng = np.random.default_rng(len(tokens))
        factors = self._factors.ravel()
        starts = rng.permutation(np.arange(n_context, len(tokens), RUN_TOKENS))
        order = ranges(starts, np.minimum(len(tokens) - starts, RUN_TOKENS))
        for _, slots, rows, scores in self._choices(
            contexts, tokens, order, BATCH_TOKENS
        ):
            scores *= self.tree.shares.take(slots >> BRANCH_BITS, axis=0)
            cumulative = _PREFIX_SUM_MATRIX @ scores.T
            draws = cumulative[-1] * (1 - rng.random(len(slots), np.float32))
            sampled = (
                (cumulative < draws)
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
                .astype(np.int64)
            )
            step_factors = self._visit(rows.ravel())
            row_offsets = rows << BRANCH_BITS
            np.multiply.at(
                factors, (row_offsets + (slots & BRANCHES - 1)).ravel(), step_factors
            )
            np.divide.at(factors, (row_offsets + sampled).ravel(), step_factors)

    def _visit(self, rows: np.ndarray) -> np.ndarray:
        """Increment each row's visit count and return its exponentiated step size."""
        effective_visits = self._all_visits.take(rows, mode="clip")
        np.add.at(self._all_visits, rows, 1.0)
        effective_visits *= 1 / BRANCHES - 1
        effective_visits += self._all_visits.take(rows, mode="clip")
        # log(1 + 1 / (n - 1/2)) approximates 1 / n to within about 0.1%.
        return 1 + 1 / (effective_visits.astype(np.float32) + (BASE_PRECISION - 0.5))

    def _contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the root's row index per feature and token. Start of text counts as a token."""
        features = self.architecture.features
        lagged = [
            np.stack([tokens, self.tree.top_classes[tokens]]).astype(np.uint64) + 1
        ]
        for _ in range(self.architecture.reach):
            lagged.append(np.roll(lagged[-1], 1, axis=1))
            lagged[-1][:, offsets[:-1]] = 0
        contexts = np.zeros((len(features), len(tokens)), np.uint64)
        for context, feature in zip(contexts, features):
            for distance in feature.distances:
                context += lagged[distance][int(feature.of_classes)]
                context *= _MULTIPLIER
                context ^= context >> 29
        bits = self.architecture.hash_bits
        return (contexts >> 64 - bits).view(np.int64) | np.arange(len(features))[
            :, None
        ] << bits

    def _choices(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        order: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse leaf to root in batches, yielding positions, slots, rows and factor products.

        Tiers share no rows, so all batches are processed one tier at a time for cache locality.
        Indices are always in range; 'clip' is used only because it is the fastest ``take`` mode.
        """
        bits = self.architecture.hash_bits
        slots = self.tree.slots[tokens[order]].astype(np.int64)
        for tier, start in product(
            reversed(range(TIERS)), range(0, len(order), batch_size)
        ):
            batch = order[start : start + batch_size]
            batch_slots = slots[start : start + batch_size]
            while len(pending := (batch_slots >= self._first_slots[tier]).nonzero()[0]):
                positions = batch.take(pending)
                targets = batch_slots.take(pending)
                classes = targets >> BRANCH_BITS
                rows = contexts.take(positions, axis=1, mode="clip")
                rows ^= (classes.view(np.uint64) * _MULTIPLIER >> 64 - bits).view(
                    np.int64
                )
                rows += tier * len(contexts) << bits
                factors = self._factors.take(rows[0], axis=0, mode="clip")
                for feature_rows in rows[1:]:
                    factors *= self._factors.take(feature_rows, axis=0, mode="clip")
                yield positions, targets, rows, factors
                batch_slots[pending] = self.tree.parents.take(classes)


def _allocate_aligned_rows(count: int) -> np.ndarray:
    """Allocate ``count`` cache-line-aligned rows. NumPy backs large arrays with huge pages."""
    buffer = np.empty((count + 1) * BRANCHES, np.float32)
    offset = -buffer.ctypes.data // buffer.itemsize % BRANCHES
    return buffer[offset:][: count * BRANCHES].reshape(count, BRANCHES)


def weight_precision(visits: np.ndarray) -> np.ndarray:
    """Return the gradient needed to change a row's weights by one unit, given its visit count.

    Multiplying a task's weight delta by this precision recovers its gradient. Summing those
    gradients and dividing by the precision of the total visits approximates a single-task update.
    """
    return BASE_PRECISION + visits * CURVATURE
