"""A linear-chain conditional random field (CRF) trained from prior weights and partial labels.

The model follows Lafferty, McCallum and Pereira (2001), with one constraint encoded in its states:
the first tag covers at most one contiguous span per sequence. Training does not require full
annotation. It maximizes the marginal likelihood of the tag sequences consistent with the known
labels (Tsuboi et al., "Training Conditional Random Fields Using Incomplete Annotations", 2008) and
regularizes each weight towards its initial value, so unseen cases still get sensible predictions.

A sequence is a non-empty array of tokens. Each token has string ``features``, a bitmask of
``possible`` tags, and a flag for whether it is ``joined`` to the previous token. Transition weights
apply only between joined tokens, so unjoined segments may appear in any order. A feature prefixed
with '=' is lexical: it identifies a single word or phrase.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sequence-level feature that fires once if the first tag occurs in the sequence.
PRESENCE = "present"

# Penalty for a disallowed tag. It is finite so that contradictory labels do not break training.
_FORBIDDEN_SCORE = -50.0

# Prior standard deviations for lexical and general feature weights. Beyond _FEW_EXAMPLES, the
# general prior tightens as examples increase: labelled data covers a narrow range of wordings, and
# the general weights must not overfit to it.
_WORD_SPREAD = 2.0
_GENERAL_SPREAD = 1.0
_FEW_EXAMPLES = 20

_ITERATIONS, _MEMORY, _TOLERANCE = 60, 8, 1e-4


def following(tag: str) -> str:
    """Return the transition feature for a token joined to a previous token with ``tag``."""
    return f"joined to {tag}"


@dataclass(frozen=True, eq=False)
class Labeller:
    """A CRF sequence labeller. ``weights`` has one row per feature and one column per tag."""

    tags: tuple[str, ...]
    features: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def starting_from(
        cls, tags: tuple[str, ...], weights: Mapping[str, Mapping[str, float]]
    ) -> Labeller:
        """Create a model from initial weights by feature and tag, defaulting the rest to 0."""
        features = tuple(dict.fromkeys([*map(following, tags), PRESENCE, *weights]))
        rows = [
            [weights.get(feature, {}).get(tag, 0) for tag in tags]
            for feature in features
        ]
        return cls(tags, features, np.array(rows, float))

    def bits(self, *tags: str) -> int:
        """Encode a set of tags as a bitmask."""
        return sum(1 << self.tags.index(tag) for tag in tags)

    def trained(self, examples: DataFrame, max_examples: int) -> Labeller:
        """Return a model trained on the ``sequence`` column.

        Each token also has a ``fitting`` bitmask of the tags consistent with its partial label.
        Spark deduplicates and counts the examples. A deterministic sample of up to ``max_examples``
        distinct examples is then fitted on the driver, which also bounds the model size.
        """
        weighted = (
            examples.groupBy("sequence")
            .count()
            .withColumn("lot", F.xxhash64("sequence"))
        )
        sample = weighted.orderBy("lot").limit(max_examples).toArrow()
        if not len(sample):
            return self
        sequences = sample["sequence"].combine_chunks()
        counts = sample["count"].to_numpy()
        observed_features = (
            sequences.flatten().field("features").flatten().unique().to_pylist()
        )
        features = tuple(dict.fromkeys([*self.features, *observed_features]))
        prior_mean = np.pad(
            self.weights, ((0, len(features) - len(self.features)), (0, 0))
        )
        general_std = _GENERAL_SPREAD / np.sqrt(max(counts.sum() / _FEW_EXAMPLES, 1))
        std = np.array(
            [[_WORD_SPREAD if name[:1] == "=" else general_std] for name in features]
        )
        lattice = _Lattice(sequences, features, len(self.tags))

        def loss(delta: np.ndarray) -> tuple[float, np.ndarray]:
            weights = prior_mean + std * delta.reshape(prior_mean.shape)
            (log_z, grad), (gold_log_z, gold_grad) = (
                lattice.log_total(weights, field, counts)
                for field in ("possible", "fitting")
            )
            return (
                log_z - gold_log_z + delta @ delta / 2,
                (std * (grad - gold_grad)).ravel() + delta,
            )

        delta = _minimize_lbfgs(loss, prior_mean.size).reshape(prior_mean.shape)
        return Labeller(self.tags, features, np.round(prior_mean + std * delta, 3))

    def best_tags(self, sequence: Column | str) -> Column:
        """Predict the most likely tag sequence for each row."""
        return F.arrow_udf(lambda sequences: self.decode(sequences), "array<string>")(
            sequence
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Compute :meth:`best_tags` for an Arrow batch using the Viterbi algorithm."""
        lattice = _Lattice(sequences, self.features, len(self.tags))
        tags = pa.array(self.tags).take(lattice.best_path(self.weights))
        return pa.ListArray.from_arrays(pa.array(lattice.bounds, pa.int32()), tags)


class _Lattice:
    """The state lattice for a batch of sequences, processed one position at a time.

    The states are the first tag, the other tags before its span, and the other tags after it.
    """

    def __init__(self, sequences: pa.Array, features: tuple[str, ...], num_tags: int):
        self._tokens = sequences.flatten()
        self._lengths = sequences.value_lengths().to_numpy()
        self.bounds = np.append(0, np.cumsum(self._lengths))
        starts_by_length = self.bounds[np.argsort(-self._lengths, kind="stable")]
        batch_sizes = len(self._lengths) - np.cumsum(np.bincount(self._lengths))[1:-1]
        self._steps = [
            starts_by_length[:size] + pos for pos, size in enumerate(batch_sizes, 1)
        ]
        self._joined = self._tokens.field("joined").cast(pa.int8()).to_numpy().copy()
        self._joined[self.bounds[:-1]] = 0

        feature_lists = self._tokens.field("features")
        feature_idx = (
            pc.index_in(feature_lists.flatten(), pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        token_idx = np.repeat(
            np.arange(len(feature_lists)), feature_lists.value_lengths().to_numpy()
        )
        self._rows = feature_idx[feature_idx >= 0]
        self._owners = token_idx[feature_idx >= 0]

        self._tags = num_tags
        self._tag_of = np.append(np.arange(num_tags), np.arange(1, num_tags))
        self._phase = np.repeat([1, 0, 2], [1, num_tags - 1, num_tags - 1])

    def best_path(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's tag index on the Viterbi path."""
        scores, transitions = self._scores(weights, "possible")
        backpointers = np.zeros(scores.shape, np.int8)
        for idx in self._steps:
            path_scores = scores[idx - 1, :, None] + transitions[self._joined[idx]]
            backpointers[idx] = path_scores.argmax(axis=1)
            scores[idx] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for idx in reversed(self._steps):
            states[idx - 1] = backpointers[idx, states[idx]]
        return self._tag_of[states]

    def log_total(
        self, weights: np.ndarray, mask_field: str, counts: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the count-weighted sum of the log partition functions, and its gradient."""
        scores, transitions = self._scores(weights, mask_field)
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.exp(scores - max_scores)
        transitions = np.exp(transitions)

        def propagate(
            messages: np.ndarray, idx: np.ndarray, matrices: np.ndarray
        ) -> np.ndarray:
            return np.where(
                self._joined[idx, None], messages @ matrices[1], messages @ matrices[0]
            )

        normalizers = emissions.sum(axis=1, keepdims=True)
        forward = emissions / normalizers
        backward = np.ones_like(emissions)
        for idx in self._steps:
            unnormalized = (
                propagate(forward[idx - 1], idx, transitions) * emissions[idx]
            )
            normalizers[idx] = unnormalized.sum(axis=1, keepdims=True)
            forward[idx] = unnormalized / normalizers[idx]
        emissions /= normalizers
        for idx in reversed(self._steps):
            backward[idx - 1] = propagate(
                emissions[idx] * backward[idx], idx, transitions.mT
            )

        frequencies = np.repeat(counts, self._lengths)[:, None]
        marginals = frequencies * forward * backward
        state_to_tag = np.eye(self._tags)[self._tag_of]
        gradient = _sum_by_group(
            self._rows, marginals @ state_to_tag, self._owners, len(weights)
        )
        idx = np.flatnonzero(self._joined)
        edge_marginals = (
            forward[idx - 1].T
            @ (frequencies * emissions * backward)[idx]
            * transitions[1]
        )
        gradient[: self._tags] = state_to_tag.T @ edge_marginals @ state_to_tag
        gradient[self._tags, 0] = marginals[self.bounds[1:] - 1][
            :, self._phase > 0
        ].sum()
        return (frequencies * (np.log(normalizers) + max_scores)).sum(), gradient

    def _scores(
        self, weights: np.ndarray, mask_field: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token emission scores and the unjoined and joined transition matrices."""
        scores = _sum_by_group(self._owners, weights, self._rows, len(self._tokens))
        bits = self._tokens.field(mask_field).to_numpy()[:, None] >> np.arange(
            self._tags
        )
        scores = (scores + _FORBIDDEN_SCORE * (~bits & 1))[:, self._tag_of]
        scores[self.bounds[:-1]] += np.where(self._phase == 2, -np.inf, 0)
        scores[self.bounds[1:] - 1] += weights[self._tags, 0] * (self._phase > 0)

        unjoined = np.where(
            np.isin(self._phase - self._phase[:, None], (0, 1)), 0, -np.inf
        )
        joined = unjoined + weights[np.ix_(self._tag_of, self._tag_of)]
        unjoined[0, 0] = -np.inf
        return scores, np.stack([unjoined, joined])


def _sum_by_group(
    groups: np.ndarray, table: np.ndarray, rows: np.ndarray, size: int
) -> np.ndarray:
    """Sum the selected ``rows`` of ``table`` by group index, for each of ``size`` groups."""
    return (
        np.column_stack([np.bincount(groups, column[rows], size) for column in table.T])
        + 0.0
    )


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Find a local minimum with L-BFGS, starting at zero. ``loss`` returns (value, gradient)."""
    params, history = np.zeros(size), []
    value, gradient = loss(params)
    for _ in range(_ITERATIONS):
        step, alphas = -gradient, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ step / (param_diff @ grad_diff))
            step = step - alphas[-1] * grad_diff
        if history:
            param_diff, grad_diff = history[-1]
            step *= param_diff @ grad_diff / (grad_diff @ grad_diff)
        for param_diff, grad_diff in history:
            step += param_diff * (
                alphas.pop() - grad_diff @ step / (param_diff @ grad_diff)
            )
        step /= max(1, np.abs(step).max())
        while (trial := loss(params + step))[0] > value and np.abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history = [*history, (step, grad_diff)][-_MEMORY:]
        improvement, params, (value, gradient) = value - trial[0], params + step, trial
        if improvement <= _TOLERANCE * abs(value):
            break
    return params
