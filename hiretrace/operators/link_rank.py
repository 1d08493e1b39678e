"""PageRank with a proven bound on every node's relative error.

Every node starts with one unit of rank and propagates the rank it receives along its outgoing
edges, scaled by the damping factor. The accumulated rank, normalized to sum to 1, is the PageRank
with uniform teleportation from dangling nodes. ``held`` is the rank a node has already propagated
and ``fresh`` is the rank still pending, so ``fresh`` is the residual of the estimate ``held``.

Propagation alone only shrinks the residual by the damping factor per step. After each batch of
steps, its iterates are therefore linearly combined to minimize the residual (reduced rank
extrapolation; Sidi, "Vector extrapolation methods with applications to solution of large systems
of equations and to PageRank computations", 2008), which avoids most of the joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join
from hiretrace.sources.scratch import materialize

STEPS_PER_BATCH = 8
# Adding a residual column to ``held`` reduces the node's residual by the corresponding delta.
_RESIDUAL_COLUMNS = [f"fresh_{step}" for step in range(STEPS_PER_BATCH)]
_RESIDUAL_DELTAS = [
    f"(fresh_{step} - fresh_{step + 1})" for step in range(STEPS_PER_BATCH)
]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``in_degree``, ``out_degree`` and the PageRank ``score`` of every ``node``.

    Each score's relative error is at most ``tolerance``. ``edges`` holds distinct ``source`` and
    ``target`` pairs; it is read twice and should be materialized.
    """
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    degrees = (
        F.expr("sum(is_target) AS in_degree"),
        F.expr("sum(1 - is_target) AS out_degree"),
    )
    nodes = materialize(endpoints.groupBy("node").agg(*degrees), "nodes")
    out_edges = skew_safe_join(
        edges.withColumnRenamed("source", "node"), nodes, "node", "inner"
    )
    transitions = out_edges.select(
        "node", "target", (damping / F.col("out_degree")).alias("share")
    )
    # Add a self-loop with a null share to carry each node's own state through the join.
    transitions = materialize(
        transitions.union(nodes.selectExpr("node", "node", "null")), "shares"
    )

    state = nodes.selectExpr(
        "node", "0d AS held", "1d AS fresh", "cast(null AS double) AS floor"
    )
    while True:
        state, max_residual, total_rank = _select_best_state(
            _run_step_batch(state, transitions)
        )
        # ``floor`` is a node's rank after the first batch. A residual within s * floor bounds the
        # relative error by STEPS_PER_BATCH * s; normalization can double that.
        if STEPS_PER_BATCH * max_residual <= tolerance / (2 + tolerance):
            break
    scores = state.select("node", (F.expr("held + fresh") / total_rank).alias("score"))
    return nodes.join(scores, "node")


def _run_step_batch(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one batch of propagation steps. ``fresh_i`` is a node's residual after ``i`` steps."""
    batch = state.selectExpr("node", "held", "floor", "fresh AS fresh_0")
    for step in range(STEPS_PER_BATCH):
        state_exprs = [
            f"max(if(share IS NULL, {name}, null)) AS {name}"
            for name in batch.columns[1:]
        ]
        residual_expr = f"coalesce(sum(share * fresh_{step}), 0d) AS fresh_{step + 1}"
        by_target = skew_safe_join(transitions, batch, "node", "inner").groupBy(
            F.col("target").alias("node")
        )
        batch = by_target.agg(*map(F.expr, [*state_exprs, residual_expr]))
    lower_bound = F.expr(f"coalesce(floor, {' + '.join(_RESIDUAL_COLUMNS)})")
    return materialize(batch.withColumn("floor", lower_bound), "ranks")


def _select_best_state(batch: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next state, its maximum residual relative to ``floor``, and its total rank.

    Extrapolation can stall, whereas the batch's last iterate always reduces the total residual by
    a fixed factor. Choosing the one with the smaller total residual guarantees convergence.
    """
    candidate_weights = (
        [1.0] * STEPS_PER_BATCH,
        _fit_least_squares(batch, _RESIDUAL_DELTAS, "fresh_0", "floor"),
    )
    states = [
        (
            f"held + {_weighted_sum_sql(w, _RESIDUAL_COLUMNS)}",
            f"fresh_0 - {_weighted_sum_sql(w, _RESIDUAL_DELTAS)}",
        )
        for w in candidate_weights
    ]
    metric_exprs = (
        f"array(sum(abs({residual})), max(abs({residual}) / floor), sum({rank} + {residual}))"
        for rank, residual in states
    )
    metrics = np.nan_to_num(
        np.array(batch.selectExpr(*metric_exprs).first(), dtype=float)
    ).tolist()
    (_, max_residual, total_rank), (rank, residual) = min(
        zip(metrics, states, strict=True)
    )
    return (
        batch.selectExpr("node", f"{rank} AS held", f"{residual} AS fresh", "floor"),
        max_residual,
        total_rank,
    )


def _fit_least_squares(
    df: DataFrame, terms: list[str], target: str, scale: str
) -> list[float]:
    """Fit least-squares weights of ``terms`` against ``target``, dividing each row by ``scale``."""
    sum_exprs = [
        f"sum({a} * {b} / ({scale} * {scale}))" for a in terms for b in (*terms, target)
    ]
    inner_products = np.nan_to_num(
        np.array(df.selectExpr(*sum_exprs).first(), dtype=float)
    )
    normal_equations = inner_products.reshape(len(terms), -1)
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
    )[0].tolist()


def _weighted_sum_sql(weights: list[float], terms: list[str]) -> str:
    products = (
        f"{weight!r}d * {term}" for weight, term in zip(weights, terms, strict=True)
    )
    return f"({' + '.join(products)})"
