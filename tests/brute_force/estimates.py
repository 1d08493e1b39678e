"""Exact reference computations used to validate the approximate jobs."""

from __future__ import annotations

from collections import Counter

import numpy as np


def exact_page_rank(edges, damping=0.85):
    nodes = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    out_degree = Counter(source for source, _ in edges)
    sources, targets = np.array(
        [(nodes[source], nodes[target]) for source, target in edges]
    ).T
    weights = np.array([damping / out_degree[source] for source, _ in edges])
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(targets, weights * scores[sources], len(nodes))
        scores = contributions + (1 - contributions.sum()) / len(nodes)
    return dict(zip(nodes, scores, strict=True))


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def sum_top_k_similarities(sets, count=5, threshold=0.2):
    """Sum every set's top ``count`` exact Jaccard similarities, ignoring any below ``threshold``."""
    total = 0
    for key, items in sets.items():
        scores = sorted(
            jaccard_similarity(items, other)
            for other_key, other in sets.items()
            if other_key != key
        )
        total += sum(score for score in scores[-count:] if score >= threshold)
    return total
