"""Brute-force cosine similarity search for evaluating nearest-neighbour results."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tests.support import group_ranked_rows


class NeighbourMetrics(NamedTuple):
    """Recall@k and mean similarity loss relative to exact search."""

    recall: float
    loss: float


def normalize_vectors(
    vectors: Mapping[object, Sequence[float]],
) -> dict[object, np.ndarray]:
    """Scale each vector to unit length."""
    return {
        key: np.array(vector) / np.linalg.norm(vector)
        for key, vector in vectors.items()
    }


def evaluate_neighbours(
    rows: list[tuple], vectors: Mapping, k: int, queries: Sequence | None = None
) -> NeighbourMetrics:
    """Compute recall and mean similarity loss against exact search.

    Asserts that each query (every vector by default) lists ``k`` other vectors, or all of them
    if fewer exist, with the correct cosine similarities.
    """
    unit_vectors = normalize_vectors(vectors)
    index_by_key = {key: i for i, key in enumerate(unit_vectors)}
    matrix = np.array(list(unit_vectors.values()))
    neighbours_by_query = group_ranked_rows(rows)
    assert set(neighbours_by_query) == set(unit_vectors if queries is None else queries)
    hits, losses = [], []
    for query, neighbours in neighbours_by_query.items():
        similarities = matrix @ unit_vectors[query]
        similarities[index_by_key[query]] = -np.inf
        actual_top_k = np.array([similarity for _, similarity in neighbours])
        assert len(neighbours) == min(k, len(unit_vectors) - 1)
        assert np.allclose(
            actual_top_k,
            similarities[[index_by_key[key] for key, _ in neighbours]],
            0,
            1e-9,
        )
        exact_top_k = -np.sort(
            np.partition(-similarities, len(neighbours) - 1)[: len(neighbours)]
        )
        hits += list(actual_top_k >= exact_top_k[-1] - 1e-9)
        losses += list(exact_top_k - actual_top_k)
    return NeighbourMetrics(np.mean(hits), np.mean(losses))
