import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanetally.llm import angles, hard_negatives
from lanetally.llm.hard_negatives import mine_hard_negatives
from tests.comparison import collect_sorted_rows, find_scaling_hazards

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
)


def embedding(vec_id, vector, label) -> dict:
    return {"vec_id": vec_id, "embedding": vector, "label": label}


def make_clustered_vectors(
    count: int, dim: int, noise_std: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dim))
    return centroids[rng.integers(12, size=count)] + noise_std * rng.normal(
        size=(count, dim)
    )


def brute_force_triplets(rows: list[dict], every: int) -> list[tuple]:
    vectors = {
        row["vec_id"]: (row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in rows
        if None not in row.values()
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        label, vector = vectors[anchor]
        scores = {
            n: sum(x * y for x, y in zip(vector, v)) for n, (_, v) in vectors.items()
        }
        ranked_ids = sorted(set(vectors) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked_ids if vectors[n][0] == label][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            negatives = [
                n
                for n in ranked_ids
                if vectors[n][0] != label and low <= 100 * scores[n] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


def build_indexed_vectors(
    components: np.ndarray, n_references: int
) -> angles.IndexedVectors:
    references = angles.fit_reference_vectors(components[:500], n_references)
    ids = np.arange(len(components))
    norms = np.linalg.norm(components.astype(float), axis=1)
    return angles.IndexedVectors(
        ids,
        ids % 3,
        components,
        norms,
        angles.compute_reference_angles(references, components),
    )


@pytest.mark.parametrize(
    "layout", [{}, {"tile_bytes": 3000, "n_references": 2, "sample_rows": 9}]
)
def test_edge_cases_match_brute_force_regardless_of_tiling(
    table, many_partitions, layout
):
    scales = np.random.default_rng(1).uniform(0.2, 2, size=(500, 1))
    vectors = (make_clustered_vectors(500, 6, 0.3) * scales).tolist()
    rows = [embedding(n - 20, vector, n % 4) for n, vector in enumerate(vectors)]
    rows += [embedding(1000 + n, vectors[0], n % 3) for n in range(250)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [1.0, None],
        [math.nan],
        [math.inf],
        [-0.001] * 7,
    ]
    rows += [embedding(2000 + 5 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        embedding(3000, vectors[1], None),
        embedding(None, vectors[1], 1),
        *rows[:30],
    ]
    rows += [embedding(4000, vectors[2], 77), embedding(4005, vectors[3], 88)]
    rows += [
        embedding(4001, [-x for x in vectors[2]], 77),
        embedding(4002, vectors[2], 77),
    ]

    result = mine_hard_negatives(
        table(rows, EMBEDDING_SCHEMA), F.col("vec_id") % 5 == 0, **layout
    )
    assert find_scaling_hazards(result) == []
    assert collect_sorted_rows(result) == brute_force_triplets(rows, every=5)


def test_anchors_are_replicated_only_to_candidate_cells(
    table, many_partitions, monkeypatch
):
    anchor_counts = []
    original_in_tiles = hard_negatives._in_tiles

    def spy_in_tiles(rows, anchors, *args):
        anchor_counts.append(anchors.count())
        return original_in_tiles(rows, anchors, *args)

    monkeypatch.setattr(hard_negatives, "_in_tiles", spy_in_tiles)
    vectors = make_clustered_vectors(900, 48, 0.1).tolist()
    is_anchor = F.col("vec_id") % 10 == 0
    rows = [embedding(n, vector, n % 3) for n, vector in enumerate(vectors)]
    result = mine_hard_negatives(
        table(rows, EMBEDDING_SCHEMA), is_anchor, n_references=12
    )
    expected = brute_force_triplets(rows, every=10)
    assert len(expected) > 500 and collect_sorted_rows(result) == expected
    assert anchor_counts[0] == 90 and anchor_counts[1] < 2 * 90


def test_scores_are_exact_beyond_double_precision(table):
    vectors = (make_clustered_vectors(90, 3, 0.5) * 1e6).tolist()
    rows = [embedding(n, vector, n % 2) for n, vector in enumerate(vectors)]
    overflow_row = embedding(99, [1e30, 0.0, 0.0], 1)
    result = mine_hard_negatives(
        table([*rows, overflow_row], EMBEDDING_SCHEMA), F.col("vec_id") % 3 == 0
    )
    expected = brute_force_triplets(rows, every=3)
    assert (
        max(row[-1] for row in expected) > 2**55
        and collect_sorted_rows(result) == expected
    )


def test_score_window_bounds_are_inclusive(table):
    scores = {1: (100, 0), 2: (96, 1), 3: (95, 1), 4: (50, 1), 5: (49, 1)}
    rows = [embedding(n, [score / 256], label) for n, (score, label) in scores.items()]
    vectors = table([embedding(0, [1 / 256], 0), *rows], EMBEDDING_SCHEMA)
    assert collect_sorted_rows(mine_hard_negatives(vectors, F.col("vec_id") == 0)) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


@pytest.mark.parametrize("rows", [[], [embedding(0, [1.0], 1)], [embedding(1, [], 1)]])
def test_too_few_vectors_return_no_rows(table, rows):
    assert (
        mine_hard_negatives(
            table(rows, EMBEDDING_SCHEMA), F.col("vec_id") == 0
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "width, size", [(1, 9), (2, 3), (2, 10**8), (3, 300), (64, 300)]
)
def test_score_bounds_contain_all_scores(width, size):
    vectors = build_indexed_vectors(
        np.floor(make_clustered_vectors(400, width, 1e-4) * size).astype(np.int64), 12
    )
    single_row_strips = [vectors[n : n + 1] for n in range(100)]
    for strip in [*single_row_strips, *(strip for _, strip in vectors.strips())]:
        lower, upper = angles.compute_score_bounds(vectors, strip)
        scores = vectors.components @ strip.components.T
        assert (lower <= scores.min(axis=1)).all() and (
            scores.max(axis=1) <= upper
        ).all()


def test_prunes_most_pairs_for_clustered_vectors():
    vectors = build_indexed_vectors(
        np.floor(make_clustered_vectors(6000, 64, 0.2) * 32).astype(np.int64), 16
    )
    bounds = (np.full((200, 1), bound) for bound in (angles.LOWEST, angles.HIGHEST))
    top_k = angles.ScoreWindowTopK(vectors[:200], *bounds, count=5)
    top_k.fill(list(vectors.strips()), lambda anchors, rows: True)
    scores = vectors.components[:200] @ vectors.components.T
    assert (top_k.ids[:, 0] == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert top_k.n_scored < 0.15 * scores.size
