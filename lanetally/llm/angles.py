"""Exact inner product search that uses angular bounds to prune candidates before scoring.

Angles between vectors satisfy the triangle inequality. The angles of two vectors to a reference
vector therefore bound the angle between them and, together with their norms, their inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lanetally.llm.texts import is_run_start

# Scores lie strictly between these sentinels because vector norms are below MAX_NORM.
LOWEST = np.iinfo(np.int64).min + 1
HIGHEST = np.iinfo(np.int64).max
MAX_NORM = 3e9

ROWS_PER_STRIP = 256
# Well above the rounding error of arccos near 0, float32 storage and float64 multiplication.
_ANGLE_TOLERANCE = 1e-4
_SCORE_TOLERANCE = 1e-9
_KMEANS_ITERATIONS = 8


class NormsAndAngles(NamedTuple):
    """The vector statistics needed to compute score bounds. A set of any size can be summarized
    by two rows holding its minimum and maximum values."""

    norms: np.ndarray
    angles: np.ndarray


@dataclass(frozen=True)
class IndexedVectors:
    """Integer vectors with their norms and their angles to each reference vector."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def __getitem__(self, rows) -> IndexedVectors:
        return IndexedVectors(*(values[rows] for values in vars(self).values()))

    def strips(self) -> Iterator[tuple[int, IndexedVectors]]:
        """Yield batches of vectors with the same nearest reference and similar angles to it."""
        nearest = self.angles.argmin(axis=1)
        order = np.lexsort((self.ids, self.angles.min(axis=1), nearest))
        for cluster in np.split(
            order, np.flatnonzero(is_run_start(nearest[order]))[1:]
        ):
            for start in range(0, len(cluster), ROWS_PER_STRIP):
                yield nearest[cluster[0]], self[cluster[start : start + ROWS_PER_STRIP]]


def fit_reference_vectors(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` unit centroids using spherical k-means with farthest-first seeding."""
    unit_vectors = _normalize_vectors(sample[sample.any(axis=1)])
    if not len(unit_vectors):
        return np.eye(1, sample.shape[1])
    seeds = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while len(seeds) < min(count, len(unit_vectors)):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seeds[-1]]
        )
    references = unit_vectors[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(references)
        np.add.at(sums, (unit_vectors @ references.T).argmax(axis=1), unit_vectors)
        references = np.where(
            sums.any(axis=1, keepdims=True), _normalize_vectors(sums), references
        )
    return references


def compute_reference_angles(
    references: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Return the angle between each vector and each reference, using pi/2 for zero vectors."""
    return np.arccos(
        np.clip(_normalize_vectors(components) @ references.T, -1, 1)
    ).astype(np.float32)


def compute_score_bounds(
    anchors: IndexedVectors | NormsAndAngles, strip: IndexedVectors | NormsAndAngles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's lower and upper score bounds against ``strip``, rounded outwards."""
    strip_min = strip.angles.min(axis=0)
    strip_max = strip.angles.max(axis=0)
    min_angle = np.maximum(strip_min - anchors.angles, anchors.angles - strip_max).max(
        axis=1
    )
    max_angle = np.minimum(
        anchors.angles + strip_max, 2 * np.pi - anchors.angles - strip_min
    ).min(axis=1)
    angles = np.stack(
        [max_angle + _ANGLE_TOLERANCE, min_angle - _ANGLE_TOLERANCE]
    ).astype(np.float64)
    low, high = np.cos(np.clip(angles, 0, np.pi)) * anchors.norms

    min_norm = strip.norms.min()
    max_norm = strip.norms.max()
    tolerance = _SCORE_TOLERANCE * anchors.norms * max_norm
    return (
        np.floor(np.minimum(low * min_norm, low * max_norm) - tolerance),
        np.ceil(np.maximum(high * min_norm, high * max_norm) + tolerance),
    )


def within_reach(
    anchors: IndexedVectors | NormsAndAngles,
    low: np.ndarray,
    high: np.ndarray,
    strip: IndexedVectors | NormsAndAngles,
) -> np.ndarray:
    """Check whether the score bounds of ``strip`` overlap each anchor's ``[low, high]`` windows."""
    lower_bound, upper_bound = compute_score_bounds(anchors, strip)
    return (
        (low <= high) & (low <= upper_bound[:, None]) & (lower_bound[:, None] <= high)
    )


def compute_inner_products(anchors: IndexedVectors, rows: IndexedVectors) -> np.ndarray:
    """Return all inner products, using faster float64 math when it is exact (sums below 2^53)."""
    dtype = np.float64 if anchors.norms.max() * rows.norms.max() < 2**52 else np.int64
    return (anchors.components.astype(dtype) @ rows.components.astype(dtype).T).astype(
        np.int64
    )


class ScoreWindowTopK:
    """Track the top ``count`` rows in each score window of each anchor.

    ``low`` and ``high`` are inclusive bounds with one row per anchor and one column per window.
    Rows are ranked by descending score, then ascending id. Empty slots have the score LOWEST.
    """

    def __init__(
        self, anchors: IndexedVectors, low: np.ndarray, high: np.ndarray, count: int
    ):
        self.anchors = anchors
        self.low = low
        self.high = high
        self.scores = np.full((*low.shape, count), LOWEST)
        self.ids = np.full((*low.shape, count), HIGHEST)
        self.n_scored = 0

    def fill(
        self,
        strips: list[tuple[int, IndexedVectors]],
        pair_filter: Callable[[IndexedVectors, IndexedVectors], np.ndarray],
    ) -> None:
        """Update the top-k from all strips, using only anchor-row pairs that pass ``pair_filter``.

        Once a window is full, its lower bound rises to its k-th score. Each anchor therefore scans
        the strips of its nearest reference first, so that more of the others can be pruned.
        """
        nearest_reference = self.anchors.angles.argmin(axis=1)
        for compare in (np.equal, np.not_equal):
            for reference, strip in strips:
                self._offer(
                    np.flatnonzero(compare(nearest_reference, reference)),
                    strip,
                    pair_filter,
                )

    def _offer(
        self, anchor_indices: np.ndarray, strip: IndexedVectors, pair_filter: Callable
    ) -> None:
        low = np.maximum(self.low[anchor_indices], self.scores[anchor_indices, :, -1])
        high = self.high[anchor_indices]
        overlaps = within_reach(self.anchors[anchor_indices], low, high, strip)
        has_overlap = overlaps.any(axis=1)
        if not has_overlap.any():
            return
        low = np.where(overlaps, low, HIGHEST)[has_overlap]
        high = high[has_overlap]
        anchor_indices, anchors = (
            anchor_indices[has_overlap],
            self.anchors[anchor_indices[has_overlap]],
        )
        scores = compute_inner_products(anchors, strip)
        self.n_scored += scores.size

        anchor, row = np.nonzero(
            (scores >= low.min(axis=1)[:, None]) & pair_filter(anchors, strip)
        )
        scores = scores[anchor, row]
        window, hit = np.nonzero((low[anchor].T <= scores) & (scores <= high[anchor].T))
        windows = anchor_indices[anchor[hit]] * low.shape[1] + window
        self._keep_best(windows, scores[hit], strip.ids[row[hit]])

    def _keep_best(
        self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        count = self.scores.shape[-1]
        top_scores = self.scores.reshape(-1, count)
        top_ids = self.ids.reshape(-1, count)
        is_better = (scores > top_scores[windows, -1]) | (ids < top_ids[windows, -1])
        updated_windows = np.unique(windows[is_better])
        windows = np.concatenate(
            [windows[is_better], np.repeat(updated_windows, count)]
        )
        scores = np.concatenate(
            [scores[is_better], top_scores[updated_windows].ravel()]
        )
        ids = np.concatenate([ids[is_better], top_ids[updated_windows].ravel()])
        order = np.lexsort((ids, -scores, windows))
        top_indices = order[
            np.searchsorted(windows[order], updated_windows)[:, None] + np.arange(count)
        ]
        top_scores[updated_windows], top_ids[updated_windows] = (
            scores[top_indices],
            ids[top_indices],
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
