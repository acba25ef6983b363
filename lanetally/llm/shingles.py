"""Build word shingle sets and compute their MinHash signatures and pairwise intersections."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanetally.llm.texts import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    is_run_start,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_SHINGLES_IN_CACHE = 1 << 16
_MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and the sorted, distinct 64-bit hashes of each text's word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a single
    shingle containing all of them.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text's shingle cannot extend into the next text.
    padded_hashes = np.zeros(
        len(words.ids) + shingle_size * (len(texts) + 1), np.uint64
    )
    padded_hashes[np.arange(len(words.ids)) + shingle_size * words.text_numbers] = (
        words.hashes()
    )
    window_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        window_hashes *= _GOLDEN
        window_hashes += padded_hashes[shift : shift + len(window_hashes)]
    window_hashes = _mix_hash(window_hashes)

    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(window_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    sets = [hashes[is_run_start(hashes)] for hashes in sorted_hashes]
    return lengths_to_offsets(np.fromiter(map(len, sets), np.int64)), np.concatenate(
        [window_hashes[:0], *sets]
    )


def compute_minhash_signatures(
    offsets: np.ndarray, shingles: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` 16-bit values for each set. Two signatures match
    at any given position with a probability of at least the Jaccard similarity of their sets.
    """
    multipliers = (
        _mix_hash(np.arange(1, num_hashes + 1, dtype=np.uint64) * _GOLDEN).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.full(
        (num_hashes, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    hashes = (shingles >> 32).astype(np.uint32)
    set_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(hashes), _SHINGLES_IN_CACHE):
        chunk = slice(start, start + _SHINGLES_IN_CACHE)
        set_starts = np.flatnonzero(is_run_start(set_ids[chunk]))
        chunk_mins = [
            np.minimum.reduceat(hashes[chunk] * factor, set_starts)
            for factor in multipliers
        ]
        chunk_set_ids = set_ids[chunk][set_starts]
        min_hashes[:, chunk_set_ids] = np.minimum(
            min_hashes[:, chunk_set_ids], chunk_mins
        )
    return np.ascontiguousarray(_mix_hash(min_hashes.T.astype(np.uint64)), "<u2")


def compute_intersection_sizes(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of distinct sets, using incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    counts = np.zeros((n_sets, n_sets), np.int64)
    block_width = max(1, _MAX_MATRIX_CELLS // n_sets)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(columns // block_width)), len(columns)]
    ):
        incidence = np.zeros((n_sets, columns[end - 1] % block_width + 1), np.float32)
        incidence[rows[start:end], columns[start:end] % block_width] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
