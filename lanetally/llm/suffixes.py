"""Find repeated token sequences with a suffix array."""

import numpy as np

from lanetally.llm.texts import is_run_start


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, with ties broken by position,
    and a mask of the suffixes whose first ``depth`` tokens differ from the previous suffix's.

    Uses prefix doubling (Manber and Myers, 1993) up to ``depth``. ``tokens`` must be non-negative.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        prefix_length += step
        suffix_array = np.argsort(keys, stable=prefix_length == depth)
        is_new_prefix = is_run_start(keys[suffix_array])
        if prefix_length == depth:
            return suffix_array, is_new_prefix
        ranks[suffix_array] = np.cumsum(is_new_prefix)


def count_pages_sharing_ngrams(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the maximum number of pages that share an n-gram covering it.

    ``page_ids`` gives the page of each token and must be ascending. Suffixes with a common prefix
    are adjacent in the suffix array. Any longer repeat is covered by its n-grams, so suffixes only
    need to be sorted by their first ``ngram_size`` tokens.
    """
    suffix_array, is_new_prefix = build_suffix_array(tokens, ngram_size)
    ngram_ids = np.cumsum(is_new_prefix) - 1
    fits_in_page = (
        suffix_array + ngram_size
        <= page_ids.searchsorted(page_ids, side="right")[suffix_array]
    )
    suffix_array = suffix_array[fits_in_page]
    ngram_ids = ngram_ids[fits_in_page]
    is_first_in_page = is_run_start(ngram_ids) | is_run_start(page_ids[suffix_array])

    counts_by_start = np.zeros(len(tokens), np.int64)
    counts_by_start[suffix_array] = np.bincount(ngram_ids[is_first_in_page])[ngram_ids]
    return max_covering_count(counts_by_start, ngram_size)


def max_covering_count(counts_by_start: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return, for each token, the maximum count among the n-grams that cover it."""
    max_counts = counts_by_start.copy()
    for shift in range(1, ngram_size):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts
