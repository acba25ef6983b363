"""Compute word, character, line and repetition statistics for each text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from lanetally.llm.tasks import make_text_udf, sanitize_text_column
from lanetally.llm.texts import Words, segment_sums, is_run_start, get_string_buffers

_COUNTED_BYTES = {
    # Count code points by counting every byte that is not a UTF-8 continuation byte.
    "word_chars": [*range(0x80), *range(0xC0, 0x100)],
    "n_symbols": b"#*$%&|<>",
    "n_marks": string.punctuation.encode(),
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_IS_COUNTED = {
    name: np.isin(range(256), list(byte_values))
    for name, byte_values in _COUNTED_BYTES.items()
}
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

STATISTIC_NAMES = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_statistics(spark: SparkSession) -> Column:
    """Return a struct of ``STATISTIC_NAMES`` for the full ``text``, all 0 if it is null or empty."""

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.record_batch(measure(texts, Words.of(texts))).to_struct_array()

    schema = ", ".join(f"{name} long" for name in STATISTIC_NAMES)
    return make_text_udf(spark, measure_batch, schema)(sanitize_text_column())


def measure(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the statistics in ``STATISTIC_NAMES`` for each text.

    Only ASCII punctuation, digits and uppercase letters are counted. Blank lines are ignored, and
    a line is a duplicate if it equals an earlier line in the same text. A word counts as repeated
    if it is part of a word trigram that occurs more than once in the text.
    """
    offsets, data = get_string_buffers(words.vocabulary)
    counts = {"n_words": words.counts}
    for name, is_counted in _IS_COUNTED.items():
        counts[name] = words.total(segment_sums(is_counted[data], offsets))
    counts["n_lines"], counts["n_dup_lines"] = _count_lines_and_duplicates(texts)
    counts["n_repeat_words"] = _count_repeated_words(words)
    return counts


def _count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = (
        pc.list_parent_indices(lines).filter(has_word).to_numpy().astype(np.int64)
    )
    keys = np.sort(text_indices << 32 | line_ids)
    duplicate_counts = np.bincount(
        keys[~is_run_start(keys)] >> 32, minlength=len(texts)
    )
    return np.bincount(text_indices, minlength=len(texts)), duplicate_counts


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = words.text_numbers
    starts = np.flatnonzero(
        (text_indices[:-2] == text_indices[2:]) & _may_repeat(words)
    )
    # Dictionary-encode after each word so that the keys fit in 64 bits without collisions.
    ngram_ids = text_indices[starts]
    for shift in range(3):
        keys = ngram_ids.astype(np.int64) << 32 | words.ids[starts + shift]
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    for shift in range(3):
        is_repeated[repeated_starts + shift] = True
    return segment_sums(is_repeated, words.offsets)


def _may_repeat(words: Words) -> np.ndarray:
    """Return a mask of trigrams that share a hash bucket, which filters out most unique trigrams."""
    hashes = words.text_numbers[:-2].astype(np.uint32)
    for shift in range(3):
        hashes = (
            hashes + words.ids[shift:][: len(hashes)].view(np.uint32)
        ) * _GOLDEN_RATIO_32
        hashes ^= hashes >> 15
    buckets = hashes % np.uint32(4 * len(hashes) + 1)
    return (np.bincount(buckets) > 1)[buckets]
