"""Keeping most rows out of a join's shuffle with a Bloom filter made of built-in functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most this many 64-bit words, however many keys there are.
BLOOM_FILTER_WORDS = 1 << 22


def flag_bloom_matches(
    rows: DataFrame, key: str, keys: DataFrame, mark: str
) -> DataFrame:
    """Add the boolean ``mark``: true if ``key`` is in ``keys[key]``, and mostly false if not.

    ``rows`` are not shuffled. Under 1% are marked wrongly up to ten million keys; beyond that
    the share rises, and the exact join that follows has more to do.
    """
    word, bits = _bloom_word_and_mask(F.col(key))
    names = f"{mark}_word", f"{mark}_bits"
    words = keys.groupBy(word).agg(F.bit_or(bits)).toDF(*names)
    joined = rows.join(F.broadcast(words), word == F.col(names[0]), "left")
    stored = F.col(names[1])
    possible = stored.isNotNull() & (stored.bitwiseAND(bits) == bits)
    return joined.withColumn(mark, possible).drop(*names)


def filter_bloom_matches(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys[key]``, and a few others."""
    return (
        flag_bloom_matches(rows, key, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    # A shift uses the lowest six bits of its distance.
    places = (F.shiftrightunsigned(hashed, shift).cast("int") for shift in (40, 46, 52))
    bits = (F.call_function("shiftleft", one, place) for place in places)
    return hashed.bitwiseAND(BLOOM_FILTER_WORDS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
