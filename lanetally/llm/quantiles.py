"""Mergeable quantile sketches of non-negative numbers, stored as one row per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Merging sums bucket counts, so a sketch is
independent of row order and partitioning, and has at most a few thousand rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return ``keys, bucket, count`` for the non-null values. Zero maps to the null bucket."""
    bucket = F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. Equivalent to building each sketch from the combined values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's ``count`` and one quantile column per entry in ``probabilities``: the
    smallest value whose cumulative fraction reaches that probability, within ``RELATIVE_ERROR``.
    """
    window = Window.partitionBy(*keys)
    cdf = sketches.withColumns(
        {
            "share": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
            "value": F.zeroifnull(
                2
                * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket")
                / (_BUCKET_GROWTH_FACTOR + 1)
            ),
        }
    )
    quantile_cols = (
        F.min(F.when(F.col("share") >= probability, F.col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
