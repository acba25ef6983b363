"""An exact edit-distance join that avoids a cross join.

Based on the pigeonhole filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2012): if a string is
split into k + 1 segments, any string within k edits contains one of them unchanged, near its
original position. Strings are therefore only compared within buckets that share a segment.

Addresses share long segments, such as the city and state, so the buckets can be heavily skewed.
Removing a shared segment from both strings leaves them within k edits, so oversized buckets are
split recursively on the remainder until they are small. Buckets are never truncated, so no match
is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.operators.rows import skew_join, union_all
from lanetally.scratch import materialize

BUCKET_SIZE = 256


def edit_distance_join(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(wanted, known, distance)`` for all query/reference pairs within ``max_distance`` edits.

    Each input has one column of distinct strings. ``bucket_size`` trades comparisons against
    splitting iterations and does not affect the result.
    """
    probes = _init_buckets(query_df.toDF("wanted"))
    entries = _init_buckets(reference_df.toDF("known"))
    distance = F.levenshtein("wanted", "known", max_distance)
    length_diffs = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    probes = probes.withColumn("gap", F.explode(length_diffs))

    matches = []
    while True:
        probes = materialize(_segment_probes(probes, max_distance))
        entries = materialize(_segment_entries(entries, max_distance))
        oversized_buckets = materialize(
            _find_oversized_buckets(entries, probes, max_distance, bucket_size)
        )
        candidates = skew_join(
            entries, oversized_buckets, ["bucket"], spread_by=["known"], how="left_anti"
        )
        pairs = probes.join(candidates, "bucket").select(
            "wanted", "known", distance.alias("distance")
        )
        matches.append(pairs.filter(F.col("distance") >= 0))
        if oversized_buckets.isEmpty():
            return union_all(matches).distinct()
        probes = skew_join(
            probes, oversized_buckets, ["bucket"], spread_by=["wanted"], how="left_semi"
        )
        entries = skew_join(
            entries, oversized_buckets, ["bucket"], spread_by=["known"], how="left_semi"
        )


def _init_buckets(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"rest": F.col(df.columns[0]), "bucket": F.lit(0).cast("bigint")}
    )


def _segment_entries(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each reference string to one bucket per segment."""
    segments = entries.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    )
    return _consume_segment(
        segments, ["known"], F.length("rest"), F.lit(0), max_distance
    )


def _segment_probes(probes: DataFrame, max_distance: int) -> DataFrame:
    """Bucket each query string by every segment it could share with a string ``gap`` characters shorter.

    Some unchanged segment i has at most i edits before it and ``max_distance`` - i after it, which
    bounds its shift relative to either end of the string.
    """
    segment = F.col("segment")
    shift = F.col("shift")
    length_diff = F.col("gap")
    alignments = (
        probes.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
        )
        .withColumn("shift", F.explode(F.sequence(-segment, segment)))
        .filter(
            (F.abs(length_diff - shift) <= max_distance - segment)
            & (F.length("rest") >= length_diff)
        )
    )
    bucketed = _consume_segment(
        alignments,
        ["wanted", "gap"],
        F.length("rest") - length_diff,
        shift,
        max_distance,
    )
    return bucketed.distinct()


def _consume_segment(
    df: DataFrame,
    keep_cols: list[str],
    reference_length: Column,
    shift: Column,
    max_distance: int,
) -> DataFrame:
    """Remove one segment from ``rest`` and hash it into the bucket key."""
    remainder = F.col("rest")
    segment = F.col("segment")
    start = F.floor(reference_length * segment / (max_distance + 1)).cast("int") + shift
    end = (
        F.floor(reference_length * (segment + 1) / (max_distance + 1)).cast("int")
        + shift
    )
    segment_text = F.substr(remainder, start + 1, end - start)
    return df.filter((start >= 0) & (end <= F.length(remainder))).select(
        *keep_cols,
        F.xxhash64("bucket", reference_length, segment, segment_text).alias("bucket"),
        F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias("rest"),
    )


def _find_oversized_buckets(
    entries: DataFrame, probes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return the probed buckets that exceed ``bucket_size`` and can be split further.

    Strings with at most ``max_distance`` characters remaining are all within that distance of each
    other, so splitting cannot separate them.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.max(F.length("rest")).alias("left")
    )
    oversized = bucket_stats.filter(
        (F.col("texts") > bucket_size) & (F.col("left") > max_distance)
    ).select("bucket")
    return oversized.join(probes.select("bucket").distinct(), "bucket", "left_semi")
