"""DataFrame helpers for deduplication, unions and skew-aware joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.operators.sizing import fits_broadcast

NUM_LOOKUP_SALTS = 16
MAX_BROADCAST_ROWS = 50_000
ROWS_PER_RANGE_SALT = 100_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys form their own group.

    Spark plans this as a window group limit before and after the shuffle, so each map task emits
    only one row per key. Unlike ``max_by`` on a struct, it still allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``."""
    return first_per_key(df, key_cols, [F.desc(name) for name in version_cols])


def drop_redelivered_rows(
    df: DataFrame, id_col: str, *columns: Column | str
) -> DataFrame:
    """Select ``id_col`` and ``columns``, dropping duplicates caused by redelivery.

    Duplicates are identical in every column, so ``distinct`` is sufficient. It runs as a hash
    aggregate over only the selected columns, with partial aggregation before the shuffle.
    """
    return df.select(id_col, *columns).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a smaller ``lookup_df`` on a join key that may be heavily skewed.

    The lookup table is broadcast if it fits the session's threshold. Otherwise the join key is
    salted with a hash of the ``spread_by`` columns. Salting also gives each side its own shuffle,
    which adaptive query execution (AQE) needs to split any partition that is still too large.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(NUM_LOOKUP_SALTS)).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_LOOKUP_SALTS - 1)))
    replicated_df = lookup_df.withColumn("_salt", all_salts)
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def range_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_index: Column,
    max_index: Column,
) -> DataFrame:
    """Inner-join like ``skew_join``, for a high-cardinality join key with a few hot values.

    Within each key, ``row_index`` runs from 0 to the ``max_index`` stored in ``lookup_df``, so only
    hot keys are replicated. Parquet compresses such a table so well that its size alone does not
    show whether it can be broadcast, so its row count is checked too.
    """
    if fits_broadcast(lookup_df) and lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(on))
    salt, max_salt = (
        F.floor(index / ROWS_PER_RANGE_SALT) for index in (row_index, max_index)
    )
    replicated_df = lookup_df.withColumn(
        "_stretch", F.explode(F.sequence(F.lit(0), max_salt))
    ).hint("merge")
    return (
        df.withColumn("_stretch", salt)
        .join(replicated_df, [*on, "_stretch"])
        .drop("_stretch")
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown copies a regular column's whole expression into the filter, which would
    parse each document again. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
