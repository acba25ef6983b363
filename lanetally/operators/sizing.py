"""Size-based heuristics for broadcasting and partitioning."""

from pyspark.sql import DataFrame

# Below this size per core, Spark's default file splitting and coalescing leave most cores idle.
_SMALL_BYTES_PER_CORE = 1 << 20
_MIN_BYTES_PER_TASK = 64 << 10

_SMALL_WRITE_BYTES = 16 << 20
_SMALL_WRITE_TASKS = 16

ROWS_PER_TASK = 500_000
STORED_BYTES_PER_TASK = 8 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that is too small to use the available cores.

    One night's compressed reports fit in a single input split but contain millions of cells.
    Larger scans are returned unchanged.
    """
    num_cores = _default_parallelism(df)
    size_bytes = _estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def repartition_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition so that small partitions are written as one file and large ones are split.

    Small writes are dominated by opening and closing files, so they are distributed across cores;
    a rebalance would coalesce them into a single task.
    """
    if partition_cols and _estimated_bytes(df) < _SMALL_WRITE_BYTES:
        return df.repartition(
            min(_default_parallelism(df), _SMALL_WRITE_TASKS), *partition_cols
        )
    return df.hint("rebalance", *partition_cols)


def num_merge_tasks(new_row_count: int, stored_df: DataFrame) -> int | None:
    """Return the task count for merging new rows with a stored table, or None if one is enough.

    Adaptive query execution can coalesce shuffle partitions, but cannot split them for this merge.
    """
    is_small = _estimated_bytes(stored_df) < _SMALL_BYTES_PER_CORE
    num_tasks = -(
        -(new_row_count + (0 if is_small else stored_df.count())) // ROWS_PER_TASK
    )
    return max(num_tasks, _default_parallelism(stored_df)) if num_tasks > 1 else None


def num_shuffle_tasks(stored_df: DataFrame) -> int | None:
    """Return the task count for shuffling an entire stored table, or None if it is small."""
    num_tasks = -(-_estimated_bytes(stored_df) // STORED_BYTES_PER_TASK)
    return max(num_tasks, _default_parallelism(stored_df)) if num_tasks > 1 else None


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, for which PySpark has no public API."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
