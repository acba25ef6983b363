"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lanetally.files import Folder
from lanetally.session import is_local, run_concurrently

log = logging.getLogger(__name__)

_STEP_EXIT_STACK: ContextVar[ExitStack | None] = ContextVar("step", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanetally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, for use when the caller specifies no output path."""
    path = f"{get_scratch_root(spark)}/lanetally-{label}-{uuid4().hex}"
    log.info("Writing %s to %s", label, path)
    return path


def materialize(
    rows: DataFrame, compression: str | None = None, until: ExitStack | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in shared storage and read it back.

    The table is deleted when ``until`` closes (by default, when the innermost
    ``released_afterwards`` block exits), or at the latest when the application ends.
    It survives executor loss and, unlike a checkpoint, gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, get_scratch_root(spark))
    path = (
        scratch_dir.make_temporary("lanetally-step", until or _STEP_EXIT_STACK.get())
        + "/rows"
    )
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete the tables materialized in this block on exit, so a long job only needs scratch
    space for one step at a time. Durable output must be written elsewhere."""
    with ExitStack() as stack:
        stack.callback(_STEP_EXIT_STACK.reset, _STEP_EXIT_STACK.set(stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
