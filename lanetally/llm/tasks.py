"""Helpers for running this package's Arrow functions in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.llm.texts import get_string_buffers
from lanetally.scratch import get_scratch_root

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8_000_000

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def sanitize_text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_columns)`` as an Arrow UDF.

    Spark's Arrow batches are split further by byte size, so that the arrays ``func`` allocates
    stay small even when texts are long.
    """

    def apply_in_batches(*columns):
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0])
        ]
        # Python workers are reused across tasks and would otherwise retain each UDF's peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return pa.concat_arrays(results or [func(*columns)])

    prepare_text_tasks(spark)
    return F.arrow_udf(apply_in_batches, return_type)


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already configured,
    because the JVM and the Python worker each hold several buffers of that size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    ship_package(spark)


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes. An oversized text gets its own slice."""
    return slice_by_size(get_string_buffers(texts)[0], max_bytes)


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Like ``slice_by_bytes``, for any rows whose cumulative sizes are given by ``offsets``."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so they do not need it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIP_LOCK:
        if context not in _SHIPPED_CONTEXTS and package_dir.is_dir():
            staging_path = Folder(spark, get_scratch_root(spark)).make_temporary(
                "lanetally-code"
            )
            folder = Folder(spark, staging_path)
            folder.publish_bytes("lanetally-tasks.zip", _zip_package(package_dir))
            context.addPyFile(f"{folder.uri}/lanetally-tasks.zip")
            _SHIPPED_CONTEXTS.add(context)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
