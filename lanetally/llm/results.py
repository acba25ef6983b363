"""Durable checkpoint tables that let a long-running job resume after an interruption.

Each attempt writes to its own directory, then commits a marker file that points to it. Nothing is
overwritten or moved, and partial output from a failed attempt is never read.
"""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lanetally.files import Folder

_COMPLETION_MARKER = "complete.json"


def write_once(
    spark: SparkSession, path: str, input_id: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, writing it from ``compute`` unless it is already committed.

    ``input_id`` identifies the input. Raises ``ValueError`` if the table was built from another.
    """
    folder = Folder(spark, path)
    if not folder.exists(_COMPLETION_MARKER):
        attempt_dir = f"attempt-{uuid4().hex}"
        compute().write.parquet(f"{folder.path}/{attempt_dir}")
        folder.publish_text(
            _COMPLETION_MARKER,
            json.dumps({"attempt": attempt_dir, "made_from": input_id}),
        )
    if (stored_input_id := _read_marker(folder)["made_from"]) != input_id:
        raise ValueError(f"{path} was made from {stored_input_id}, not from {input_id}")
    return read_result(spark, path)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``write_once`` committed at ``path``."""
    folder = Folder(spark, path)
    return spark.read.parquet(f"{folder.path}/{_read_marker(folder)['attempt']}")


def _read_marker(folder: Folder) -> dict[str, str]:
    return json.loads(folder.read_text(_COMPLETION_MARKER))
