"""Shared parsing for the speed portal's TSV reports: header lines, data and an optional total."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.functions.delimited import split_lines, split_tsv_line
from lanetally.operators.rows import with_column_evaluated_once
from lanetally.operators.screening import ValidationResult, validate_records


def parse_data_lines(
    files: DataFrame,
    source: str,
    body_column: str,
    *,
    preamble: int,
    width: int | Column,
    footer: int = 0,
    day: Column | None = None,
    require: Mapping[str, Column] | None = None,
) -> ValidationResult:
    """Explode each file into one row per data line, with ``line_no`` and a ``cells`` array.

    The first ``preamble`` lines, the last ``footer`` lines and empty lines are skipped. Remaining
    lines are rejected if they do not have exactly ``width`` cells or fail a ``require`` check.
    """
    numbered_lines = (
        files.select(
            "*", F.posexplode(split_lines(body_column, footer)).alias("line_no", "line")
        )
        .drop(body_column)
        .withColumn("line_no", F.col("line_no") + 1)
        .filter((F.col("line_no") > preamble) & (F.col("line") != ""))
    )
    return validate_records(
        with_column_evaluated_once(numbered_lines, "cells", split_tsv_line("line")),
        source,
        {"wrong cell count": F.array_size("cells") == width, **(require or {})},
        origin=F.col("file_id"),
        position=F.col("line_no"),
        day=day,
        record=F.col("line"),
    )


def cell(index: int) -> Column:
    """Return the cell at zero-based ``index`` in a row produced by ``parse_data_lines``."""
    return F.get("cells", index)
