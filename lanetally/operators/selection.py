"""Filter predicates, including those for the request parameters shared by the vendor's reports."""

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.period import DateWindow
from lanetally.programme import (
    ALL_LOCATIONS,
    ALL_TYPES,
    SITE_TYPES,
    resolve_camera_types,
)

_FILE_KEY = "xxhash64(_metadata.file_path)"


def all_not_null(*columns: str) -> Column:
    """Match rows with no nulls in ``columns``. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def site_type_filter(cam_type: str) -> Column:
    """Match rows by ``cam_type`` (RL or OH), or all rows for ``ALL_TYPES``. Other types raise."""
    cam_types = resolve_camera_types(cam_type)
    return F.lit(True) if cam_type == ALL_TYPES else F.col("cam_type").isin(*cam_types)


def single_site_type_filter(cam_type: str | None) -> Column:
    """Filter by type for reports that accept RL or OH but not ``ALL_TYPES``. None means no filter."""
    if cam_type not in (None, *SITE_TYPES):
        raise ValueError(
            f"Camera type {cam_type!r} is not one of {', '.join(SITE_TYPES)}"
        )
    return site_type_filter(cam_type or ALL_TYPES)


def location_filter(location_code: str) -> Column:
    """Match rows on the string column ``location_code``; ``'999'`` matches all rows."""
    return (
        F.lit(True)
        if location_code == ALL_LOCATIONS
        else F.col("location_code") == location_code
    )


def numeric_location_filter(location_code: str) -> Column:
    """Like ``location_filter`` for a bigint column, comparing numerically to allow pushdown."""
    if location_code == ALL_LOCATIONS:
        return F.lit(True)
    numeric_code = F.lit(location_code).try_cast("bigint")
    return (F.col("location_code") == numeric_code) & (
        numeric_code.cast("string") == location_code
    )


def date_filter(column: str, days: Collection[date]) -> Column:
    """Match rows whose date or timestamp ``column`` falls on one of ``days``."""
    if not days:
        return F.lit(False)
    # Parse one SQL expression to avoid several JVM calls per date, as the list can span years.
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"CAST(`{column}` AS DATE) IN ({date_literals})")


def on_due_days(column: str, window: DateWindow, done: Collection[date]) -> Column:
    """Match rows whose date or timestamp ``column`` is in ``window``, excluding ``done`` days."""
    return window.contains(F.to_date(column)) & ~date_filter(column, done)


def file_key() -> Column:
    """Return a hash of the path of each row's source file."""
    return F.expr(_FILE_KEY)


def file_filter(file_keys: Collection[int]) -> Column:
    """Match rows whose ``file_key`` is in ``file_keys``. Spark prunes all other files from the scan."""
    return (
        F.expr(f"{_FILE_KEY} IN ({', '.join(map(str, file_keys))})")
        if file_keys
        else F.lit(False)
    )


def covering_range_filter(df: DataFrame, column: str, max_ranges: int = 64) -> Column:
    """Build a pushdown predicate of narrow ranges covering every value of ``column`` in ``df``.

    Values with a common prefix share a range. The prefix is shortened until there are at most
    ``max_ranges`` ranges.
    """
    value = F.col(column)
    value_str = value.cast("string")
    for exponent in count(1):
        prefix = F.left(value_str, F.length(value_str) - 2**exponent)
        ranges = df.groupBy(prefix).agg(F.min(value), F.max(value)).take(max_ranges + 1)
        if len(ranges) <= max_ranges:
            predicates = (
                value.between(F.lit(low), F.lit(high)) for _, low, high in ranges
            )
            return reduce(operator.or_, predicates, F.lit(False))
