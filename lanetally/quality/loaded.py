"""Data quality checks that validate the reporting tables against their schema constraints."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.functions.numbers import sum_or_zero
from lanetally.functions.text import constant_map
from lanetally.operators.rows import union_all
from lanetally.operators.selection import all_not_null
from lanetally.period import REPORTING_WINDOW, DateWindow
from lanetally.plans.cameras import codes_without_camera, compute_location_activity
from lanetally.plans.views import open_tables
from lanetally.programme import LATITUDE_RANGE, LONGITUDE_RANGE
from lanetally.scratch import new_scratch_path, materialize, materialize_all
from lanetally.store.schema import (
    ALL_TABLES,
    AMBER_TIME_REJECTS,
    CAM_LOCATIONS,
    CAMERA_FACT_TABLES,
    FACT_TABLES,
    FINANCIAL,
    REJECTIONS,
    VIOLATION_CATEGORIES,
    VIOLATIONS,
    Table,
)

log = logging.getLogger(__name__)

# Columns populated from free text, which can therefore exceed their length limits.
FREE_TEXT_COLUMNS = {
    FINANCIAL: tuple(FINANCIAL.max_lengths),
    AMBER_TIME_REJECTS: ("amber_reject_code",),
    REJECTIONS: ("reject_reason",),
    VIOLATIONS: ("details", "location_code"),
}
MAX_VALUES_IN_MESSAGE = 100
# Minimum row count of a fully loaded day in each fact table.
MIN_DAILY_ROWS = {
    "traffic_counts": 34,
    "violations": 1001,
    "financial": 1,
    "amber_time_rejects": 11,
    "rejections": 6,
}


class BrokenReferenceError(RuntimeError):
    """Raised when a fact row references a camera or category that does not exist.

    The message lists the first few missing keys. ``path`` points to a Parquet table of all of them.
    """

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


def count_length_breaches(
    df: DataFrame, table: Table, columns: tuple[str, ...]
) -> DataFrame:
    """Compute each column's length limit, breach count and maximum length in a single pass."""
    findings = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(table.max_lengths[column]).alias("max_allowed"),
            F.count_if(F.length(column) > table.max_lengths[column]).alias("breaches"),
            F.max(F.length(column)).alias("longest"),
        )
        for column in columns
    )
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def count_constraint_breaches(
    df: DataFrame, table: Table, parent_dfs: dict[Table, DataFrame]
) -> DataFrame:
    """Count the rows that breach each primary key, not-null and foreign key constraint."""
    null_counts = {
        f"not null {column}": F.count_if(F.isnull(column)) for column in table.required
    }
    duplicate_counts = {
        "primary key": F.count("*") - F.count_distinct(F.struct(*table.key))
    }
    findings = [_unpivot_breach_counts(df, duplicate_counts | null_counts)]
    for column, parent in table.references.items():
        key_counts = (
            df.filter(all_not_null(column))
            .groupBy(column)
            .agg(F.count("*").alias("rows"))
        )
        unmatched = key_counts.join(parent_dfs[parent], column, "left_anti")
        findings.append(
            _unpivot_breach_counts(
                unmatched, {f"foreign key {column}": sum_or_zero("rows")}
            )
        )
    return union_all(findings).select(F.lit(table.name).alias("table_name"), "*")


def find_cameras_outside_city(cameras: DataFrame) -> DataFrame:
    """Return cameras with a coordinate on or outside the edge of the city's bounding box."""
    outside_flags = (
        ((F.col(axis) <= low) | (F.col(axis) >= high))
        .eqNullSafe(True)
        .alias(f"{axis}_outside")
        for axis, (low, high) in (("lat", LATITUDE_RANGE), ("long", LONGITUDE_RANGE))
    )
    flagged = cameras.select("location_code", "cam_type", "lat", "long", *outside_flags)
    return flagged.filter(F.col("lat_outside") | F.col("long_outside"))


def orphan_location_codes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return fact table location codes with no matching camera; empty if every code matches.

    Also logs a warning for violation categories that are missing from the lookup table. With
    ``strict``, either kind of finding is written to a table and raises ``BrokenReferenceError``.
    """
    tables = open_tables(spark, data_dir)
    facts = {table: tables.read(table) for table in CAMERA_FACT_TABLES}
    activity = materialize(compute_location_activity(facts, also_by=["violation_cat"]))

    categories = (
        activity.filter(all_not_null("violation_cat"))
        .select("violation_cat")
        .distinct()
    )
    unmatched = categories.join(
        tables.read(VIOLATION_CATEGORIES), "violation_cat", "left_anti"
    )
    _warn_or_raise(unmatched, "Violation categories missing from the lookup", strict)

    orphans = (
        codes_without_camera(activity, tables.camera_places())
        .groupBy("table_name", "location_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    if strict:
        orphan_codes = orphans.select("location_code").distinct()
        _warn_or_raise(orphan_codes, "Location codes without a camera", strict)
    return orphans


def text_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded text values that exceed the length limits of the reporting schema."""
    tables = open_tables(spark, data_dir)
    return union_all(
        count_length_breaches(tables.read(table), table, columns)
        for table, columns in FREE_TEXT_COLUMNS.items()
    )


def table_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breaches of every key and not-null constraint in the seven reporting tables."""
    tables = open_tables(spark, data_dir)
    projections = [
        tables.read(table).select(*sorted({*table.required, *table.references}))
        for table in ALL_TABLES
    ]
    dfs = dict(zip(ALL_TABLES, materialize_all(projections)))
    return union_all(
        count_constraint_breaches(dfs[table], table, dfs) for table in ALL_TABLES
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by table, source and reason; ``kept`` records were still loaded."""
    tables = open_tables(spark, data_dir)
    rejects = union_all(
        tables.rejects(table).withColumn("table_name", F.lit(table.name))
        for table in (*FACT_TABLES, CAM_LOCATIONS)
    )
    return rejects.groupBy("table_name", "source", "reason", "kept").agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def thin_day_check(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_WINDOW,
    min_rows: Mapping[str, int] | None = None,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Classify each day of each fact table as ``missing``, ``thin`` or ``ok`` by row count.

    A thin (low-volume) day has fewer rows than its table's minimum or than ``min_ratio`` times
    ``usual_rows``, the median over the window's loaded days of the same weekday. It still counts as
    loaded, so it needs a forced reload. ``min_rows`` overrides ``MIN_DAILY_ROWS`` by table name.
    If ``data_dir`` is a store, only its summaries are read.
    """
    if unknown := set(min_rows or ()) - set(MIN_DAILY_ROWS):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; known are {list(MIN_DAILY_ROWS)}"
        )
    days = window.days()
    tables = open_tables(spark, data_dir)
    thresholds = F.explode(constant_map({**MIN_DAILY_ROWS, **(min_rows or {})}))
    calendar = (
        spark.range(1, numPartitions=1)
        .select(thresholds.alias("table_name", "min_rows"))
        .withColumn("date", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))))
    )
    daily_counts = union_all(
        tables.day_totals(table, window).withColumn("table_name", F.lit(table.name))
        for table in FACT_TABLES
    )
    count = F.col("row_count")
    min_count = F.col("min_rows").cast("bigint")
    median_count = F.median(count).over(
        Window.partitionBy("table_name", F.weekday("date"))
    )
    is_thin = count < F.greatest(min_count, min_ratio * median_count)
    return calendar.join(daily_counts, ["table_name", "date"], "left").select(
        "table_name",
        "date",
        F.zeroifnull(count).alias("row_count"),
        min_count.alias("min_rows"),
        median_count.alias("usual_rows"),
        F.when(count.isNull(), "missing")
        .when(is_thin, "thin")
        .otherwise("ok")
        .alias("status"),
    )


def thin_days(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Return the low-volume days that ``thin_day_check`` classifies as ``thin``."""
    thin_df = thin_day_check(spark, data_dir, window).filter(F.col("status") == "thin")
    return thin_df.drop("min_rows", "status")


def camera_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cameras whose geocoded coordinates fall outside the city."""
    return find_cameras_outside_city(open_tables(spark, data_dir).camera_places())


def _unpivot_breach_counts(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    totals = df.agg(*(count.alias(rule) for rule, count in counts.items()))
    return totals.unpivot([], None, "rule", "breaches")


def _warn_or_raise(keys_df: DataFrame, description: str, strict: bool) -> None:
    sample = [
        str(key)
        for (key,) in keys_df.sort(*keys_df.columns).take(MAX_VALUES_IN_MESSAGE + 1)
    ]
    if not sample:
        return
    path = new_scratch_path(keys_df.sparkSession, "broken-references")
    keys_df.write.parquet(path)
    suffix = " and more" if len(sample) > MAX_VALUES_IN_MESSAGE else ""
    message = f"{description}: {', '.join(sample[:MAX_VALUES_IN_MESSAGE])}{suffix}; all are in {path}"
    if strict:
        raise BrokenReferenceError(message, path)
    log.warning(message)
