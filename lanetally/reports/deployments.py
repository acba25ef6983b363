"""Reports on camera deployments: coverage per location and measured amber times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import epoch, seconds_between
from lanetally.operators.ordered import (
    add_running_aggregates,
    running_max,
    assign_range_partitions,
)
from lanetally.operators.rows import latest_per_key, skew_join
from lanetally.period import ALL_DATES, REPORTING_SEASON, DateWindow
from lanetally.plans.views import read_table
from lanetally.programme import RED_LIGHT
from lanetally.scratch import materialize
from lanetally.sources.pages import deployment_report
from lanetally.store.schema import AMBER_TIME_REJECTS

# Bounds each quantile's rank error to 1/1,000 of the camera's event count.
QUANTILE_ACCURACY = 1_000


def coverage_by_location(deployments: DataFrame) -> DataFrame:
    """Compute the covered, overlap and gap seconds of each location's deployments.

    Intervals are sorted by start time, and each adds only the part after the latest preceding end.
    """
    key = ["cam_type", "location"]
    order = ["start", "end", "id"]
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reach")
    intervals = (
        deployments.select(
            *key,
            "id",
            seconds_between(epoch(), F.col("start_time")).alias("start"),
            seconds_between(epoch(), F.col("end_time")).alias("end"),
        )
        .filter(end > start)
        .distinct()
    )
    with_max_end = add_running_aggregates(
        assign_range_partitions(intervals, key, order),
        key,
        order,
        reach=running_max(end),
    )

    covered_seconds = F.sum(
        F.greatest(end, prev_max_end) - F.greatest(start, prev_max_end)
    )
    return with_max_end.groupBy(*key).agg(
        F.count("*").alias("deployments"),
        F.count_if(prev_max_end.isNull() | (start > prev_max_end)).alias("stretches"),
        covered_seconds.alias("covered_seconds"),
        (F.sum(end - start) - covered_seconds).alias("overlap_seconds"),
        (F.max(end) - F.min(start) - covered_seconds).alias("gap_seconds"),
    )


def rejects_per_deployment(
    deployments: DataFrame, amber_rejects: DataFrame
) -> DataFrame:
    """Count each deployment's amber-time rejects, and those that fall outside its time interval."""
    latest = latest_per_key(
        deployments.filter(F.col("id") != ""), ["id"], ["page_id", "row_no"]
    )
    intervals = materialize(latest.select("id", "start_time", "end_time"))
    rejects = amber_rejects.withColumn("id", F.col("deployment_no").cast("string"))

    is_in_interval = F.col("violation_date").between(
        F.col("start_time"), F.col("end_time")
    )
    reject_stats = (
        skew_join(rejects, intervals, ["id"], spread_by=["event_number"], how="inner")
        .groupBy("id")
        .agg(
            F.count("*").alias("amber_rejects"),
            F.count_if(~is_in_interval).alias("outside_span"),
            F.min("amber_time").alias("min_amber_time"),
        )
    )
    return intervals.join(reject_stats, "id", "left").fillna(
        0, ["amber_rejects", "outside_span"]
    )


def compute_amber_time_quantiles(amber_rejects: DataFrame) -> DataFrame:
    """Compute the minimum and approximate p05, p50 and p95 of positive amber times per camera."""
    quantiles = F.percentile_approx("amber_time", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        amber_rejects.filter(
            F.col("location_code").isNotNull() & (F.col("amber_time") > 0)
        )
        .groupBy("location_code")
        .agg(
            F.count("*").alias("events"),
            F.min("amber_time").alias("shortest"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p05", "p50", "p95"))
            ),
        )
    )


def deployment_coverage(
    spark: SparkSession, landing_dir: str, window: DateWindow = REPORTING_SEASON
) -> DataFrame:
    """Return the duration of deployment coverage, gaps and overlaps for each location."""
    return coverage_by_location(deployment_report(spark, landing_dir, window))


def amber_rejects_by_deployment(
    spark: SparkSession, landing_dir: str, window: DateWindow = REPORTING_SEASON
) -> DataFrame:
    """Aggregate amber-time rejects by the red-light deployment that they reference."""
    return rejects_per_deployment(
        deployment_report(spark, landing_dir, window, RED_LIGHT),
        read_table(spark, landing_dir, AMBER_TIME_REJECTS),
    )


def approx_amber_time_quantiles(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Return the amber time distribution per camera, to find signals with a short amber phase."""
    return compute_amber_time_quantiles(
        read_table(spark, data_dir, AMBER_TIME_REJECTS, window)
    )
