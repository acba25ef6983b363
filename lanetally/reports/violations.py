"""Reports on camera event outcomes: totals, rates, rankings and vendor restatements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.functions.dates import truncate_to_month
from lanetally.functions.numbers import sum_or_zero
from lanetally.functions.text import null_if_empty
from lanetally.operators.ordered import (
    add_running_aggregates,
    previous,
    assign_range_partitions,
)
from lanetally.operators.selection import all_not_null
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.categories import store_categories
from lanetally.plans.views import open_tables, read_table
from lanetally.programme import ISSUED_CATEGORY
from lanetally.scratch import materialize
from lanetally.sources.landing import read_landing_table
from lanetally.sources.summary import COUNT_KEY, parse_summary
from lanetally.store.schema import TRAFFIC_COUNTS, VIOLATIONS
from lanetally.store.tables import Store

# Funnel column names, indexed by violation category.
FUNNEL_STAGES = (
    "uncategorised",
    "in_process",
    "non_violations",
    "controllable",
    "uncontrollable",
    "issued",
)
MIN_TREND_POINTS = 14


def build_camera_days(traffic: DataFrame, violations: DataFrame) -> DataFrame:
    """Return ``vehicles``, ``events`` and ``issued`` per camera and day.

    Only days with both a positive traffic count and violation records are included.
    """
    outcomes = violations.groupBy("location_code", "date").agg(
        F.sum("count").alias("events"),
        sum_or_zero("count", where=_is_issued()).alias("issued"),
    )
    vehicle_counts = traffic.filter(F.col("count") > 0).withColumnRenamed(
        "count", "vehicles"
    )
    return vehicle_counts.join(outcomes, ["location_code", "date"])


def count_monthly_issued(violations: DataFrame) -> DataFrame:
    """Count ``issued`` violations per camera and ``month``."""
    return (
        violations.filter(_is_issued())
        .groupBy("location_code", truncate_to_month("date").alias("month"))
        .agg(F.sum("count").alias("issued"))
    )


def totals_by_category(violations: DataFrame, categories: DataFrame) -> DataFrame:
    """Count rows, events and distinct cameras per category, including empty categories."""
    totals = violations.groupBy("violation_cat").agg(
        F.count("*").alias("row_count"),
        F.sum("count").alias("events"),
        F.count_distinct("location_code").alias("locations"),
    )
    return categories.join(totals, "violation_cat", "left").fillna(0)


def compute_monthly_rates(camera_days: DataFrame) -> DataFrame:
    """Compute issued violations per thousand vehicles by camera and month.

    ``camera_days`` is the output of ``build_camera_days``.
    """
    return (
        camera_days.groupBy("location_code", truncate_to_month("date").alias("month"))
        .agg(
            F.count("*").alias("days"),
            *(F.sum(name).alias(name) for name in ("vehicles", "events", "issued")),
        )
        .withColumn("issued_per_1000", 1000.0 * F.col("issued") / F.col("vehicles"))
    )


def fit_rate_trends(camera_days: DataFrame) -> DataFrame:
    """Fit a least-squares trend line to each camera's daily events per thousand vehicles.

    ``camera_days`` is the output of ``build_camera_days``.
    """
    rate = 1000.0 * F.col("events") / F.col("vehicles")
    epoch_day = F.unix_date("date")
    slope = F.regr_slope(rate, epoch_day)
    trends = camera_days.groupBy("location_code").agg(
        F.count("*").alias("points"),
        F.avg(rate).alias("mean_rate"),
        (F.avg(rate) + slope * (F.min(epoch_day) - F.avg(epoch_day))).alias(
            "start_rate"
        ),
        slope.alias("slope_per_day"),
    )
    return trends.filter(F.col("points") >= MIN_TREND_POINTS)


def build_outcome_funnel(violations: DataFrame, cameras: DataFrame) -> DataFrame:
    """Roll up event counts by outcome per camera type and month, labelling subtotals ``all``."""
    by_camera = violations.groupBy(
        "location_code", truncate_to_month("date").alias("month")
    ).agg(
        *(
            sum_or_zero("count", where=F.col("violation_cat") == category).alias(stage)
            for category, stage in enumerate(FUNNEL_STAGES)
        )
    )
    with_cam_type = by_camera.join(
        cameras.select("location_code", "cam_type"), "location_code", "left"
    )
    dimensions = {
        "cam_type": F.coalesce(null_if_empty("cam_type"), F.lit("unknown")),
        "month": F.date_format("month", "yyyy-MM"),
    }
    return (
        with_cam_type.withColumns(dimensions)
        .rollup(*dimensions)
        .agg(*(F.sum(stage).alias(stage) for stage in FUNNEL_STAGES))
        .fillna("all")
        .withColumn("events", sum(map(F.col, FUNNEL_STAGES)))
        .withColumn(
            "issue_rate", F.try_divide("issued", F.col("events") - F.col("in_process"))
        )
    )


def rank_top_cameras_by_month(violations: DataFrame, places: int) -> DataFrame:
    """Return each month's top ``places`` cameras with their overall rank in the previous month.

    Avoids ranking any month in full: the top cameras come from a top-k query, and a camera's
    previous rank is the number of cameras that sorted at or ahead of it that month.
    """
    totals = materialize(count_monthly_issued(violations).filter(F.col("issued") > 0))
    rank_window = Window.partitionBy("month").orderBy(F.desc("issued"), "location_code")
    top_cameras = totals.withColumn("place", F.row_number().over(rank_window))
    top_cameras = top_cameras.filter(F.col("place") <= places)

    join_keys = ["month", "location_code"]
    sort_key = F.struct((-F.col("issued")).alias("shortfall"), "location_code")
    previous_month = totals.select(
        F.add_months("month", 1).alias("month"),
        "location_code",
        sort_key.alias("standing"),
    )
    # Both broadcasts hold at most `places` rows per calendar month.
    top_camera_history = previous_month.join(
        F.broadcast(top_cameras), join_keys, "left_semi"
    )
    previous_ranks = (
        previous_month.select("month", F.col("standing").alias("rival"))
        .join(F.broadcast(top_camera_history), "month")
        .groupBy(*join_keys)
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_place")
        )
    )
    return top_cameras.join(previous_ranks, join_keys, "left").select(
        "month", "place", "location_code", "issued", "previous_place"
    )


def restatements_by_age(versions: DataFrame) -> DataFrame:
    """Aggregate count changes between consecutive downloads by category and age in days."""
    downloads = versions.groupBy(*COUNT_KEY, "fetched_at").agg(
        F.max_by("count", "line_id").alias("count")
    )
    order_by = ["fetched_at"]
    partitioned = assign_range_partitions(downloads, COUNT_KEY, order_by)
    lagged = add_running_aggregates(
        partitioned, COUNT_KEY, order_by, earlier=previous(F.col("count"), order_by)
    )

    change = F.col("count") - F.col("earlier")
    return (
        lagged.filter(all_not_null("earlier"))
        .groupBy(
            "violation_cat",
            F.datediff(F.to_date("fetched_at"), "date").alias("age_days"),
        )
        .agg(
            F.count("*").alias("refetches"),
            F.count_if(change != 0).alias("changed"),
            F.sum(change).alias("net_change"),
            F.sum(F.abs(change)).alias("absolute_change"),
        )
    )


def violation_category_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
) -> DataFrame:
    """Write the category lookup table and report violation totals for each category."""
    categories = store_categories(Store(spark, store_dir)).read()
    return totals_by_category(
        read_table(spark, data_dir, VIOLATIONS, window), categories
    )


def violation_rate_by_month(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report issued violations per thousand vehicles by camera and month."""
    tables = open_tables(spark, data_dir)
    traffic = tables.read(TRAFFIC_COUNTS, window)
    violations = tables.read(VIOLATIONS, window)
    return compute_monthly_rates(build_camera_days(traffic, violations))


def violation_rate_trend(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report each camera's event rate trend, showing whether the rate falls over time."""
    tables = open_tables(spark, data_dir)
    traffic = tables.read(TRAFFIC_COUNTS, window)
    violations = tables.read(VIOLATIONS, window)
    return fit_rate_trends(build_camera_days(traffic, violations))


def issuance_funnel(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report event outcomes by camera type and month, with subtotals."""
    tables = open_tables(spark, data_dir)
    return build_outcome_funnel(tables.read(VIOLATIONS, window), tables.camera_places())


def top_cameras_by_month(
    spark: SparkSession, data_dir: str, places: int = 10, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report each month's top cameras by issued violations, with their previous month's rank."""
    return rank_top_cameras_by_month(
        read_table(spark, data_dir, VIOLATIONS, window), places
    )


def violation_restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report how often and how late counts are restated, to size the reload lookback window."""
    lines = read_landing_table(spark, landing_dir, "location_summary")
    return restatements_by_age(parse_summary(lines).rows)


def _is_issued() -> Column:
    return F.col("violation_cat") == ISSUED_CATEGORY
