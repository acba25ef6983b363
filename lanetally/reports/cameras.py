"""Reports on camera lifetimes, activity, settings history and site clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.numbers import sum_or_zero
from lanetally.operators.components import connected_components
from lanetally.operators.ordered import (
    add_running_aggregates,
    previous,
    running_sum,
    assign_range_partitions,
)
from lanetally.operators.rows import skew_join, union_all
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.cameras import (
    LIFETIME_SOURCES,
    compute_lifetimes,
    compute_location_activity,
)
from lanetally.plans.views import open_tables
from lanetally.programme import ISSUED_CATEGORY
from lanetally.scratch import materialize
from lanetally.sources.landing import PAGE_VERSION
from lanetally.sources.pages import camera_page_fields
from lanetally.store.schema import CAMERA_FACT_TABLES

TRACKED_SETTINGS = ("location", "speed_limit", "status")

# Coordinates have four decimal places, so they map to integer grid points. The row stride is large
# enough for any longitude; the offsets select the east neighbour and the three to the north.
_POINTS_PER_DEGREE = 10_000
_GRID_ROW_STRIDE = 10_000_000
_NEIGHBOUR_OFFSETS = [1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1]


def activity_by_camera(
    cameras: DataFrame,
    traffic: DataFrame,
    violations: DataFrame,
    amber_rejects: DataFrame,
) -> DataFrame:
    """Return totals for every camera. Facts are aggregated before the join to avoid fan-out."""
    count, one = F.col("count"), F.lit(1)
    issued = F.when(F.col("violation_cat") == ISSUED_CATEGORY, count)
    facts = union_all(
        [
            traffic.select(
                "location_code", one.alias("traffic_days"), count.alias("vehicles")
            ),
            violations.select(
                "location_code", count.alias("events"), issued.alias("issued")
            ),
            amber_rejects.select("location_code", one.alias("amber_rejects")),
        ]
    )
    totals = facts.groupBy("location_code").agg(
        *(sum_or_zero(name).alias(name) for name in facts.columns[1:])
    )
    camera_types = cameras.select("location_code", "cam_type")
    return camera_types.join(totals, "location_code", "left").fillna(0)


def build_setting_history(captures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked settings from repeated camera page captures."""
    key = ["site_code"]
    settings = F.struct(*TRACKED_SETTINGS)
    valid_df = captures.filter(F.col("site_code") != "")
    # Materialize first, because computing range bounds would otherwise parse every page again.
    valid_df = materialize(valid_df.select(*key, *PAGE_VERSION, *TRACKED_SETTINGS))

    df = assign_range_partitions(valid_df, key, PAGE_VERSION)
    df = add_running_aggregates(
        df, key, PAGE_VERSION, before=previous(settings, PAGE_VERSION)
    )
    change_flag = (~settings.eqNullSafe(F.col("before"))).cast("int")
    df = materialize(df.withColumn("starts", change_flag).drop("before"))
    df = add_running_aggregates(
        df, key, PAGE_VERSION, started=running_sum(F.col("starts"))
    )

    version = (F.col("started") + F.col("starts")).cast("int")
    periods = df.groupBy(*key, version.alias("version"), *TRACKED_SETTINGS).agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("captures")
    )
    period_ends = df.filter(F.col("starts") == 1).select(
        *key,
        F.col("started").cast("int").alias("version"),
        F.col("fetched_at").alias("valid_to"),
    )
    return periods.join(period_ends, [*key, "version"], "left").select(
        *key, "version", *TRACKED_SETTINGS, "valid_from", "valid_to", "captures"
    )


def group_into_sites(cameras: DataFrame) -> DataFrame:
    """Assign each geocoded camera to a ``site``, a connected component of adjacent grid points.

    The graph's nodes are grid points rather than cameras, so any number of cameras may share one.
    """
    lat_idx, lon_idx = (
        (F.col(axis) * _POINTS_PER_DEGREE).cast("bigint") for axis in ("lat", "long")
    )
    geocoded = materialize(
        cameras.filter((lat_idx != 0) & (lon_idx != 0)).select(
            "location_code", (lat_idx * _GRID_ROW_STRIDE + lon_idx).alias("node")
        )
    )
    nodes = geocoded.select(F.col("node").alias("a")).distinct()
    edges = (
        nodes.withColumn("step", F.explode(F.lit(_NEIGHBOUR_OFFSETS)))
        .withColumn("b", F.col("a") + F.col("step"))
        .join(nodes.withColumnRenamed("a", "b"), "b", "left_semi")
    )

    members = skew_join(
        geocoded, connected_components(edges), ["node"], spread_by=["location_code"]
    )
    members = members.select(
        "location_code", F.coalesce("component", "node").alias("component")
    )
    sites = members.groupBy("component").agg(
        F.min("location_code").alias("site"), F.count("*").alias("site_size")
    )
    return skew_join(members, sites, ["component"], spread_by=["location_code"]).drop(
        "component"
    )


def camera_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's first and last active date, from traffic counts or else violations."""
    tables = open_tables(spark, data_dir)
    facts = {table: tables.occurrences(table) for table in LIFETIME_SOURCES}
    return compute_lifetimes(compute_location_activity(facts))


def camera_activity_overview(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Return traffic, violation and amber reject totals for every camera."""
    tables = open_tables(spark, data_dir)
    facts = (tables.read(table, window) for table in CAMERA_FACT_TABLES)
    return activity_by_camera(tables.camera_places(), *facts)


def camera_status_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the change history of each camera's address, speed limit and status."""
    return build_setting_history(camera_page_fields(spark, landing_dir))


def camera_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cameras of both vendors into physical sites."""
    return group_into_sites(open_tables(spark, data_dir).camera_places())
