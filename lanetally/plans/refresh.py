"""Nightly refresh of all seven tables, and summaries of a store's contents."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.numbers import sum_or_zero
from lanetally.operators.rows import union_all
from lanetally.period import REPORTING_DAY, REPORTING_WINDOW, DateWindow
from lanetally.plans.cameras import (
    CAMERA_SOURCES,
    LIFETIME_SOURCES,
    fingerprint_camera_inputs,
    cameras_up_to_date,
    load_cameras,
    compute_location_activity,
    place_cameras,
)
from lanetally.plans.feeds import ALL_FACTS, FactSpec
from lanetally.plans.loads import (
    CompletedDaysFn,
    delivered_days,
    load_facts,
    occupied_days,
)
from lanetally.plans.summaries import (
    control_total,
    day_totals,
    read_stored_activity,
    update_summaries,
)
from lanetally.plans.views import LandedTables, open_tables
from lanetally.scratch import materialize
from lanetally.session import run_concurrently
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import (
    ALL_TABLES,
    CAM_LOCATIONS,
    CAMERA_FACT_TABLES,
    FACT_TABLES,
    Table,
)
from lanetally.store.tables import Store, StoredTable

REPLAYED_NIGHTS = (date(2024, 2, 15), date(2024, 2, 29), REPORTING_DAY)


def refresh_facts(
    landing: LandingZone,
    store: Store,
    window: DateWindow,
    force: bool = False,
    days_per_commit: int | None = None,
    in_parallel: bool = True,
) -> None:
    """Load the five fact tables. They share no state, so they load concurrently by default."""
    load_jobs = [
        partial(load_facts, landing, store, facts, window, force, days_per_commit)
        for facts in ALL_FACTS.values()
    ]
    if in_parallel:
        run_concurrently(landing.spark, load_jobs)
    else:
        for job in load_jobs:
            job()


def refresh(
    landing: LandingZone,
    store: Store,
    window: DateWindow,
    force: bool = False,
    rebuild_cameras: bool = True,
    days_per_commit: int | None = None,
    skip: CompletedDaysFn = delivered_days,
) -> None:
    """Refresh every table in the store. Safe to rerun after a failure.

    Stored facts are read only for the days that the run changes. Unless ``force`` is set, page and
    picklist files are read incrementally, skipping those that an earlier run has processed.

    Cameras are loaded last so that their dates reflect the new facts, and from pages of any age so
    that no camera is missed. Unless forced, they are skipped if their source files and the facts
    are unchanged. If ``rebuild_cameras`` is false, they are built only when the store has none.
    """
    for table in ALL_TABLES:
        store.create(table)
    full_history = landing.fetched_since(None)
    include_cameras = rebuild_cameras or not store.open(CAM_LOCATIONS).commit().folders
    source_fingerprint = (
        full_history.fingerprint(*CAMERA_SOURCES) if include_cameras else ""
    )
    locate_cameras = cache(partial(place_cameras, full_history, store, force))

    def should_load_cameras() -> bool:
        return include_cameras and (
            force
            or not cameras_up_to_date(
                store, fingerprint_camera_inputs(source_fingerprint, store)
            )
        )

    def load_and_summarise(facts: FactSpec) -> None:
        load_facts(landing, store, facts, window, force, days_per_commit, skip)
        update_summaries(store, facts.table)

    load_jobs = [partial(load_and_summarise, facts) for facts in ALL_FACTS.values()]
    run_concurrently(
        store.spark,
        [*load_jobs, locate_cameras] if should_load_cameras() else load_jobs,
    )
    if should_load_cameras():
        activity = _collect_camera_activity(landing, store)
        load_cameras(
            store,
            locate_cameras(),
            activity,
            fingerprint_camera_inputs(source_fingerprint, store),
        )


def load_cameras_only(
    landing: LandingZone, store: Store, force: bool = False
) -> StoredTable:
    """Load the camera table without writing any facts.

    Camera dates come from the stored fact tables, falling back to the landed reports for any table
    that is not stored.
    """
    jobs = partial(place_cameras, landing, store, force), partial(
        _collect_camera_activity, landing, store
    )
    return load_cameras(store, *run_concurrently(store.spark, jobs))


def _collect_camera_activity(landing: LandingZone, store: Store) -> DataFrame:
    stored_tables = [
        table for table in CAMERA_FACT_TABLES if store.open(table).exists()
    ]
    activity_dfs = [read_stored_activity(store, table) for table in stored_tables]
    if missing_tables := [
        table for table in LIFETIME_SOURCES if table not in stored_tables
    ]:
        facts = {
            table: LandedTables(landing).occurrences(table) for table in missing_tables
        }
        activity_dfs.append(compute_location_activity(facts).drop("row_count"))
    return materialize(union_all(activity_dfs))


def compute_table_totals(store: Store) -> DataFrame:
    """Return each table's row count, first and last day, and control total."""

    def get_daily_totals(table: Table) -> DataFrame:
        if table in FACT_TABLES:
            return day_totals(table).read(store)
        day = F.to_date("last_record" if table == CAM_LOCATIONS else F.lit(None)).alias(
            "date"
        )
        grouped = store.read(table).groupBy(day)
        return grouped.agg(F.count("*").alias("row_count"), control_total(table))

    table_names = F.explode(F.lit([table.name for table in ALL_TABLES])).alias(
        "table_name"
    )
    placeholder_rows = store.spark.range(1, numPartitions=1).select(table_names)
    daily_totals = (
        get_daily_totals(table).withColumn("table_name", F.lit(table.name))
        for table in ALL_TABLES
    )
    return (
        union_all([placeholder_rows, *daily_totals])
        .groupBy("table_name")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("total").alias("total"),
        )
    )


def compute_daily_totals(store: Store) -> DataFrame:
    """Return each fact table's row count and control total per day."""
    return union_all(
        day_totals(table).read(store).select(F.lit(table.name).alias("table_name"), "*")
        for table in FACT_TABLES
    ).drop("digest")


def compute_code_totals(
    store: Store, tables: Sequence[Table], by_day: bool = False
) -> DataFrame:
    """Return row counts and control totals per camera, or per district for tables without cameras.

    With ``by_day``, they are also grouped by day. Otherwise each code's first and last day is added.
    """

    def aggregate_table(table: Table) -> DataFrame:
        code = F.col(
            "location_code" if "location_code" in table.columns else "client_code"
        )
        day = F.col("last_record") if table == CAM_LOCATIONS else table.day()
        group_keys = [F.lit(table.name).alias("table_name"), code.alias("code")]
        date_range_aggs = [
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        ]
        if by_day:
            group_keys = [*group_keys, day.alias("date")]
            date_range_aggs = []
        grouped = store.read(table).groupBy(*group_keys)
        return grouped.agg(
            F.count("*").alias("row_count"), *date_range_aggs, control_total(table)
        )

    return union_all(map(aggregate_table, tables))


def full_refresh(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = REPORTING_WINDOW,
    force: bool = False,
    rebuild_cameras: bool = True,
    unavailable: Sequence[str] = (),
) -> DataFrame:
    """Run the nightly refresh, skipping ``unavailable`` providers, and summarise the store."""
    store = Store(spark, store_dir)
    landing = LandingZone(spark, landing_dir).without(*unavailable)
    refresh(landing, store, window, force, rebuild_cameras)
    return compute_table_totals(store)


def refresh_without_speed_source(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = REPORTING_WINDOW,
) -> DataFrame:
    """Run the nightly refresh while the speed portal is down. A later run backfills its days."""
    return full_refresh(
        spark, landing_dir, store_dir, window, unavailable=["speed_portal"]
    )


def refresh_night_by_night(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    nights: Sequence[date] = REPLAYED_NIGHTS,
) -> DataFrame:
    """Replay nightly refreshes and return the table totals after each, to show growth and gaps.

    Each run sees the data fetched up to and including its run date, and loads the days in its
    window that are still empty according to ``occupied_days``. Runs share no state but the store.
    """
    landing = LandingZone(spark, landing_dir)
    store_root = Store(spark, store_dir).root
    totals = []
    for run_date in nights:
        store = Store(spark, store_root)
        landing_snapshot = landing.fetched_before(run_date + timedelta(1))
        refresh(
            landing_snapshot, store, DateWindow.trailing(run_date), skip=occupied_days
        )
        totals.append(
            compute_table_totals(store).select(F.lit(run_date).alias("run_date"), "*")
        )
    return union_all(totals)


def load_camera_locations(
    spark: SparkSession, landing_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the camera table from pages, picklists and saved geocodes, and return it as stored."""
    return load_cameras_only(
        LandingZone(spark, landing_dir), Store(spark, store_dir)
    ).read()


def dates_to_process(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY, force: bool = False
) -> DataFrame:
    """Return each fact table's empty days in the nightly window, or every day with ``force``."""
    window = DateWindow.trailing(today)
    expected_days = (
        spark.range(1, numPartitions=1)
        .select(
            F.explode(F.lit([table.name for table in FACT_TABLES])).alias("table_name")
        )
        .withColumn(
            "date", F.explode(F.sequence(F.lit(window.start), F.lit(window.end)))
        )
    )
    if force:
        return expected_days
    tables = open_tables(spark, data_dir)
    existing_days = union_all(
        tables.days(table, window).select(F.lit(table.name).alias("table_name"), "date")
        for table in FACT_TABLES
    )
    return expected_days.subtract(existing_days.distinct())
