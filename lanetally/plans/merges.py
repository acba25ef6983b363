"""Merge new data into existing tables and report the changes.

Each named query replays a month end: it loads a table from the data fetched before ``cutoff``,
applies the data fetched since, and reports the difference.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.numbers import AMOUNT_SUM_TYPE, sum_or_zero
from lanetally.operators.selection import all_not_null
from lanetally.period import REPORTING_MONTH, DateWindow
from lanetally.plans.feeds import (
    AMBER_FACTS,
    FINANCIAL_FACTS,
    TRAFFIC_FACTS,
    VIOLATION_FACTS,
    FactSpec,
)
from lanetally.plans.loads import load_facts
from lanetally.plans.refresh import load_cameras_only
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import AMBER_TIME_REJECTS, CAM_LOCATIONS, VIOLATIONS, Table
from lanetally.store.tables import Commit, Store, StoredTable

CUTOFF = REPORTING_MONTH.start
RELOAD_WINDOW = DateWindow(date(2024, 1, 15), date(2024, 2, 14))


def compare_with_snapshot(stored: StoredTable, base_commit: Commit) -> DataFrame:
    """Return current rows with their ``previous`` struct and ``action`` since ``base_commit``.

    The action is inserted, moved (to another day), updated or unchanged. Only rewritten date
    partitions are joined, because the others cannot have changed.
    """
    table = stored.table
    changes = stored.changes(base_commit, stored.commit())
    row_struct = F.struct(*table.columns)
    previous_df = changes.removed.select(*table.key, row_struct.alias("previous"))
    rewritten_df = changes.added.join(previous_df, list(table.key), "left")

    action = F.when(F.col("previous").isNull(), "inserted")
    if table.rows_can_move:
        action = action.when(
            table.day() != F.to_date(_previous_value(table.dated_by)), "moved"
        )
    action = action.when(row_struct != F.col("previous"), "updated").otherwise(
        "unchanged"
    )
    current_df = rewritten_df.unionByName(
        changes.kept.withColumn("previous", row_struct)
    )
    return current_df.withColumn("action", action)


def changed_columns(table: Table) -> Column:
    """Return the comma-separated names of changed columns in a ``compare_with_snapshot`` row."""
    has_previous = F.col("previous").isNotNull()
    changed_names = (
        F.when(has_previous & ~F.col(name).eqNullSafe(_previous_value(name)), name)
        for name in sorted(table.columns)
    )
    return F.concat_ws(",", *changed_names)


def summarize_posting_day_changes(diff_df: DataFrame) -> DataFrame:
    """Aggregate the financial table's ``compare_with_snapshot`` output by posting day."""

    def build_version_struct(is_after: bool, column) -> Column:
        return F.struct(
            F.lit(is_after).alias("is_after"),
            column("ledger_posting_date").alias("ledger_posting_date"),
            column("amount").alias("amount"),
        )

    is_after = F.col("is_after")
    is_moved = F.col("action") == "moved"
    return (
        diff_df.select(
            "action",
            F.inline(
                F.array(
                    build_version_struct(False, _previous_value),
                    build_version_struct(True, F.col),
                )
            ),
        )
        .filter(all_not_null("ledger_posting_date"))
        .groupBy("ledger_posting_date")
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.count_if(F.col("action") == "inserted").alias("inserted"),
            F.count_if(is_moved & is_after).alias("moved_in"),
            F.count_if(is_moved & ~is_after).alias("moved_out"),
            sum_or_zero("amount", where=~is_after)
            .cast(AMOUNT_SUM_TYPE)
            .alias("amount_before"),
            sum_or_zero("amount", where=is_after)
            .cast(AMOUNT_SUM_TYPE)
            .alias("amount_after"),
        )
    )


def incremental_traffic_load(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Incrementally load each feed's missing days; ``run`` shows which load wrote each row."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    base_commit = load_facts(
        landing.fetched_before(cutoff), store, TRAFFIC_FACTS
    ).commit()
    stored = load_facts(landing, store, TRAFFIC_FACTS)
    run_number = F.when(F.col("_commit") <= base_commit.number, 1).otherwise(2)
    return stored.read(with_trace=True).select(
        *stored.table.columns, run_number.alias("run")
    )


def forced_violations_reload(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
    window: DateWindow = RELOAD_WINDOW,
) -> DataFrame:
    """Force a reload of ``window`` and return each row's current and previous count."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    base_commit = load_facts(
        landing.fetched_before(cutoff), store, VIOLATION_FACTS
    ).commit()
    stored = load_facts(landing, store, VIOLATION_FACTS, window, force=True)
    return compare_with_snapshot(stored, base_commit).select(
        *VIOLATIONS.columns, _previous_value("count").alias("previous_count"), "action"
    )


def merge_amber_corrections(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Merge amber-time records fetched since ``cutoff`` and return the action for each event."""
    diff_df = _merge_since_cutoff(
        LandingZone(spark, landing_dir), Store(spark, store_dir), AMBER_FACTS, cutoff
    )
    return diff_df.select(
        *AMBER_TIME_REJECTS.columns,
        _previous_value("violation_date").alias("previous_date"),
        "action"
    )


def merge_ledger_reposts(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Merge new and reposted ledger lines and summarize the changes by posting day."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    return summarize_posting_day_changes(
        _merge_since_cutoff(landing, store, FINANCIAL_FACTS, cutoff)
    )


def rebuild_camera_locations(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Rebuild the camera table from newer pages, picklists and facts, and report the changes."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    base_commit = load_cameras_only(landing.fetched_before(cutoff), store).commit()
    return compare_with_snapshot(load_cameras_only(landing, store), base_commit).select(
        "location_code",
        "action",
        changed_columns(CAM_LOCATIONS).alias("changed_columns"),
        "last_record",
        "days_active",
    )


def _merge_since_cutoff(
    landing: LandingZone, store: Store, facts: FactSpec, cutoff: date
) -> DataFrame:
    base_commit = load_facts(landing.fetched_before(cutoff), store, facts).commit()
    return compare_with_snapshot(
        load_facts(landing.fetched_since(cutoff), store, facts, force=True), base_commit
    )


def _previous_value(column: str) -> Column:
    return F.col("previous")[column]
