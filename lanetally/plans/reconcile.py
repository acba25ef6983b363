"""Detect and reload stored days that later downloads have made stale.

An unforced refresh never revisits a loaded day, although vendors restate counts and move events.
Each stored day is first compared with the landed reports by row count and digest, which the
store's summary tables already hold. Only mismatched days are read and compared key by key.
"""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.operators.rows import union_all
from lanetally.operators.screening import ValidationResult
from lanetally.operators.selection import date_filter
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.feeds import ALL_FACTS, FactSpec, Feed
from lanetally.plans.loads import load_facts
from lanetally.plans.merges import CUTOFF
from lanetally.plans.refresh import refresh_facts
from lanetally.plans.summaries import (
    CONTROL_TOTALS,
    TOTAL_TYPE,
    day_totals,
    totals_by_day,
)
from lanetally.plans.views import LandedTables
from lanetally.scratch import materialize, materialize_all, released_afterwards
from lanetally.session import run_concurrently
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import FACT_TABLES, Table
from lanetally.store.tables import Store

log = logging.getLogger(__name__)

_DIFF_COUNT_COLUMNS = ("late_rows", "moved_rows", "changed_rows")


@dataclass(frozen=True)
class _ComparisonInputs:
    """A table's rows for mismatched stored days, plus the totals of matching days (``sound``)."""

    table: Table
    stored: DataFrame
    current: DataFrame
    sound: DataFrame


def compare_days(table: Table, stored: DataFrame, current: DataFrame) -> DataFrame:
    """Count the stored, current, late, moved and changed rows per ``date``.

    Rows are joined on key and day. An unmatched current row is late, an unmatched stored row has
    moved, and a matched row has changed if any column differs. All comparisons are null-safe.
    """
    joined = _join_stored_and_current(table, stored, current)
    return joined.groupBy("date").agg(
        F.count("was").alias("stored_rows"),
        F.count("now").alias("current_rows"),
        F.count_if(F.isnull("was")).alias("late_rows"),
        F.count_if(F.isnull("now")).alias("moved_rows"),
        F.count_if(F.col("was") != F.col("now")).alias("changed_rows"),
    )


def compare_rows(table: Table, stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows that ``compare_days`` counts as late, moved or changed, by ``row_key``.

    Includes the ``changed_columns`` and the stored and current values of the control total column.
    """
    stored_row = F.col("was")
    current_row = F.col("now")
    changed_columns = (
        F.when(~stored_row[name].eqNullSafe(current_row[name]), name)
        for name in table.columns
    )
    change_type = (
        F.when(stored_row.isNull(), "late")
        .when(current_row.isNull(), "moved")
        .otherwise("changed")
    )
    measure = CONTROL_TOTALS[table.name]
    diff_df = _join_stored_and_current(table, stored, current).filter(
        ~stored_row.eqNullSafe(current_row)
    )
    return diff_df.select(
        "date",
        F.concat_ws("|", *(F.col("key")[n].cast("string") for n in table.key)).alias(
            "row_key"
        ),
        change_type.alias("change"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        stored_row[measure].cast(TOTAL_TYPE).alias("stored_measure"),
        current_row[measure].cast(TOTAL_TYPE).alias("current_measure"),
    )


def reconcile(
    landing: LandingZone, store: Store, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Return the ``compare_days`` counts and a ``stale`` flag for each stored day in ``window``.

    The store is not modified. Tables with an unavailable source are skipped.
    """

    def compare_table(inputs: _ComparisonInputs) -> DataFrame:
        matching_days = inputs.sound.select(
            "date",
            *(
                F.col("row_count").alias(name)
                for name in ("stored_rows", "current_rows")
            ),
            *(F.lit(0).alias(name) for name in _DIFF_COUNT_COLUMNS),
        )
        compared_days = compare_days(inputs.table, inputs.stored, inputs.current)
        return _with_table_name(inputs.table, compared_days.unionByName(matching_days))

    is_stale = reduce(operator.or_, (F.col(name) > 0 for name in _DIFF_COUNT_COLUMNS))
    return union_all(
        map(compare_table, _build_all_comparison_inputs(landing, store, window))
    ).withColumn("stale", is_stale)


def reconcile_rows(
    landing: LandingZone, store: Store, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Return the ``compare_rows`` output for the days that ``reconcile`` flags as stale."""
    return union_all(
        _with_table_name(
            inputs.table, compare_rows(inputs.table, inputs.stored, inputs.current)
        )
        for inputs in _build_all_comparison_inputs(landing, store, window)
    )


@released_afterwards()
def reload_stale_days(
    landing: LandingZone, store: Store, window: DateWindow = ALL_DATES
) -> None:
    """Reload the stale and missing days in ``window`` without rewriting unchanged days.

    If a row has moved to a day outside the window, that day is loaded too.
    """
    jobs = [
        partial(_reload_stale_days, landing, store, t, window)
        for t in _get_comparable_tables(landing, store)
    ]
    run_concurrently(store.spark, jobs)


def stale_loaded_days(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compare each stored day with all landed data. A ``stale`` day needs a forced reload.

    If ``store_dir`` is not given, a store is first loaded from the landing zone as of ``cutoff``.
    """
    return reconcile(
        *_open_landing_and_store(spark, landing_dir, store_dir, cutoff), window
    )


def stale_rows(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return the late, moved and changed rows of the stale days, for review before a reload.

    If ``store_dir`` is not given, a store is first loaded from the landing zone as of ``cutoff``.
    """
    return reconcile_rows(
        *_open_landing_and_store(spark, landing_dir, store_dir, cutoff), window
    )


def mend_stale_days(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Reload only stale and missing days; return each day's row count and total before and after.

    ``rewritten`` indicates whether the day's files were replaced. If ``store_dir`` is not given, a
    store is first loaded from the landing zone as of ``cutoff``.
    """
    landing, store = _open_landing_and_store(spark, landing_dir, store_dir, cutoff)

    def read_totals(table: Table, suffix: str) -> DataFrame:
        totals = day_totals(table).read(store).select("date", "row_count", "total")
        return totals.toDF("date", f"rows_{suffix}", f"total_{suffix}")

    def summarise_reload(table: Table) -> DataFrame:
        commit, totals_before = snapshots[table]
        rewritten_days = store.open(table).commit().days_changed_since(commit)
        joined = totals_before.join(read_totals(table, "after"), "date", "full")
        return _with_table_name(
            table, joined.withColumn("rewritten", date_filter("date", rewritten_days))
        )

    # Store the totals first, so each day is read once instead of for before, comparison and after.
    # Committed files are immutable, so these lazy plans still return the old totals after a reload.
    tables = _get_comparable_tables(landing, store)
    run_concurrently(
        spark, [partial(day_totals(table).update, store) for table in tables]
    )
    snapshots = {
        table: (store.open(table).commit(), read_totals(table, "before"))
        for table in tables
    }
    reload_stale_days(landing, store, window)
    return union_all(map(summarise_reload, tables)).fillna(
        0, ["rows_before", "rows_after"]
    )


def _open_landing_and_store(
    spark: SparkSession, landing_dir: str, store_dir: str | None, cutoff: date
) -> tuple[LandingZone, Store]:
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    if store_dir is None:
        refresh_facts(landing.fetched_before(cutoff), store, ALL_DATES)
    return landing, store


def _join_stored_and_current(
    table: Table, stored: DataFrame, current: DataFrame
) -> DataFrame:
    """Full outer join the stored (``was``) and current (``now``) rows on ``date`` and ``key``."""

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        key = F.struct(*table.key)
        row = F.struct(*table.columns)
        return df.select(table.day().alias("date"), key.alias("key"), row.alias(alias))

    return pack_rows(stored, "was").join(
        pack_rows(current, "now"), ["date", "key"], "full"
    )


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")


def _build_all_comparison_inputs(
    landing: LandingZone, store: Store, window: DateWindow
) -> list[_ComparisonInputs]:
    jobs = [
        partial(_build_comparison_inputs, landing, store, table, window)
        for table in _get_comparable_tables(landing, store)
    ]
    return run_concurrently(store.spark, jobs)


def _build_comparison_inputs(
    landing: LandingZone, store: Store, table: Table, window: DateWindow
) -> _ComparisonInputs:
    stored_table = store.open(table)
    current = LandedTables(landing).read(table, window)
    stored_totals, current = materialize_all(
        [_read_stored_totals(store, table, window), current]
    )
    commit = stored_table.commit()
    stale_days = set(
        _find_mismatched_days(stored_totals, totals_by_day(table, current))
    ) & set(commit.days)
    return _ComparisonInputs(
        table,
        stored_table.read_days(stale_days, commit),
        current.filter(date_filter(table.dated_by, stale_days)),
        stored_totals.filter(~date_filter("date", stale_days)),
    )


def _reload_stale_days(
    landing: LandingZone, store: Store, table: Table, window: DateWindow
) -> None:
    stored_table = store.open(table)
    facts = ALL_FACTS[table.name]
    commit = stored_table.commit()
    current = LandedTables(landing).read(table)
    if table.rows_can_move:
        current = materialize(current)
    current_totals = totals_by_day(table, current.filter(window.contains(table.day())))
    reload_days = set(
        _find_mismatched_days(_read_stored_totals(store, table, window), current_totals)
    )
    if not reload_days:
        return
    if table.rows_can_move:
        current_key_days = current.select(*table.key, table.day().alias("_day"))
        stored_rows = stored_table.read_days(reload_days, commit).hint("merge")
        affected_key_days = current_key_days.join(
            stored_rows, list(table.key), "left_semi"
        )
        reload_days |= {
            day for (day,) in affected_key_days.select("_day").distinct().collect()
        }
        facts = _exclude_superseded_days(
            facts, current_key_days.filter(date_filter("_day", reload_days))
        )
    skip_days = set(commit.days) - reload_days
    load_facts(
        landing,
        store,
        facts,
        DateWindow(min(reload_days), max(reload_days)),
        skip=lambda *_: skip_days,
    )


def _exclude_superseded_days(facts: FactSpec, current_key_days: DataFrame) -> FactSpec:
    """Return ``facts`` without row versions that would revert a key to a superseded ``_day``."""

    def parse_and_filter(feed: Feed, raw_df: DataFrame) -> ValidationResult:
        parsed = feed.parse(raw_df)
        rows = parsed.rows.withColumn("_day", facts.table.day())
        return parsed.with_rows(
            rows.join(
                current_key_days.hint("merge"), current_key_days.columns, "left_semi"
            )
        )

    return replace(
        facts,
        feeds=tuple(
            replace(f, parse=partial(parse_and_filter, f)) for f in facts.feeds
        ),
    )


def _read_stored_totals(store: Store, table: Table, window: DateWindow) -> DataFrame:
    return day_totals(table).read(store).filter(window.contains(F.col("date")))


def _find_mismatched_days(stored: DataFrame, current: DataFrame) -> list[date]:
    """Return the days that differ between two ``totals_by_day`` results or appear in only one.

    The result has at most one row per calendar day, so it is safe to collect.
    """
    match_counts = (
        stored.unionByName(current).groupBy("date", "row_count", "digest").count()
    )
    return [
        day
        for (day,) in match_counts.filter("count = 1")
        .select("date")
        .distinct()
        .collect()
    ]


def _get_comparable_tables(landing: LandingZone, store: Store) -> Sequence[Table]:
    tables = []
    for table in FACT_TABLES:
        has_sources = all(
            landing.has(feed.source) for feed in ALL_FACTS[table.name].feeds
        )
        if has_sources and store.open(table).exists():
            tables.append(table)
        else:
            log.warning(
                "Skipping %s: it is not stored, or a source is not available",
                table.name,
            )
    if not tables:
        raise FileNotFoundError(f"{store.root} has no fact table that can be compared")
    return tables
