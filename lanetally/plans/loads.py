"""Batch loads of the five fact tables.

Each load creates its table if needed and processes a date window. Unless forced, it skips the
days already loaded from each feed. Invalid rows are quarantined and valid rows are upserted.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.operators.rows import union_all
from lanetally.operators.screening import ValidationResult
from lanetally.operators.selection import on_due_days
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.categories import create_with_lookups
from lanetally.plans.feeds import (
    AMBER_FACTS,
    REJECTION_FACTS,
    TRAFFIC_FACTS,
    VIOLATION_FACTS,
    FactSpec,
    Feed,
    build_financial_facts,
)
from lanetally.programme import ALL_TYPES
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import TRAFFIC_COUNTS
from lanetally.store.tables import Store, StoredTable

log = logging.getLogger(__name__)

CompletedDaysFn = Callable[[StoredTable, Feed], set[date]]


def delivered_days(stored: StoredTable, feed: Feed) -> set[date]:
    """Return the days loaded from ``feed`` alone, so one vendor cannot mask another's gaps."""
    return stored.loaded_days(feed.source, feed.name)


def occupied_days(stored: StoredTable, feed: Feed) -> set[date]:
    """Return the days for which the table has any rows. Traffic is still tracked per feed,
    because one vendor reports daily and the other weekly."""
    if stored.table == TRAFFIC_COUNTS:
        return delivered_days(stored, feed)
    return set(stored.commit().days)


def load_facts(
    landing: LandingZone,
    store: Store,
    facts: FactSpec,
    window: DateWindow = ALL_DATES,
    force: bool = False,
    days_per_commit: int | None = None,
    skip: CompletedDaysFn = delivered_days,
) -> StoredTable:
    """Load one fact table.

    With ``days_per_commit``, a long backfill commits in batches, so a restart only processes the
    rest of the window. A stored row is only overwritten by a higher-ranked version, so load order
    does not matter. ``skip`` returns the days to skip unless ``force`` is set.
    """
    table = create_with_lookups(store, facts.table)
    feeds = get_available_feeds(landing, facts)
    completed_days = {feed: set() if force else skip(table, feed) for feed in feeds}
    for batch_window in window.split(days_per_commit):
        batches = (
            _read_pending_batch(
                landing, table, feed, batch_window, completed_days[feed]
            )
            for feed in feeds
        )
        if pending_batches := [batch for batch in batches if batch]:
            versions = ValidationResult.union(
                [feed_versions for feed_versions, _ in pending_batches]
            )
            with versions.parsed_once():
                table.upsert(
                    versions.rows,
                    union_all(rejects_df for _, rejects_df in pending_batches),
                )
    log.info("Loaded %s, now at commit %d", facts.table.name, table.commit().number)
    return table


def get_available_feeds(landing: LandingZone, facts: FactSpec) -> list[Feed]:
    """Return the feeds whose source is available, logging a warning for each missing source."""
    for feed in facts.feeds:
        if not landing.has(feed.source):
            log.warning(
                "Skipping %s for %s: source not available",
                feed.source,
                facts.table.name,
            )
    return [feed for feed in facts.feeds if landing.has(feed.source)]


def _read_pending_batch(
    landing: LandingZone,
    stored: StoredTable,
    feed: Feed,
    window: DateWindow,
    done: set[date],
) -> tuple[ValidationResult, DataFrame] | None:
    """Return the rows and rejects for the feed's pending days, or None if no days are pending."""
    window = window.narrowed(done)
    if window is None:
        return None

    is_pending = partial(on_due_days, window=window, done=done)
    raw_df = landing.read_days(feed.source, window, done).filter(
        feed.is_due(window, done)
    )
    versions = feed.versions(raw_df, stored.table)
    # A reject with a null date is included in any window that starts on or before its fetch date.
    fetched_since_start = DateWindow(window.start).contains(F.to_date("fetched_at"))
    return (
        versions.with_rows(versions.rows.filter(is_pending(stored.table.dated_by))),
        versions.rejects.filter(
            is_pending("date") | (F.isnull("date") & fetched_since_start)
        ),
    )


def load_traffic_counts(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    force: bool = False,
) -> DataFrame:
    """Load both vendors' vehicle counts by camera and day, and return the stored table."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    return load_facts(landing, store, TRAFFIC_FACTS, window, force).read()


def load_violations(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    force: bool = False,
) -> DataFrame:
    """Load daily counts by outcome for all camera types, and return the stored table.

    Unknown category labels are loaded as category 0 and recorded in the table's quarantine.
    """
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    return load_facts(landing, store, VIOLATION_FACTS, window, force).read()


def load_financials(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    force: bool = False,
    cam_type: str = ALL_TYPES,
) -> DataFrame:
    """Load the ledger lines for one or all camera programmes, and return the stored table."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    return load_facts(
        landing, store, build_financial_facts(cam_type), window, force
    ).read()


def load_amber_rejects(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    force: bool = False,
) -> DataFrame:
    """Load the events rejected for their amber time, and return the stored table."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    return load_facts(landing, store, AMBER_FACTS, window, force).read()


def load_reject_reasons(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    window: DateWindow = ALL_DATES,
    force: bool = False,
) -> DataFrame:
    """Load daily event rejection reasons by district, and return the stored table."""
    landing = LandingZone(spark, landing_dir)
    store = Store(spark, store_dir)
    return load_facts(landing, store, REJECTION_FACTS, window, force).read()
