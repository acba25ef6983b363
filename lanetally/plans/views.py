"""Views of the reporting tables, read from a store or derived on the fly from the landing zone."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.operators.rows import latest_per_key, union_all
from lanetally.operators.screening import ValidationResult
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans import cameras, summaries
from lanetally.plans.categories import build_category_rows
from lanetally.plans.feeds import ALL_FACTS
from lanetally.sources import lanes
from lanetally.sources.landing import LINE_VERSION, LandingZone
from lanetally.sources.summary import parse_summary
from lanetally.store.schema import (
    ALL_TABLES,
    CAM_LOCATIONS,
    VIOLATION_CATEGORIES,
    VIOLATIONS,
    Table,
)
from lanetally.store.tables import VERSION_ORDER, Store

_LOCATION_COLUMNS = ("location_code", "locationdescription", "cam_type", "lat", "long")


class Tables(ABC):
    """Read access to the seven reporting tables."""

    @abstractmethod
    def read(self, table: Table, window: DateWindow = ALL_DATES) -> DataFrame:
        """Read a fact table filtered to ``window``, or a whole lookup table."""

    @abstractmethod
    def rejects(self, table: Table) -> DataFrame:
        """Return the records rejected while building a fact table or the camera table."""

    def occurrences(self, table: Table) -> DataFrame:
        """Return rows showing which cameras and days a fact table covers. May contain duplicates."""
        return self.read(table)

    @abstractmethod
    def days(self, table: Table, window: DateWindow) -> DataFrame:
        """Return each ``date`` in ``window`` on which a fact table has rows. Dates may repeat."""

    def day_totals(self, table: Table, window: DateWindow) -> DataFrame:
        """Return the ``row_count`` and control ``total`` per ``date`` in ``window`` that has rows."""
        return summaries.totals_by_day(table, self.read(table, window))

    def camera_places(self) -> DataFrame:
        """Return each camera's type, address and coordinates, without its activity dates."""
        return self.read(CAM_LOCATIONS).select(*_LOCATION_COLUMNS)


class StoredTables(Tables):
    """The tables as of their latest commit. Reads prune partitions outside the window."""

    def __init__(self, store: Store):
        self.store = store

    def read(self, table: Table, window: DateWindow = ALL_DATES) -> DataFrame:
        return self.store.open(table).read(window)

    def rejects(self, table: Table) -> DataFrame:
        return self.store.open(table).quarantine.read()

    def days(self, table: Table, window: DateWindow) -> DataFrame:
        """List the days from the commit metadata, without reading any data files."""
        days = [
            str(day) for day in self.store.open(table).commit().days if day in window
        ]
        date_array = F.from_json(F.lit(json.dumps(days)), "array<date>")
        return self.store.spark.range(1, numPartitions=1).select(
            F.explode(date_array).alias("date")
        )

    def day_totals(self, table: Table, window: DateWindow) -> DataFrame:
        return (
            summaries.day_totals(table)
            .read(self.store)
            .filter(window.contains(F.col("date")))
        )


class LandedTables(Tables):
    """The tables that a full load of the landing zone would store, as lazy, read-only plans."""

    def __init__(self, landing: LandingZone):
        self._landing = landing

    def read(self, table: Table, window: DateWindow = ALL_DATES) -> DataFrame:
        if table == VIOLATION_CATEGORIES:
            return build_category_rows(self._landing.spark)
        if table == CAM_LOCATIONS:
            facts = {
                source: self.occurrences(source) for source in cameras.LIFETIME_SOURCES
            }
            return cameras.add_camera_dates(
                self._cameras(), cameras.compute_location_activity(facts)
            )
        df = self._violations() if table == VIOLATIONS else self._newest_versions(table)
        return df.filter(window.contains(table.day()))

    def days(self, table: Table, window: DateWindow) -> DataFrame:
        days = self.occurrences(table).select(table.day().alias("date"))
        return days.filter(window.contains(F.col("date")))

    def rejects(self, table: Table) -> DataFrame:
        if table == CAM_LOCATIONS:
            return self._sightings().rejects.distinct()
        feeds = ALL_FACTS[table.name].feeds
        results = (feed.parse(self._landing.read(feed.source)) for feed in feeds)
        return union_all(result.rejects for result in results).distinct()

    def occurrences(self, table: Table) -> DataFrame:
        """Deduplicate only if rows can move; otherwise superseded versions cover the same days."""
        if table.rows_can_move:
            return self.read(table)
        return union_all(
            (feed.skim or feed.parse)(self._landing.read(feed.source)).rows
            for feed in ALL_FACTS[table.name].feeds
        )

    def camera_places(self) -> DataFrame:
        return self._cameras().select(*_LOCATION_COLUMNS)

    def _newest_versions(self, table: Table) -> DataFrame:
        versions = union_all(
            feed.versions(self._landing.read(feed.source), table).rows
            for feed in ALL_FACTS[table.name].feeds
        )
        return latest_per_key(versions, table.key, VERSION_ORDER).select(*table.columns)

    def _violations(self) -> DataFrame:
        """Build violations, the largest table, without shuffling ten rows per speed camera and day.

        Speed totals are deduplicated as wide rows, before the unpivot. The few outcomes that share
        a key with a summary line are identified at that stage too; the summary line takes precedence.
        """
        site_df = parse_summary(self._landing.read("location_summary")).rows
        speed_df = lanes.parse_lanes(
            self._landing.read("lane_reports"), require_code=True
        ).rows

        join_keys = ["date", "location_code"]
        outcome = F.struct("violation_cat", "details")
        overrides = (
            site_df.filter(
                F.col("details").isin(
                    [heading for heading, _ in lanes.OUTCOMES.values()]
                )
            )
            .groupBy(*join_keys)
            .agg(F.collect_set(outcome).alias("lost"))
        )
        speed_totals = lanes.get_latest_camera_totals(speed_df).join(
            overrides, join_keys, "left"
        )
        is_overridden = F.array_contains("lost", outcome).eqNullSafe(True)
        deduplicated_dfs = [
            lanes.unpivot_outcomes(speed_totals).filter(~is_overridden),
            latest_per_key(site_df, VIOLATIONS.key, LINE_VERSION),
        ]
        return union_all(df.select(*VIOLATIONS.columns) for df in deduplicated_dfs)

    def _cameras(self) -> DataFrame:
        return cameras.get_latest_sightings(self._sightings().rows)

    def _sightings(self) -> ValidationResult:
        return cameras.reject_ungeocoded(cameras.camera_sightings(self._landing))


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the reporting tables in ``data_dir``, which is either a store or a landing zone."""
    if {table.name for table in ALL_TABLES} & set(Folder(spark, data_dir).names()):
        return StoredTables(Store(spark, data_dir))
    return LandedTables(LandingZone(spark, data_dir))


def read_table(
    spark: SparkSession, data_dir: str, table: Table, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Read one reporting table from a store or a landing zone."""
    return open_tables(spark, data_dir).read(table, window)
