"""Mapping of landing sources to fact tables, shared by batch loads, streams and views."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.functions.dates import posting_date
from lanetally.operators.screening import ValidationResult
from lanetally.operators.selection import on_due_days
from lanetally.period import DateWindow
from lanetally.programme import ALL_TYPES, CAMERA_TYPES, resolve_camera_types
from lanetally.sources.amber import parse_amber_rejects
from lanetally.sources.lanes import (
    get_latest_camera_totals_with_source,
    parse_lanes,
    unpivot_outcomes,
)
from lanetally.sources.ledger import parse_programme_ledger
from lanetally.sources.summary import parse_summary
from lanetally.sources.traffic import parse_traffic_sheets, parse_vehicle_passes
from lanetally.sources.workbooks import parse_reject_reasons
from lanetally.store import schema
from lanetally.store.schema import Table


@dataclass(frozen=True)
class Feed:
    """A landing table and the parser that converts it into fact table rows.

    When two feeds produce the same key, the higher ``precedence`` wins. A feed that reads only a
    ``part`` of its source tracks its loaded days separately. ``is_due`` builds a filter from a
    date window and the days already loaded, so that irrelevant rows are dropped before parsing.
    ``skim`` is a cheaper parser for callers that only need each row's camera and date.
    """

    source: str
    parse: Callable[[DataFrame], ValidationResult]
    is_due: Callable[[DateWindow, set[date]], Column]
    precedence: int = 0
    part: str | None = None
    skim: Callable[[DataFrame], ValidationResult] | None = None

    @property
    def name(self) -> str:
        return f"{self.source}:{self.part}" if self.part else self.source

    def versions(self, raw_df: DataFrame, table: Table) -> ValidationResult:
        """Parse ``raw_df`` and add the store's lineage columns, keeping all versions of a key."""
        parsed = self.parse(raw_df)
        line_no = F.col("line_no") if "line_no" in parsed.rows.columns else F.lit(0)
        return parsed.select(
            *table.columns,
            F.lit(self.name).alias("_feed"),
            F.lit(self.precedence).alias("_precedence"),
            F.col("fetched_at").alias("_fetched_at"),
            F.col(raw_df.columns[0]).alias("_record_id"),
            line_no.alias("_line_no"),
        )


@dataclass(frozen=True)
class FactSpec:
    """A fact table and its feeds."""

    table: Table
    feeds: tuple[Feed, ...]


def build_financial_facts(cam_type: str = ALL_TYPES) -> FactSpec:
    """Build the financial fact spec for one camera programme or all; raise if it is unknown."""
    resolve_camera_types(cam_type, CAMERA_TYPES)
    parse = partial(parse_programme_ledger, cam_type=cam_type)
    part = None if cam_type == ALL_TYPES else cam_type
    return FactSpec(
        schema.FINANCIAL, (Feed("ledger_lines", parse, _posted_in_window, part=part),)
    )


def _make_date_filter(column: str) -> Callable[[DateWindow, set[date]], Column]:
    """Build a filter for pending days. Null dates also pass, so that they get quarantined."""
    return lambda window, done: on_due_days(column, window, done) | F.isnull(column)


def _posted_in_window(window: DateWindow, done: set[date]) -> Column:
    return F.coalesce(window.contains(posting_date("ledger_posting_date")), F.lit(True))


def _overlaps_pending_days(window: DateWindow, done: set[date]) -> Column:
    date_range = F.col("start_date"), F.col("end_date")
    return reduce(
        operator.or_,
        (pending.overlaps(*date_range) for pending in window.without(done)),
    )


def _parse_coded_lanes(reports: DataFrame) -> ValidationResult:
    return parse_lanes(reports, require_code=True)


def _parse_speed_outcomes(reports: DataFrame) -> ValidationResult:
    lanes = _parse_coded_lanes(reports)
    return lanes.with_rows(
        unpivot_outcomes(get_latest_camera_totals_with_source(lanes.rows))
    )


_REPORT_DATE_FILTER = _make_date_filter("report_date")

TRAFFIC_FACTS = FactSpec(
    schema.TRAFFIC_COUNTS,
    (
        Feed("traffic_sheets", parse_traffic_sheets, _overlaps_pending_days),
        Feed(
            "vehicle_passes",
            parse_vehicle_passes,
            _make_date_filter("ddate"),
            precedence=1,
        ),
    ),
)
VIOLATION_FACTS = FactSpec(
    schema.VIOLATIONS,
    (
        Feed(
            "lane_reports",
            _parse_speed_outcomes,
            _REPORT_DATE_FILTER,
            skim=_parse_coded_lanes,
        ),
        Feed("location_summary", parse_summary, _REPORT_DATE_FILTER, precedence=1),
    ),
)
FINANCIAL_FACTS = build_financial_facts()
AMBER_FACTS = FactSpec(
    schema.AMBER_TIME_REJECTS,
    (Feed("amber_rejects", parse_amber_rejects, _make_date_filter("vio_date")),),
)
REJECTION_FACTS = FactSpec(
    schema.REJECTIONS,
    (Feed("officer_workbooks", parse_reject_reasons, _REPORT_DATE_FILTER),),
)

ALL_FACTS = {
    spec.table.name: spec
    for spec in (
        TRAFFIC_FACTS,
        VIOLATION_FACTS,
        FINANCIAL_FACTS,
        AMBER_FACTS,
        REJECTION_FACTS,
    )
}
