"""Parsers for the camera site's CSV downloads: queue summaries, self tests, pending approvals."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import numeric_date, numeric_time
from lanetally.functions.delimited import (
    csv_fields,
    parse_csv_header,
    split_csv_records,
    get_cell_by_header,
)
from lanetally.functions.numbers import whole_number
from lanetally.functions.text import cleaned
from lanetally.operators.rows import latest_per_key, with_column_evaluated_once
from lanetally.operators.screening import ValidationResult, validate_records
from lanetally.operators.selection import single_site_type_filter, site_type_filter
from lanetally.period import ALL_DATES, DateWindow
from lanetally.programme import ALL_TYPES, OVER_HEIGHT
from lanetally.quarantine import quarantine_rejects
from lanetally.sources.landing import FILE_VERSION, read_landing_table


@dataclass(frozen=True)
class CsvReport:
    """Parsing configuration for one type of CSV report.

    A download whose header lacks the ``heading`` column is treated as failed. ``request`` lists
    the key columns that identify a request; a later download with the same key supersedes earlier
    ones. For reports that cover a date window, ``read_date`` parses the ``heading`` column.
    """

    name: str
    heading: str
    request: tuple[str, ...]
    read_date: Callable[[Column], Column] | None = None


_WINDOW_REQUEST_KEY = ("client_code", "cam_type", "start_date", "end_date")

QUEUE_SUMMARY = CsvReport(
    "queue_summary", "Review Date", _WINDOW_REQUEST_KEY, numeric_date
)
SELF_TEST = CsvReport("self_test", "TestDate", _WINDOW_REQUEST_KEY, numeric_time)
PENDING_APPROVAL = CsvReport(
    "pending_approval", "Event Number", ("client_code", "cam_type")
)


def with_header(downloads: DataFrame, report: CsvReport) -> DataFrame:
    """Filter downloads to ``report`` and add the parsed ``header`` and a ``succeeded`` flag."""
    files_df = downloads.filter(F.col("report") == report.name)
    files_df = with_column_evaluated_once(files_df, "header", parse_csv_header("body"))
    return files_df.withColumn("succeeded", F.array_contains("header", report.heading))


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per data record, with ``record_no``, ``record`` and ``fields``."""
    records_df = files_df.select(
        "*", F.posexplode(split_csv_records("body")).alias("record_no", "record")
    )
    data_df = records_df.drop("body").filter(F.col("record_no") > 0)
    return with_column_evaluated_once(data_df, "fields", csv_fields("record"))


def get_field(column_name: str) -> Column:
    """Look up a record's field by CSV column name; null if the header has no such column."""
    return get_cell_by_header("fields", "header", column_name)


def matches_header_width() -> Column:
    return F.array_size("fields") == F.array_size("header")


def get_latest_records(downloads: DataFrame, report: CsvReport) -> ValidationResult:
    """Parse and validate the records of the latest successful download for each request."""
    successful_df = with_header(downloads, report).filter("succeeded")
    records_df = split_records(
        latest_per_key(successful_df, report.request, FILE_VERSION)
    )
    rules = {"wrong field count": matches_header_width()}
    record_date = None
    if report.read_date:
        records_df = with_column_evaluated_once(
            records_df, "dated", report.read_date(get_field(report.heading))
        )
        record_date = F.to_date("dated")
        is_in_window = record_date.between(F.col("start_date"), F.col("end_date"))
        rules["unreadable date"] = record_date.isNotNull()
        rules["date outside the requested window"] = is_in_window
    return validate_records(
        records_df,
        "csv_reports",
        rules,
        origin=F.col("file_id"),
        position=F.col("record_no"),
        day=record_date,
        record=F.col("record"),
    )


def parse_queue_summaries(downloads: DataFrame) -> ValidationResult:
    """Parse decision counts by review date and queue. ``referred`` is null for over-height rows."""
    return get_latest_records(downloads, QUEUE_SUMMARY).select(
        "file_id",
        "record_no",
        "client_code",
        "cam_type",
        F.col("dated").alias("review_date"),
        cleaned(get_field("Queue")).alias("queue"),
        whole_number(get_field("Approved")).alias("approved"),
        whole_number(get_field("Disapproved")).alias("disapproved"),
        whole_number(get_field("Referred")).alias("referred"),
    )


def parse_self_tests(downloads: DataFrame) -> ValidationResult:
    """Return one row per over-height camera self test."""
    return get_latest_records(
        downloads.filter(site_type_filter(OVER_HEIGHT)), SELF_TEST
    ).select(
        "file_id",
        "record_no",
        "client_code",
        F.col("dated").alias("test_time"),
        cleaned(get_field("Location")).alias("location_code"),
        cleaned(get_field("Result")).alias("result"),
        cleaned(get_field("Notes")).alias("notes"),
    )


def parse_pending_approvals(downloads: DataFrame) -> ValidationResult:
    """Parse pending events from the latest snapshots, with days waiting as of the snapshot date."""
    violation_date = numeric_date(get_field("Violation Date"))
    return get_latest_records(downloads, PENDING_APPROVAL).select(
        "client_code",
        "cam_type",
        "record_no",
        whole_number(get_field("Event Number")).alias("event_number"),
        cleaned(get_field("Location")).alias("location"),
        violation_date.alias("violation_date"),
        cleaned(get_field("Queue")).alias("queue"),
        F.datediff(F.to_date("fetched_at"), violation_date).alias("days_waiting"),
    )


def approval_summary_by_queue(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    cam_type: str = ALL_TYPES,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Combine the red-light and over-height queue summaries, whose source schemas differ."""
    downloads = _read_downloads(spark, landing_dir, window).filter(
        site_type_filter(cam_type)
    )
    valid_df = quarantine_rejects(parse_queue_summaries(downloads), quarantine_dir)
    return valid_df.filter(window.contains(F.col("review_date")))


def daily_self_test(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return over-height camera self tests, quarantining malformed records."""
    valid_df = quarantine_rejects(
        parse_self_tests(_read_downloads(spark, landing_dir, window)), quarantine_dir
    )
    return valid_df.filter(window.contains(F.to_date("test_time")))


def pending_client_approval(
    spark: SparkSession,
    landing_dir: str,
    cam_type: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Return events pending approval, optionally only RL or OH, quarantining malformed records."""
    downloads = read_landing_table(spark, landing_dir, "csv_reports").filter(
        single_site_type_filter(cam_type)
    )
    return quarantine_rejects(parse_pending_approvals(downloads), quarantine_dir)


def _read_downloads(
    spark: SparkSession, landing_dir: str, window: DateWindow
) -> DataFrame:
    downloads = read_landing_table(spark, landing_dir, "csv_reports")
    return downloads.filter(window.overlaps(F.col("start_date"), F.col("end_date")))
