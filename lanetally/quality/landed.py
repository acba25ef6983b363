"""Data quality checks on the raw landing tables, before any cleaning is applied."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import truncate_to_month, month_range
from lanetally.functions.numbers import AMOUNT_SUM_TYPE, accounting_amount, sum_or_zero
from lanetally.functions.text import cleaned, empty_if_null, trimmed
from lanetally.operators.rows import latest_per_key, union_all, drop_redelivered_rows
from lanetally.operators.selection import all_not_null
from lanetally.period import REPORTING_WINDOW, DateWindow
from lanetally.programme import ALL_LOCATIONS_LABEL, REVIEW_STATUSES
from lanetally.sources import downloads
from lanetally.sources.amber import AMBER_TIME_TYPE
from lanetally.sources.geocodes import COORDINATE_TYPE
from lanetally.sources.landing import LINE_VERSION, read_landing_table
from lanetally.sources.lanes import parse_lanes
from lanetally.sources.ledger import ENTRY_KEY, parse_programme_ledger
from lanetally.sources.pages import extract_deployment_table
from lanetally.sources.summary import parse_summary
from lanetally.sources.workbooks import answered_workbooks

# Landing columns that must be non-null to load the reporting tables.
REQUIRED_COLUMNS = {
    "amber_rejects": ("event_number", "deployment_no", "vio_date", "amber_time"),
    "vehicle_passes": ("location_code", "ddate"),
    "location_summary": ("description", "detail_count"),
    "ledger_lines": ("journal_entry_no", "account_no", "ledger_posting_date"),
}

# Each total in the lane report, mapped to the columns it should sum according to its header.
LANE_TOTALS = {
    "total_rejects": (
        "non_events",
        "controllable",
        "uncontrollable",
        "pd_non_events",
        "pd_controllable",
        "pd_uncontrollable",
    ),
    "total_docs_issued": ("citations_issued", "nov_issued", "warning_issued"),
}

# Reports expected daily from every district, mapped to a function that returns their usable rows.
DAILY_REPORTS = {
    "lane_reports": lambda reports: parse_lanes(reports).rows,
    "location_summary": lambda lines: parse_summary(lines).rows,
    "officer_workbooks": answered_workbooks,
}

RECORD_COUNT_THRESHOLD = 5
DEPLOYMENT_WINDOW = DateWindow(date(2023, 11, 15), date(2024, 2, 10))


def profile_primary_key(lines: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Return one row of duplicate and null counts for the candidate primary key ``key``."""
    key_names = [f"key_{index}" for index in range(len(key))]
    key_counts = (
        lines.groupBy(
            "line_id", *(expr.alias(name) for expr, name in zip(key, key_names))
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_names)
        .agg(F.count("*").alias("lines"), F.sum("copies").alias("rows"))
    )
    has_key = all_not_null(*key_names)
    return key_counts.agg(
        sum_or_zero("rows").alias("total_rows"),
        sum_or_zero(F.col("rows") - F.col("lines")).alias("repeated_rows"),
        sum_or_zero("lines", where=~has_key).alias("null_key_lines"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("lines") > 1)).alias("repeated_keys"),
        F.coalesce(F.max(F.when(has_key, F.col("lines"))), F.lit(0)).alias(
            "max_lines_per_key"
        ),
    )


def count_breaches(df: DataFrame, rules: Mapping[tuple[str, str], Column]) -> DataFrame:
    """Count the rows that breach each ``(column, rule)``, after deduplicating redelivered rows."""
    flags = {
        f"breach_{index}": condition for index, condition in enumerate(rules.values())
    }
    flagged = drop_redelivered_rows(
        df, df.columns[0], *(f.alias(name) for name, f in flags.items())
    )
    findings = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("checked"),
            F.count_if(flag).alias("breaches"),
        )
        for (column, rule), flag in zip(rules, flags)
    )
    return flagged.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def check_download_dates(
    csv_reports: DataFrame, report: downloads.CsvReport
) -> DataFrame:
    """Return record counts and a ``passed`` flag for each download of a dated report."""
    files = downloads.with_header(csv_reports, report)
    record_date = F.to_date(report.read_date(downloads.get_field(report.heading)))
    records = downloads.split_records(files.filter("succeeded")).withColumn(
        "day", record_date
    )

    is_well_formed = downloads.matches_header_width()
    record_date = F.col("day")
    is_outside_window = (record_date < F.col("start_date")) | (
        record_date > F.col("end_date")
    )
    counts = records.groupBy("file_id").agg(
        F.count_if(is_well_formed).alias("records"),
        F.count_if(~is_well_formed).alias("malformed"),
        F.count_if(is_well_formed & record_date.isNull()).alias("unreadable_dates"),
        F.count_if(is_well_formed & is_outside_window).alias("outside_window"),
    )
    error_count = (
        F.col("malformed") + F.col("unreadable_dates") + F.col("outside_window")
    )
    return (
        csv_reports.filter(F.col("report") == report.name)
        .select("file_id", "report")
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumn(
            "passed", (F.col("records") > RECORD_COUNT_THRESHOLD) & (error_count == 0)
        )
    )


def duplicate_key_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile the landing tables for duplicates and nulls in their target tables' primary keys."""
    primary_keys = {
        "amber_rejects": [F.col("event_number")],
        "vehicle_passes": [F.col("location_code"), F.col("ddate")],
        "ledger_lines": [cleaned("journal_entry_no"), cleaned("account_no")],
    }
    return union_all(
        _with_table_name(
            profile_primary_key(read_landing_table(spark, landing_dir, table), key),
            table,
        )
        for table, key in primary_keys.items()
    )


def required_and_range_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count raw values that would breach a not-null or decimal-precision constraint on load."""
    range_checks = {
        "amber_rejects": {
            "amber_time": _overflows_decimal("amber_time", AMBER_TIME_TYPE)
        },
        "geocode_candidates": {
            axis: _overflows_decimal(axis, COORDINATE_TYPE) for axis in "xy"
        },
        "ledger_lines": {"amount": accounting_amount("amount").isNull()},
    }

    def audit_table(table: str) -> DataFrame:
        df = read_landing_table(spark, landing_dir, table)
        rules = {
            (name, "range"): check
            for name, check in range_checks.get(table, {}).items()
        }
        for name, dtype in df.dtypes:
            if name in REQUIRED_COLUMNS.get(table, ()):
                rules[name, "required"] = F.isnull(
                    cleaned(name) if dtype == "string" else name
                )
        return _with_table_name(count_breaches(df, rules), table)

    return union_all(map(audit_table, REQUIRED_COLUMNS | range_checks))


def report_window_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check that each dated CSV download has enough records, all within the requested window."""
    csv_reports = read_landing_table(spark, landing_dir, "csv_reports")
    dated_reports = (downloads.QUEUE_SUMMARY, downloads.SELF_TEST)
    return union_all(
        check_download_dates(csv_reports, report) for report in dated_reports
    )


def unknown_review_statuses(
    spark: SparkSession, landing_dir: str, accepted: Sequence[str] = REVIEW_STATUSES
) -> DataFrame:
    """Return statuses not in ``accepted``, with review and location counts and first-seen time."""
    reviews = read_landing_table(spark, landing_dir, "review_details")
    unknown = reviews.withColumn(
        "review_status", empty_if_null(trimmed("review_status"))
    ).filter(~F.col("review_status").isin(*accepted))
    group_cols = ("cam_type", "review_status")
    return (
        drop_redelivered_rows(
            unknown, "review_id", *group_cols, "location_code", "reviewed_at"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("location_code").alias("locations"),
            F.min("reviewed_at").alias("first_seen"),
        )
    )


def missing_deployment_months(
    spark: SparkSession, landing_dir: str, window: DateWindow = DEPLOYMENT_WINDOW
) -> DataFrame:
    """Return months in ``window`` with no captured deployment table, per district and type."""
    pages = read_landing_table(spark, landing_dir, "site_pages")
    days = window.days()
    months = F.explode(month_range(F.lit(days[0]), F.lit(days[-1])))
    expected = (
        pages.select("client_code", "cam_type")
        .distinct()
        .withColumn("page_month", months)
    )
    captured = (
        pages.filter(F.col("layout") == "deployments")
        .groupBy(
            "client_code",
            "cam_type",
            truncate_to_month("page_month").alias("page_month"),
        )
        .agg(
            F.count("*").alias("captures"),
            F.count(extract_deployment_table()).alias("tables"),
        )
    )
    return (
        expected.join(captured, expected.columns, "left")
        .fillna(0)
        .filter(F.col("tables") == 0)
        .select(
            "client_code",
            "cam_type",
            F.year("page_month").alias("year"),
            F.month("page_month").alias("month"),
            "captures",
        )
    )


def missing_daily_downloads(
    spark: SparkSession, landing_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Return the daily downloads that are missing or have no usable rows and need refetching.

    A table treats a day as loaded once any district has delivered it, which hides these gaps. Each
    district is expected to deliver every report it has ever delivered, with one summary per
    ``cam_type``. The ``problem`` column is either ``never fetched`` or ``unusable``.
    """
    days = window.days()
    all_dates = F.sequence(F.lit(days[0]), F.lit(days[-1]))
    key_cols = ["client_code", "cam_type"]

    def find_gaps(source: str) -> DataFrame:
        raw_df = read_landing_table(spark, landing_dir, source)
        if "cam_type" not in raw_df.columns:
            raw_df = raw_df.withColumn("cam_type", F.lit(None).cast("string"))
        usable = DAILY_REPORTS[source](
            raw_df.filter(window.contains(F.col("report_date")))
        )
        seen = union_all(
            [usable.select(*key_cols, "date"), raw_df.select(*key_cols, "report_date")]
        )
        delivered = seen.groupBy(*key_cols).agg(
            F.collect_set("date").alias("usable"),
            F.collect_set("report_date").alias("fetched"),
        )
        missing = delivered.withColumn(
            "date", F.explode(F.array_except(all_dates, "usable"))
        )
        was_fetched = F.array_contains("fetched", F.col("date"))
        problem = F.when(was_fetched, "unusable").otherwise("never fetched")
        return _with_table_name(
            missing.select(*key_cols, "date", problem.alias("problem")), source
        )

    return union_all(map(find_gaps, DAILY_REPORTS))


def lane_totals_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return lane report lines whose reported totals differ from the sum of their components."""
    checks = (
        F.struct(
            F.lit(total_col).alias("rule"),
            "date",
            "location_code",
            F.col(total_col).alias("printed"),
            sum(map(F.zeroifnull, component_cols)).alias("computed"),
        )
        for total_col, component_cols in LANE_TOTALS.items()
    )
    lanes = parse_lanes(read_landing_table(spark, landing_dir, "lane_reports")).rows
    checked = lanes.select("file_id", "line_no", F.inline(F.array(*checks)))
    return checked.filter(F.col("printed") != F.col("computed"))


def summary_total_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return daily summaries whose total is missing or differs from the sum of the camera lines."""
    download_key = ("client_code", "cam_type", "report_date", "fetched_at")
    lines = drop_redelivered_rows(
        read_landing_table(spark, landing_dir, "location_summary"),
        "line_id",
        *download_key,
        F.col("locations").eqNullSafe(ALL_LOCATIONS_LABEL).alias("is_total"),
        "detail_count",
    )
    return (
        lines.groupBy(*download_key)
        .agg(
            F.sum(F.when(F.col("is_total"), F.col("detail_count"))).alias("printed"),
            sum_or_zero("detail_count", where=~F.col("is_total")).alias("computed"),
        )
        .withColumn("difference", F.col("printed") - F.col("computed"))
        .filter(~F.col("difference").eqNullSafe(0))
    )


def ledger_collapsed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the amount dropped from the financial table for keys with multiple transactions."""
    versions = parse_programme_ledger(
        read_landing_table(spark, landing_dir, "ledger_lines")
    ).rows
    normalized = versions.withColumn("trx_no", empty_if_null("trx_no"))
    lost_amount = F.col("full_amount") - F.col("stored_amount")
    return (
        latest_per_key(normalized, [*ENTRY_KEY, "trx_no"], LINE_VERSION)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("full_amount"),
            F.max_by("amount", F.struct(*LINE_VERSION)).alias("stored_amount"),
        )
        .filter(F.col("transactions") > 1)
        .withColumn("lost_amount", lost_amount.cast(AMOUNT_SUM_TYPE))
    )


def _overflows_decimal(column: str, decimal_type: str) -> Column:
    return F.isnotnull(column) & F.col(column).try_cast(decimal_type).isNull()


def _with_table_name(findings: DataFrame, table: str) -> DataFrame:
    return findings.select(F.lit(table).alias("table_name"), "*")
