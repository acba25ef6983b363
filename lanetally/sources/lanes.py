"""Parse and aggregate the daily per-lane speed camera reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import numeric_time
from lanetally.functions.numbers import sum_or_zero, whole_number
from lanetally.functions.text import cleaned, is_not_blank
from lanetally.operators.rows import latest_per_key
from lanetally.operators.screening import ValidationResult
from lanetally.period import ALL_DATES, DateWindow
from lanetally.quarantine import quarantine_rejects
from lanetally.sources.landing import FILE_VERSION, read_landing_table
from lanetally.sources.sheets import cell, parse_data_lines

# Per-lane measures, in report column order.
MEASURES = (
    "vehicle_count",
    "event_count",
    "total_rejects",
    "non_events",
    "controllable",
    "uncontrollable",
    "pd_non_events",
    "pd_controllable",
    "pd_uncontrollable",
    "events_in_workflow",
    "total_docs_issued",
    "citations_issued",
    "nov_issued",
    "warning_issued",
)

# Maps each event outcome measure to its column header and violation category.
OUTCOMES = {
    "events_in_workflow": ("Events still in WF", 1),
    "non_events": ("Non Events", 2),
    "pd_non_events": ("PD Non Events", 2),
    "controllable": ("Controllable", 3),
    "pd_controllable": ("PD Controllable", 3),
    "uncontrollable": ("Uncontrollable", 4),
    "pd_uncontrollable": ("PD Uncontrollable", 4),
    "citations_issued": ("Citations Issued", 5),
    "nov_issued": ("Nov Issued", 5),
    "warning_issued": ("Warning Issued", 5),
}

_COLUMN_PARSERS = {
    "location_code": cleaned,
    "location_description": cleaned,
    "lane": whole_number,
    **dict.fromkeys(MEASURES, whole_number),
    "last_violation": numeric_time,
}


def parse_lanes(reports: DataFrame, require_code: bool = False) -> ValidationResult:
    """Parse each lane line into a typed row with its file metadata. Unparseable cells become null."""
    lines = parse_data_lines(
        reports,
        "lane_reports",
        "body",
        preamble=2,
        width=len(_COLUMN_PARSERS),
        day=F.col("report_date"),
        require={"no location code": is_not_blank(cell(0))} if require_code else None,
    )
    return lines.select(
        "file_id",
        "line_no",
        *reports.drop("file_id", "report_date", "body").columns,
        F.col("report_date").alias("date"),
        *(
            parse(cell(index)).alias(name)
            for index, (name, parse) in enumerate(_COLUMN_PARSERS.items())
        ),
    )


def sum_lanes(lanes: DataFrame) -> DataFrame:
    """Sum lane measures per camera within each file, never across downloads."""
    description_line_no = F.when(
        F.col("location_description").isNotNull(), F.col("line_no")
    )
    return lanes.groupBy("date", "location_code", *FILE_VERSION).agg(
        F.min_by("location_description", description_line_no).alias(
            "location_description"
        ),
        *(sum_or_zero(measure).alias(measure) for measure in MEASURES),
    )


def get_latest_camera_totals_with_source(lanes: DataFrame) -> DataFrame:
    """Return totals per camera and day from the latest file that contains the camera."""
    return latest_per_key(sum_lanes(lanes), ["date", "location_code"], FILE_VERSION)


def get_latest_camera_totals(lanes: DataFrame) -> DataFrame:
    """Return ``get_latest_camera_totals_with_source`` without the source file columns."""
    return get_latest_camera_totals_with_source(lanes).drop(*FILE_VERSION)


def unpivot_outcomes(totals: DataFrame) -> DataFrame:
    """Unpivot the measures into one row per outcome, including zero counts."""
    outcomes = (
        F.struct(
            F.lit(category).alias("violation_cat"),
            F.lit(header).alias("details"),
            F.col(measure).alias("count"),
        )
        for measure, (header, category) in OUTCOMES.items()
    )
    return totals.select("*", F.inline(F.array(*outcomes))).drop(*MEASURES)


def lane_report_rows(
    spark: SparkSession, landing_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return the lane lines of all downloads as typed rows, quarantining malformed lines."""
    lanes = parse_lanes(read_landing_table(spark, landing_dir, "lane_reports"))
    return quarantine_rejects(lanes, quarantine_dir).drop("fetched_at")


def lane_location_rollup(
    spark: SparkSession, landing_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Roll up lanes to one row per speed camera and day."""
    reports = read_landing_table(spark, landing_dir, "lane_reports")
    filtered_reports = reports.filter(window.contains(F.col("report_date")))
    return get_latest_camera_totals(
        parse_lanes(filtered_reports, require_code=True).rows
    )
