"""Red-light events rejected because of the signal's amber time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.operators.rows import union_all, drop_redelivered_rows
from lanetally.operators.screening import ValidationResult, validate_lines
from lanetally.operators.selection import numeric_location_filter
from lanetally.period import REPORTING_WINDOW, DateWindow
from lanetally.programme import ALL_LOCATIONS
from lanetally.sources.landing import LINE_VERSION, read_landing_table

AMBER_TIME_TYPE = "decimal(5,3)"


def parse_amber_rejects(lines: DataFrame) -> ValidationResult:
    """Parse all valid versions of each event, rounding the amber time to milliseconds."""
    amber_time = F.col("amber_time").try_cast(AMBER_TIME_TYPE)
    validated = validate_lines(
        lines,
        "amber_rejects",
        {
            "no event number": F.col("event_number").isNotNull(),
            "no deployment number": F.col("deployment_no").isNotNull(),
            "no date": F.col("vio_date").isNotNull(),
            "no amber time": F.col("amber_time").isNotNull(),
            "amber time out of range": amber_time.isNotNull(),
        },
        day=F.col("vio_date"),
    )
    return validated.select(
        "event_number",
        F.col("location_code").cast("string"),
        "deployment_no",
        F.col("vio_date").alias("violation_date"),
        amber_time.alias("amber_time"),
        "amber_reject_code",
        *LINE_VERSION,
    )


def filter_amber_lines(
    lines: DataFrame, window: DateWindow, location: str = ALL_LOCATIONS
) -> DataFrame:
    """Filter raw lines by date window and location, keeping corrections and skipping validation."""
    filtered_df = lines.filter(
        window.contains(F.to_date("vio_date")) & numeric_location_filter(location)
    )
    return drop_redelivered_rows(
        filtered_df,
        "line_id",
        "event_number",
        "location_code",
        "deployment_no",
        "vio_date",
        F.nanvl("amber_time", F.lit(None)).alias("amber_time"),
        "amber_reject_code",
    )


def amber_report_for_location(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = REPORTING_WINDOW,
    locations: Sequence[str] = (ALL_LOCATIONS, "1001", "NOWHERE"),
) -> DataFrame:
    """Build the amber-time report for each requested location. Unknown locations return no rows."""
    lines = read_landing_table(spark, landing_dir, "amber_rejects")
    return union_all(
        filter_amber_lines(lines, window, location).select(
            F.lit(location).alias("request"), "*"
        )
        for location in locations
    )
