"""Parse daily counts by outcome for red-light and over-height cameras."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.text import leading_code, lookup_in_map
from lanetally.operators.rows import latest_per_key
from lanetally.operators.screening import ValidationResult, validate_lines
from lanetally.operators.selection import location_filter, site_type_filter
from lanetally.period import ALL_DATES, DateWindow
from lanetally.programme import (
    ALL_LOCATIONS,
    ALL_LOCATIONS_LABEL,
    ALL_TYPES,
    UNKNOWN_CATEGORY,
)
from lanetally.sources.landing import LINE_VERSION, read_landing_table

# Maps the site's category labels to violation categories.
CATEGORY_LABELS = {
    "1- In Process": 1,
    "2- Vendor/City Non Violations": 2,
    "3- Vendor/City Rejects(Controllable)": 3,
    "4- Vendor/City Rejects(Uncontrollable)": 4,
    "5- Violations Mailed": 5,
}
COUNT_KEY = ("date", "location_code", "violation_cat", "details")


def parse_summary(lines: DataFrame) -> ValidationResult:
    """Parse all versions of each camera's counts, excluding the reports' total lines.

    A line with an unknown label is kept in the Unknown category and also reported as a reject,
    so that a renamed label is surfaced without failing the load.
    """
    location_code = leading_code("locations")
    category = lookup_in_map(F.col("category_label"), CATEGORY_LABELS)
    validated = validate_lines(
        lines.filter(~F.col("locations").eqNullSafe(ALL_LOCATIONS_LABEL)),
        "location_summary",
        {
            "no location code": F.col("locations").rlike("^0*+[1-9]"),
            "no description": F.col("description").isNotNull(),
            "no count": F.col("detail_count").isNotNull(),
        },
        day=F.col("report_date"),
        expect={"unknown category label": category.isNotNull()},
    )
    return validated.select(
        F.col("report_date").alias("date"),
        location_code.alias("location_code"),
        F.coalesce(category, F.lit(UNKNOWN_CATEGORY)).alias("violation_cat"),
        F.col("description").alias("details"),
        F.col("detail_count").cast("bigint").alias("count"),
        "cam_type",
        "client_code",
        *LINE_VERSION,
    )


def location_summary_counts(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    location: str = ALL_LOCATIONS,
    cam_type: str = ALL_TYPES,
) -> DataFrame:
    """Return the latest count per day, camera and outcome. Restated counts replace earlier ones."""
    lines = read_landing_table(spark, landing_dir, "location_summary").filter(
        site_type_filter(cam_type)
    )
    filtered_counts = parse_summary(lines).rows.filter(
        window.contains(F.col("date")) & location_filter(location)
    )
    return latest_per_key(filtered_counts, COUNT_KEY, LINE_VERSION).drop(
        "client_code", *LINE_VERSION
    )
