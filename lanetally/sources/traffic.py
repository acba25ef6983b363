"""Parse vehicle counts from the speed portal's wide-format sheets and the red-light site's rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import format_date
from lanetally.functions.numbers import truncated_number
from lanetally.functions.text import is_not_blank, trimmed
from lanetally.operators.rows import latest_per_key, with_column_evaluated_once
from lanetally.operators.screening import ValidationResult, validate_lines
from lanetally.operators.selection import numeric_location_filter
from lanetally.period import ALL_DATES, REPORTING_WINDOW, DateWindow
from lanetally.programme import ALL_LOCATIONS
from lanetally.quarantine import quarantine_rejects
from lanetally.sources.landing import FILE_VERSION, LINE_VERSION, read_landing_table
from lanetally.sources.sheets import cell, parse_data_lines

# The code, description, first event and last event columns precede the day columns.
_FIXED_CELL_COUNT = 4


def parse_traffic_sheets(sheets: DataFrame) -> ValidationResult:
    """Unpivot each sheet into one row per parseable daily count.

    A cell's date is derived from its position and the sheet's date range rather than from the
    header, so a single query plan handles sheets of any width.
    """
    num_days = F.datediff("end_date", "start_date") + 1
    lines = parse_data_lines(
        sheets.filter(num_days > 0),
        "traffic_sheets",
        "body",
        preamble=3,
        width=num_days + _FIXED_CELL_COUNT,
        require={"no location code": is_not_blank(cell(0))},
    )
    day_cells = F.slice("cells", _FIXED_CELL_COUNT + 1, F.array_size("cells"))
    cameras = lines.rows.withColumns(
        {"location_code": trimmed(cell(0)), "description": trimmed(cell(1))}
    )
    cells = cameras.select("*", F.posexplode(day_cells).alias("offset", "day_cell"))
    counts = with_column_evaluated_once(
        cells, "count", truncated_number("day_cell")
    ).select(
        "file_id",
        "line_no",
        F.date_add("start_date", F.col("offset")).alias("date"),
        "location_code",
        "count",
        "fetched_at",
        "description",
    )
    return lines.with_rows(counts.filter(F.col("count").isNotNull()))


def parse_vehicle_passes(lines: DataFrame) -> ValidationResult:
    """Map red-light counts to the traffic table schema. Zero and negative counts are kept."""
    validated = validate_lines(
        lines,
        "vehicle_passes",
        {
            "no location code": F.col("location_code").isNotNull(),
            "no date": F.col("ddate").isNotNull(),
            "no count": F.col("veh_pass").isNotNull(),
        },
        day=F.col("ddate"),
    )
    return validated.select(
        F.col("location_code").cast("string"),
        F.col("ddate").alias("date"),
        F.col("veh_pass").cast("bigint").alias("count"),
        *LINE_VERSION,
    )


def traffic_sheet_cells(
    spark: SparkSession, landing_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Unpivot all traffic sheets to camera, day and count, quarantining malformed lines."""
    cells = parse_traffic_sheets(
        read_landing_table(spark, landing_dir, "traffic_sheets")
    )
    return quarantine_rejects(cells, quarantine_dir).drop("description")


def speed_traffic_sheet(
    spark: SparkSession, landing_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Rebuild the portal's sheet for any window from all downloads, pivoted to one column per day.

    Each cell comes from the latest download. The first and last event are the earliest and latest
    dates in the window on which the camera counted a vehicle.
    """
    sheets = read_landing_table(spark, landing_dir, "traffic_sheets")
    sheets = sheets.filter(window.overlaps(F.col("start_date"), F.col("end_date")))
    cells = parse_traffic_sheets(sheets).rows.filter(window.contains(F.col("date")))
    active_date = F.when(F.col("count") > 0, F.col("date"))
    # The list is bounded: at most one entry per day in the window.
    daily_counts = F.collect_list(F.struct(format_date("date"), "count"))
    cameras = (
        latest_per_key(cells, ["location_code", "date"], [*FILE_VERSION, "line_no"])
        .groupBy("location_code")
        .agg(
            F.max_by("description", "date").alias("description"),
            F.min(active_date).alias("first_event"),
            F.max(active_date).alias("last_event"),
            F.map_from_entries(daily_counts).alias("days"),
        )
    )
    date_columns = (f"{day:%m/%d/%Y}" for day in window.days())
    return cameras.selectExpr(
        "* EXCEPT (days)", *(f"days['{day}'] AS `{day}`" for day in date_columns)
    )


def traffic_counts_by_location(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    location: str = ALL_LOCATIONS,
) -> DataFrame:
    """Return the latest daily vehicle counts for one or all red-light camera locations."""
    lines = read_landing_table(spark, landing_dir, "vehicle_passes")
    filtered_lines = lines.filter(
        window.contains(F.col("ddate")) & numeric_location_filter(location)
    )
    count_versions = parse_vehicle_passes(filtered_lines).rows
    return latest_per_key(count_versions, ["location_code", "date"], LINE_VERSION).drop(
        "line_id"
    )
