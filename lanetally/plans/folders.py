"""Load folders of raw files into Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.functions.numbers import sum_or_zero
from lanetally.functions.text import cleaned
from lanetally.period import ALL_DATES, DateWindow
from lanetally.scratch import cached, released_afterwards
from lanetally.sources.folders import open_folder, read_csv_folder, screen_csv_records
from lanetally.sources.landing import LEDGER_COLUMNS, SCHEMAS
from lanetally.sources.lanes import MEASURES, parse_lanes
from lanetally.sources.raw_reports import screen_report_paths
from lanetally.store.schema import Field, Table
from lanetally.store.tables import Store, StoredTable

LEDGER_LINES = Table(
    "ledger_lines",
    (
        Field("line_id", "bigint"),
        Field("fetched_at", "timestamp_ntz"),
        *(Field(name, "string") for name in LEDGER_COLUMNS),
    ),
    key=("line_id",),
)

LANE_ROWS = Table(
    "lane_rows",
    (
        Field("file_id", "bigint"),
        Field("line_no", "int"),
        Field("date", "date"),
        Field("location_code", "string"),
        Field("location_description", "string"),
        *(Field(name, "bigint") for name in ("lane", *MEASURES)),
        Field("last_violation", "timestamp_ntz"),
    ),
    key=("date", "file_id", "line_no"),
    dated_by="date",
)


def load_ledger_folder(folder: str, store: Store) -> StoredTable:
    """Load a folder of ledger CSV exports into ``ledger_lines``, deduplicating by ``line_id``.

    Text columns are trimmed but otherwise unchanged. Malformed records are quarantined.
    """
    table = store.create(LEDGER_LINES)
    with cached(
        read_csv_folder(store.spark, folder, SCHEMAS["ledger_lines"])
    ) as raw_df:
        validated = screen_csv_records(raw_df, "ledger_exports", "line_id")
        cleaned_columns = {name: cleaned(name) for name in LEDGER_COLUMNS}
        table.insert_new(validated.rows.withColumns(cleaned_columns), validated.rejects)
    return table


@released_afterwards()
def load_lane_folders(
    folder: str, store: Store, window: DateWindow = ALL_DATES
) -> StoredTable:
    """Parse the raw lane reports in ``window`` and insert only the new rows into ``lane_rows``."""
    table = store.create(LANE_ROWS)
    # Opening many small files dominates the cost, so cache the contents to read them only once.
    with cached(
        open_folder(store.spark, folder, window).bodies().hint("rebalance")
    ) as files_df:
        validated_files = screen_report_paths(files_df, "lane_reports")
        lanes = parse_lanes(validated_files.rows).after(validated_files)
        table.insert_new(lanes.rows, lanes.rejects)
    return table


def compute_lane_file_totals(lanes_df: DataFrame) -> DataFrame:
    """Compute per-file totals for reconciling a load against the vendor's figures."""
    return lanes_df.groupBy("file_id", "date").agg(
        F.count("*").alias("lanes"),
        F.count_distinct("location_code").alias("locations"),
        sum_or_zero("vehicle_count").alias("vehicles"),
        sum_or_zero("event_count").alias("events"),
    )
