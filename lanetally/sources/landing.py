"""The landing zone, where a collector writes each type of download to its own Parquet table.

Reports can arrive late and be re-fetched with updated values, so the latest version is determined
by ``fetched_at``, with the id in the first column as the tiebreaker.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.functions.dates import posting_date
from lanetally.operators.rows import empty_dataframe
from lanetally.operators.selection import file_key, file_filter
from lanetally.operators.sizing import repartition_for_write, repartition_small_scan
from lanetally.period import DateWindow
from lanetally.sources.posting_index import PostingIndex

LEDGER_COLUMNS = (
    "journal_entry_no",
    "ledger_posting_date",
    "account_no",
    "legacy_account_no",
    "amount",
    "source_journal",
    "trx_reference",
    "trx_description",
    "user_who_posted",
    "trx_no",
    "vendor_id_or_customer_id",
    "vendor_or_customer_name",
    "document_no",
    "trx_source",
    "account_description",
    "account_type",
    "agency_or_category",
)

_LINE_METADATA_DDL = "line_id bigint, fetched_at timestamp_ntz"
_FILE_METADATA_DDL = "file_id bigint, fetched_at timestamp_ntz, client_code string"

SCHEMAS = {
    "lane_reports": f"{_FILE_METADATA_DDL}, report_date date, body string",
    "traffic_sheets": f"{_FILE_METADATA_DDL}, start_date date, end_date date, body string",
    "officer_workbooks": f"{_FILE_METADATA_DDL}, report_date date, actions_sheet string, reasons_sheet string",
    "report_definitions": f"{_FILE_METADATA_DDL}, report_name string, body string",
    "review_details": (
        "review_id bigint, event_number bigint, cam_type string, location_code bigint, "
        "vio_date string, reviewed_at timestamp_ntz, queue string, review_status string, "
        "disapproved int, approved int, stage string, movement string, plate_state string"
    ),
    "amber_rejects": (
        f"{_LINE_METADATA_DDL}, location_code bigint, deployment_no bigint, vio_date timestamp_ntz, "
        "amber_time double, amber_reject_code string, event_number bigint"
    ),
    "vehicle_passes": f"{_LINE_METADATA_DDL}, location_code bigint, ddate date, veh_pass int",
    "location_summary": (
        f"{_LINE_METADATA_DDL}, client_code string, cam_type string, report_date date, locations string, "
        "category_label string, description string, detail_count int"
    ),
    "csv_reports": (
        f"{_FILE_METADATA_DDL}, report string, cam_type string, start_date date, end_date date, body string"
    ),
    "site_pages": (
        "page_id bigint, fetched_at timestamp_ntz, client_code string, cam_type string, "
        "layout string, page_month date, url string, html string"
    ),
    # Ledger columns are all strings to preserve leading zeros and accounting notation.
    "ledger_lines": ", ".join(
        (_LINE_METADATA_DDL, *(f"{name} string" for name in LEDGER_COLUMNS))
    ),
    "geocode_candidates": (
        "candidate_id bigint, address string, candidate_rank int, score double, x double, y double"
    ),
}

# Tables by source system. Any source system can be unavailable for a run.
PROVIDERS = {
    "speed_portal": (
        "lane_reports",
        "traffic_sheets",
        "officer_workbooks",
        "report_definitions",
    ),
    "camera_site": (
        "review_details",
        "amber_rejects",
        "vehicle_passes",
        "location_summary",
        "csv_reports",
        "site_pages",
    ),
    "ledger": ("ledger_lines",),
}

FILE_VERSION = ("fetched_at", "file_id")
LINE_VERSION = ("fetched_at", "line_id")
PAGE_VERSION = ("fetched_at", "page_id")

_EXPENSIVE_TO_PARSE_TABLES = ("lane_reports", "traffic_sheets", "ledger_lines")

# By default, a file stream ignores files more than a week older than the latest one it has seen,
# which would skip backfilled files that are moved in.
UNLIMITED_FILE_AGE = "36500d"

# Date columns that loads filter on. Each table is sorted by the first one in its schema from this list.
_DATE_COLUMNS = ("report_date", "start_date", "ddate", "vio_date", "fetched_at")


@dataclass(frozen=True)
class LandingZone:
    """The landing tables under ``root``, optionally filtered by provider or fetch time."""

    spark: SparkSession
    root: str
    unavailable: frozenset[str] = frozenset()
    since: date | None = None
    until: date | None = None
    sorting_tasks: int | None = None

    def without(self, *providers: str) -> LandingZone:
        """Return a copy that treats the tables of ``providers`` as empty and never reads them."""
        if unknown := set(providers) - set(PROVIDERS):
            raise ValueError(
                f"Unknown providers {sorted(unknown)}; known are {list(PROVIDERS)}"
            )
        tables = {table for provider in providers for table in PROVIDERS[provider]}
        return replace(self, unavailable=self.unavailable | tables)

    def without_absent(self) -> LandingZone:
        """Return a copy that treats missing tables as empty and never reads them."""
        missing_tables = {
            table
            for table in SCHEMAS
            if not Folder(self.spark, self.path(table)).exists()
        }
        return replace(self, unavailable=self.unavailable | missing_tables)

    def fetched_before(self, cutoff: date) -> LandingZone:
        """Return a copy limited to rows fetched before ``cutoff``, a date or naive datetime."""
        return replace(self, until=cutoff)

    def fetched_since(self, cutoff: date | None) -> LandingZone:
        """Return a copy limited to rows fetched at or after ``cutoff``; None removes the limit."""
        return replace(self, since=cutoff)

    def has(self, table: str) -> bool:
        return table not in self.unavailable

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str, files: Column | None = None) -> DataFrame:
        """Read a table, optionally filtered by ``files``, a predicate on the file ``_metadata``."""
        if not self.has(table):
            return empty_dataframe(self.spark, SCHEMAS[table])
        df = self._scan(table)
        if files is not None:
            df = df.filter(files)
        return self._in_time(
            repartition_small_scan(df) if table in _EXPENSIVE_TO_PARSE_TABLES else df
        )

    def read_days(
        self, table: str, window: DateWindow, done: Collection[date] = ()
    ) -> DataFrame:
        """Like ``read``, but prune ledger files that only hold dates outside ``window`` or in
        ``done``, based on the partitions from ``write`` and the index from ``index_ledger``.
        Undated rows are kept if they were fetched on or after the start of the window.
        """
        if table != "ledger_lines":
            return self.read(table)
        partition_path = F.substring_index("_metadata.file_path", "/", -2)
        day = F.substring(partition_path, len("posted=") + 1, len("2024-01-31"))
        is_date_partition = partition_path.startswith("posted=") & ~day.startswith("_")
        is_in_window = (day >= str(window.start or date.min)) & (
            day <= str(window.end or date.max)
        )
        is_loaded = day.isin(
            [str(loaded_date) for loaded_date in done if loaded_date in window]
        )
        predicate = ~is_date_partition | (is_in_window & ~is_loaded)
        index = self.posting_index()
        if self.has(table) and index.exists():
            predicate &= file_filter(index.needed(self.files(table), window, done))
        return self.read(table, predicate)

    def posting_index(self) -> PostingIndex:
        return PostingIndex(self.spark, f"{self.root}/posting_index")

    def index_ledger(self, files_per_batch: int = 25_000) -> int:
        """Index the posting dates of new and rewritten ledger files and return the file count."""
        table = "ledger_lines"
        index = self.posting_index()
        unindexed_keys = index.lacking(self.files(table)) if self.has(table) else []
        version = F.xxhash64("_metadata.file_size", "_metadata.file_modification_time")
        for batch_keys in batched(unindexed_keys, files_per_batch):
            lines = self._scan(table).filter(file_filter(batch_keys))
            index.add(lines.withColumns({"file_key": file_key(), "version": version}))
        return len(unindexed_keys)

    def write(self, table: str, df: DataFrame, path: str) -> None:
        """Write rows of ``table`` in a layout that enables data skipping by date.

        Rows are sorted so that reads can use Parquet statistics; ``sorting_tasks`` sets the number
        of range partitions for large writes. Ledger dates are strings, so the ledger is partitioned
        by posting date instead.
        """
        if table == "ledger_lines":
            dated_df = df.withColumn("posted", posting_date("ledger_posting_date"))
            repartition_for_write(dated_df, "posted").write.partitionBy(
                "posted"
            ).parquet(path)
        else:
            date_column = next(name for name in _DATE_COLUMNS if name in df.columns)
            sort_columns = date_column, df.columns[0]
            if num_partitions := self.sorting_tasks:
                df = df.repartitionByRange(
                    num_partitions, *sort_columns
                ).sortWithinPartitions(*sort_columns)
            else:
                df = df.orderBy(*sort_columns)
            df.write.parquet(path)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files in arrival order. The table must be a directory."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(maxFileAge=UNLIMITED_FILE_AGE, **self._lookup(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._in_time(reader.parquet(self.path(table)))

    def files(self, *tables: str) -> DataFrame:
        """List the files of ``tables`` by ``file_key`` and a ``version`` that changes on rewrite."""
        paths = [self.path(table) for table in tables if self.has(table)]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        version = F.xxhash64("length", "modificationTime")
        return files.select(file_key().alias("file_key"), version.alias("version"))

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint that changes whenever reading ``tables`` may return different rows.
        Files are only listed, not read."""
        paths = [self.path(table) for table in tables if self.has(table)]
        if not paths:
            return ""
        (digest,) = (
            self.files(*tables)
            .select(F.bit_xor(F.xxhash64("file_key", "version")))
            .head()
        )
        return f"{digest} of {paths} from {self.since} until {self.until}"

    def _scan(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[table]).options(**self._lookup(table))
        return reader.parquet(self.path(table))

    def _lookup(self, table: str) -> dict[str, bool]:
        """Return reader options that recurse into batch directories, unless the collector has
        already partitioned the table."""
        return {
            "recursiveFileLookup": not Folder(self.spark, self.path(table)).matching(
                "*=*"
            )
        }

    def _in_time(self, df: DataFrame) -> DataFrame:
        if "fetched_at" not in df.columns:
            return df
        if self.since:
            df = df.filter(
                F.col("fetched_at") >= F.lit(str(self.since)).cast("timestamp_ntz")
            )
        if self.until:
            df = df.filter(
                F.col("fetched_at") < F.lit(str(self.until)).cast("timestamp_ntz")
            )
        return df


def get_landing_columns(table: str) -> list[str]:
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]


def read_landing_table(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read a full landing table with its declared schema."""
    return LandingZone(spark, landing_dir).read(table)
