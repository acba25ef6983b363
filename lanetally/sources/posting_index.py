"""A data-skipping index of the posting dates in each ledger file in the landing zone.

Ledger dates are strings, so Parquet statistics cannot prune on them, and a collector that writes
the table directly does not partition it by date. The index stores distinct dates rather than a
min/max range, because a single re-posted old line would widen the range to the entire history.

Each entry is one row for one version of one file, and unindexed files are always read. A stale or
partially written index, or a duplicate entry, therefore affects performance but never correctness.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder, escape_glob_path
from lanetally.functions.dates import posting_date
from lanetally.operators.rows import empty_dataframe
from lanetally.operators.selection import on_due_days
from lanetally.period import DateWindow

_FILE_KEY_COLUMNS = ["file_key", "version"]
# ``undated_until`` is the latest fetch date of any line with an unparseable posting date.
_SCHEMA = "file_key bigint, version bigint, days array<date>, undated_until date"


class PostingIndex:
    """The posting date index at ``path``. Files are identified by ``file_key`` and ``version``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_dataframe(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(
            escape_glob_path(self._folder.path)
        )

    def add(self, lines: DataFrame) -> None:
        """Index a batch of files, given all of their ``lines``. Only two data columns are read."""
        day = F.col("day")
        fetch_date = F.coalesce(F.to_date("fetched_at"), F.lit(date.max))
        raw_dates = lines.groupBy(*_FILE_KEY_COLUMNS, "ledger_posting_date").agg(
            F.max(fetch_date).alias("fetched")
        )
        by_file = raw_dates.withColumn(
            "day", posting_date("ledger_posting_date")
        ).groupBy(*_FILE_KEY_COLUMNS)
        entries = by_file.agg(
            F.sort_array(F.collect_set(day)).alias("days"),
            F.max(F.when(day.isNull(), F.col("fetched"))).alias("undated_until"),
        )
        entries.hint("rebalance").write.mode("append").parquet(self._folder.path)

    def lacking(self, files: DataFrame) -> list[int]:
        """Return the keys of the ``files`` that are not indexed."""
        return _keys(files.join(self.read(), _FILE_KEY_COLUMNS, "left_anti"))

    def needed(
        self, files: DataFrame, window: DateWindow, done: Collection[date]
    ) -> list[int]:
        """Return the keys of the ``files`` that may contain a date in ``window`` that is not in
        ``done``, or an undated line fetched on or after the start of the window."""
        entries = self.read().withColumn("day", F.explode_outer("days"))
        undated_until = F.col("undated_until")
        has_recent_undated = undated_until.isNotNull() & DateWindow(
            window.start
        ).contains(undated_until)
        is_due = (
            F.isnotnull("day") & on_due_days("day", window, done)
        ) | has_recent_undated
        skippable_files = (
            entries.groupBy(*_FILE_KEY_COLUMNS)
            .agg(F.count_if(is_due).alias("due"))
            .filter("due = 0")
        )
        return _keys(files.join(skippable_files, _FILE_KEY_COLUMNS, "left_anti"))


def _keys(files: DataFrame) -> list[int]:
    return [key for (key,) in files.select("file_key").collect()]
