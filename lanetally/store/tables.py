"""Tables with primary keys and atomic commits, stored as plain Parquet.

Spark's partition overwrite is not atomic and cannot empty a partition, and loads need both.
Writes therefore never modify existing files. Each one writes the changed partitions to a new
folder and then commits a small manifest listing the folders that now make up the table::

    traffic_counts/commits/00000002.json
    traffic_counts/data/_write=<id>/date=2024-01-31/part-*.parquet

Files from a run that fails before committing are invisible to readers. A table supports one
writer at a time; a concurrent writer fails on commit instead of overwriting the first.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.operators.rows import latest_per_key, empty_dataframe
from lanetally.operators.selection import covering_range_filter
from lanetally.operators.sizing import repartition_for_write, num_merge_tasks
from lanetally.period import ALL_DATES, DateWindow
from lanetally.quarantine import Quarantine
from lanetally.scratch import cached, new_scratch_path
from lanetally.session import run_concurrently
from lanetally.store.key_index import KeyIndex
from lanetally.store.schema import Table

# Lineage columns of a traced table. The last four define the version order within a key.
LINEAGE_COLUMNS = {
    "_feed": "string",
    "_precedence": "int",
    "_fetched_at": "timestamp_ntz",
    "_record_id": "bigint",
    "_line_no": "int",
}
VERSION_ORDER = ("_precedence", "_fetched_at", "_record_id", "_line_no")

FOLDERS_PER_DAY = 16


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table first. Nothing was changed, so it is safe to retry."""


@dataclass(frozen=True)
class Commit:
    """The manifest of one table snapshot.

    ``loaded`` lists the dates loaded from each feed, even if all its rows for a date have been
    superseded. ``reflects`` is the source version, such as a commit, the table was built from.
    ``key_runs`` lists the runs of the key index, if the index covers all folders.
    """

    number: int
    schema: str
    folders: list[str] = field(default_factory=list)
    loaded: dict[str, list[str]] = field(default_factory=dict)
    reflects: int = 0
    key_runs: list[str] | None = None

    @property
    def days(self) -> dict[date | None, list[str]]:
        """The folders of each non-empty partition, keyed by date."""
        folders_by_day = {}
        for folder in self.folders:
            folders_by_day.setdefault(_parse_partition_date(folder), []).append(folder)
        return folders_by_day

    def days_changed_since(self, earlier: Commit) -> set[date]:
        return set(map(_parse_partition_date, set(self.folders) ^ set(earlier.folders)))

    def folders_on(self, days: Collection[date | None]) -> list[str]:
        return [
            folder for folder in self.folders if _parse_partition_date(folder) in days
        ]

    def next(
        self, replaced: Sequence[str], written: Sequence[str], **updates
    ) -> Commit:
        folders = sorted(set(self.folders) - set(replaced) | set(written))
        return replace(
            self,
            number=self.number + 1,
            folders=folders,
            **{"key_runs": None} | updates,
        )


@dataclass(frozen=True)
class ChangeSet:
    """Rows from the folders that were ``added``, ``removed`` and ``kept`` between two commits."""

    added: DataFrame
    removed: DataFrame
    kept: DataFrame


class StoredTable:
    """Reads and writes a single table in a store."""

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self.spark = spark
        self.table = table
        self.path = path
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self._commits = Folder(spark, f"{path}/commits")
        self._data = Folder(spark, f"{path}/data")
        self._keys = (
            KeyIndex(spark, f"{path}/keys", table) if table.rows_can_move else None
        )

        types = {column.name: column.type for column in table.fields}
        self._types = (
            types | (LINEAGE_COLUMNS if table.traced else {}) | {"_commit": "int"}
        )
        self._partition = table.dated_by
        if table.dated_by and types[table.dated_by] != "date":
            self._partition = "_day"
            self._types["_day"] = "date"
        self._partitions = [self._partition] if self._partition else []
        self._file_order = list(dict.fromkeys([*self._partitions, *table.key]))

    def exists(self) -> bool:
        return not self._lacks_commit(0)

    def create(self) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Commit(0, self.table.ddl))
        return self

    def commit(self, number: int | None = None) -> Commit:
        """Return the commit with the given number, or the latest by default."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        name = _commit_file_name(self._latest_number() if number is None else number)
        commit = Commit(**json.loads(self._commits.read_text(name)))
        if commit.schema != self.table.ddl:
            raise ValueError(
                f"{self.path} holds ({commit.schema}), not ({self.table.ddl})"
            )
        return commit

    def read(
        self, window: DateWindow = ALL_DATES, with_trace: bool = False
    ) -> DataFrame:
        """Read the committed rows. ``with_trace`` includes the lineage and commit columns."""
        folders = self.commit().folders
        if self._partition:
            folders = [
                folder for folder in folders if _parse_partition_date(folder) in window
            ]
        df = self._scan(folders)
        return df if with_trace else df.select(*self.table.columns)

    def read_days(self, days: Collection[date | None], commit: Commit) -> DataFrame:
        """Read the partitions for ``days`` as of ``commit``."""
        return self._scan(commit.folders_on(days)).select(*self.table.columns)

    def loaded_days(self, *feeds: str) -> set[date]:
        """Return the dates loaded from any of ``feeds``, without scanning data."""
        loaded = self.commit().loaded
        return {
            date.fromisoformat(day) for feed in feeds for day in loaded.get(feed, ())
        }

    def changes(self, since: Commit, until: Commit) -> ChangeSet:
        before = set(since.folders)
        after = set(until.folders)
        folder_sets = (after - before, before - after, before & after)
        return ChangeSet(
            *(
                self._scan(folders).select(*self.table.columns)
                for folders in folder_sets
            )
        )

    def unused_folders(self, keep_commits: int = 7) -> list[str]:
        """List data folders that no recent commit references: replaced partitions and failed writes.

        They are safe to delete while no writer is running. The store itself never deletes files.
        """
        used = {
            folder
            for commit in self._last_commits(keep_commits)
            for folder in commit.folders
        }
        existing = (
            folder for name in self._data.names() for folder in self._folders_of(name)
        )
        return [
            f"{self._data.path}/{folder}" for folder in existing if folder not in used
        ]

    def unused_key_runs(self, keep_commits: int = 7) -> list[str]:
        """List key index runs that no recent commit references. See ``unused_folders``."""
        if not self._keys:
            return []
        used = {
            run
            for commit in self._last_commits(keep_commits)
            for run in commit.key_runs or ()
        }
        index_dir = self._keys.folder
        return [
            f"{index_dir.path}/{run}" for run in index_dir.names() if run not in used
        ]

    def upsert(self, df: DataFrame, rejects_df: DataFrame | None = None) -> None:
        """Upsert by key, rewriting only the affected partitions.

        Traced tables keep the latest version of each key regardless of arrival order. In other
        tables the incoming row replaces the existing one.
        """
        self._change(self._upserted, df, rejects_df)

    def insert_new(self, df: DataFrame, rejects_df: DataFrame | None = None) -> None:
        """Insert rows whose keys are not in the table yet. Intended for immutable rows.

        A partition is rewritten only for compaction, once it reaches ``FOLDERS_PER_DAY`` folders.
        """
        self._change(self._extended, df, rejects_df)

    def overwrite(self, df: DataFrame, reflects: int = 0) -> None:
        """Replace the contents of the table with ``df``."""
        base = self.commit()
        written = self.write_files(self._stamped(df, base))
        self._publish(base.next(base.folders, written, reflects=reflects))

    def write_files(self, df: DataFrame, laid_out: bool = False) -> list[str]:
        """Write ``df`` to a new folder without committing, and return its partition folders.

        Set ``laid_out`` to skip the shuffle when ``df`` is already partitioned by date.
        """
        write_dir = f"_write={uuid4().hex}"
        df = df if laid_out else repartition_for_write(df, *self._partitions)
        sorted_df = df.sortWithinPartitions(*self._file_order)
        sorted_df.write.partitionBy(*self._partitions).parquet(
            f"{self._data.path}/{write_dir}"
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        return (
            [f"{write_dir}/{day}" for day in self._data.names(write_dir)]
            if self._partition
            else [write_dir]
        )

    def _change(
        self, write_fn: Callable, df: DataFrame, rejects_df: DataFrame | None
    ) -> None:
        """Write rows and rejects concurrently, committing only after both writes succeed.

        The batch is counted by date first, which also materializes any cache the two share.
        """
        base = self.commit()
        with cached(self._stamped(df, base)) as batch_df:
            row_counts = self._delivered(batch_df)
            jobs = [
                lambda: write_fn(base, batch_df, row_counts) if row_counts else None
            ]
            if rejects_df is not None:
                jobs.append(partial(self.quarantine.add, rejects_df))
            commit = run_concurrently(self.spark, jobs)[0]
        if commit:
            self._publish(commit)

    def _upserted(self, base: Commit, batch_df: DataFrame, row_counts: dict) -> Commit:
        order_cols = (*VERSION_ORDER, "_commit") if self.table.traced else ("_commit",)
        days = {day for _, day in row_counts}
        runs = base.key_runs or []
        if self._keys and base.folders:
            runs = runs or self._keys.add([], self._scan(base.folders))
            days |= self._former_days(base, runs, batch_df, set(base.days) - days)
        replaced = base.folders_on(days)
        existing_df = self._scan(replaced)
        loaded = _merge_loaded_days(base.loaded, row_counts)
        versions_df = existing_df.unionByName(batch_df)
        num_tasks = num_merge_tasks(sum(row_counts.values()), existing_df)
        if num_tasks and not self._keys:
            # Keys never change partition, so a single shuffle serves both the deduplication and the
            # output file layout.
            partitioned_df = versions_df.repartitionByRange(
                num_tasks, *self._file_order
            )
            merged_df = latest_per_key(partitioned_df, self._file_order, order_cols)
            return base.next(
                replaced, self.write_files(merged_df, laid_out=True), loaded=loaded
            )
        if num_tasks:
            versions_df = versions_df.repartition(num_tasks, *self.table.key)
        merged_df = latest_per_key(versions_df, self.table.key, order_cols)
        if not self._keys:
            return base.next(replaced, self.write_files(merged_df), loaded=loaded)
        jobs = partial(self.write_files, merged_df), partial(
            self._keys.add, runs, batch_df, num_tasks
        )
        written, key_runs = run_concurrently(self.spark, jobs)
        return base.next(replaced, written, loaded=loaded, key_runs=key_runs)

    def _extended(
        self, base: Commit, batch_df: DataFrame, row_counts: dict
    ) -> Commit | None:
        affected = base.folders_on({day for _, day in row_counts})
        folder_counts = Counter(map(_parse_partition_date, affected))
        to_compact = [
            folder
            for folder in affected
            if folder_counts[_parse_partition_date(folder)] >= FOLDERS_PER_DAY
        ]
        existing_df = self._scan_near_keys(affected, batch_df)
        if num_tasks := num_merge_tasks(sum(row_counts.values()), existing_df):
            batch_df = batch_df.repartition(num_tasks, *self.table.key)
            existing_df = existing_df.select(*self.table.key).repartition(
                num_tasks, *self.table.key
            )
        new_df = batch_df.distinct().join(existing_df, list(self.table.key), "anti")
        written = self.write_files(self._scan(to_compact).unionByName(new_df))
        return base.next(to_compact, written) if written else None

    def _stamped(self, df: DataFrame, base: Commit) -> DataFrame:
        df = df.withColumn("_commit", F.lit(base.number + 1))
        if self._partition:
            df = df.withColumn(self._partition, self.table.day())
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self._types.items()
        )
        return df.selectExpr(*casts)

    def _delivered(
        self, batch_df: DataFrame
    ) -> dict[tuple[str | None, date | None], int]:
        """Count the batch's rows per feed and date. Dates are few, so this is safe to collect."""
        feed = F.col("_feed") if self.table.traced else F.lit(None)
        day = F.col(self._partition) if self._partition else F.lit(None)
        counts = (
            batch_df.groupBy(feed.alias("feed"), day.alias("day")).count().collect()
        )
        return {(feed, day): num_rows for feed, day, num_rows in counts}

    def _former_days(
        self, base: Commit, runs: list, batch_df: DataFrame, days: set
    ) -> set[date]:
        """Return the ``days`` that contain a key from the batch, using the index to prune the scan."""
        keys_df = batch_df.select(*self.table.key).distinct()

        def find_matching_days(df: DataFrame, day_col: str) -> set[date]:
            matched_df = (
                df.join(keys_df, keys_df.columns, "left_semi")
                .select(day_col)
                .distinct()
            )
            return days & {day for (day,) in matched_df.collect()}

        if days:
            days = find_matching_days(self._keys.near_keys_of(runs, batch_df), "_day")
        return days and find_matching_days(
            self._scan(base.folders_on(days)), self._partition
        )

    def _scan_near_keys(
        self, folders: Collection[str], batch_df: DataFrame
    ) -> DataFrame:
        """Scan rows within the batch's key ranges. If ids increase over time, Parquet statistics
        let Spark skip files between the ranges, even when the batch contains some very old ids.
        """
        if not folders:
            return self._scan(folders)
        return self._scan(folders).filter(
            covering_range_filter(batch_df, self.table.key[0])
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in self._types.items())
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, _write string")
        paths = (f"{self._data.path}/{folder}" for folder in sorted(folders))
        return (
            reader.option("basePath", self._data.path)
            .parquet(*paths)
            .select(*self._types)
        )

    def _last_commits(self, count: int) -> list[Commit]:
        return [*map(self.commit, range(self.commit().number + 1)[-max(count, 1) :])]

    def _lacks_commit(self, number: int) -> bool:
        return not self._commits.exists(_commit_file_name(number))

    def _latest_number(self) -> int:
        """Binary search for the latest commit number; streams create too many commits to list."""
        upper_bound = 1
        while not self._lacks_commit(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2, key=self._lacks_commit
            )
            - 1
        )

    def _publish(self, commit: Commit) -> None:
        try:
            self._commits.publish_text(
                _commit_file_name(commit.number), json.dumps(asdict(commit))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from exc


class Store:
    """A folder of tables. ``root`` defaults to a new folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")

    def open(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{table.name}", table)

    def create(self, table: Table) -> StoredTable:
        return self.open(table).create()

    def read(self, table: Table) -> DataFrame:
        return self.open(table).read()


def _commit_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _parse_partition_date(folder: str) -> date | None:
    """Parse the partition date from a folder name, or return None for an unpartitioned table."""
    _, _, partition = folder.partition("/")
    return date.fromisoformat(partition.partition("=")[2]) if partition else None


def _merge_loaded_days(
    loaded: dict[str, list[str]], row_counts: dict[tuple, int]
) -> dict[str, list[str]]:
    days_by_feed = {feed: set(days) for feed, days in loaded.items()}
    for feed, day in row_counts:
        if feed and day:
            days_by_feed.setdefault(feed, set()).add(str(day))
    return {feed: sorted(days) for feed, days in days_by_feed.items()}
