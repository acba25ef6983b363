from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lanetally.period import DateWindow
from lanetally.scratch import materialize, materialize_all, released_afterwards
from lanetally.store.schema import Field, Table
from lanetally.store.tables import ConcurrentWriteError
from tests.builders import create_df, jan
from tests.comparison import get_physical_plan, collect_sorted_rows

NOTES_TABLE = Table(
    "notes",
    (Field("id", "int"), Field("day", "date"), Field("note", "string")),
    key=("id",),
    dated_by="day",
)
INITIAL_ROWS = [(1, jan(1), "a"), (2, jan(2), "b"), (3, jan(3), "c")]


@pytest.fixture
def notes(spark, store):
    table = store.create(NOTES_TABLE)
    table.upsert(create_df(spark, NOTES_TABLE.ddl, INITIAL_ROWS))
    return table


def test_new_table_is_empty_with_declared_schema(store):
    with pytest.raises(FileNotFoundError):
        store.read(NOTES_TABLE)
    df = store.create(NOTES_TABLE).read()
    assert (df.dtypes, df.count()) == (
        [("id", "int"), ("day", "date"), ("note", "string")],
        0,
    )
    with pytest.raises(ValueError, match="holds"):
        store.read(replace(NOTES_TABLE, fields=NOTES_TABLE.fields[:2]))


def test_upsert_moves_row_and_rewrites_only_affected_partitions(spark, notes):
    previous_commit = notes.commit()
    notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(1, jan(2), None)]))
    assert collect_sorted_rows(notes.read()) == [(1, jan(2), None), *INITIAL_ROWS[1:]]

    changes = notes.changes(previous_commit, notes.commit())
    assert (
        collect_sorted_rows(changes.removed),
        collect_sorted_rows(changes.kept),
    ) == (INITIAL_ROWS[:2], INITIAL_ROWS[2:])
    assert notes.unused_folders(keep_commits=2) == []
    unused_folders = [
        Path(folder).name for folder in notes.unused_folders(keep_commits=1)
    ]
    assert unused_folders == ["day=2024-01-01", "day=2024-01-02"]


def test_tiered_key_index_compaction_preserves_all_keys(spark, notes, monkeypatch):
    monkeypatch.setattr("lanetally.store.key_index.RUNS_PER_TIER", 2)
    tiers = []
    for row in (4, jan(4), "d"), (4, jan(1), "d"), (5, jan(4), "e"), (2, jan(6), "b"):
        notes.upsert(create_df(spark, NOTES_TABLE.ddl, [row]))
        tiers.append("".join(run[0] for run in notes.commit().key_runs))
    assert (
        tiers == ["1", "10", "2", "20"]
        and len(notes.unused_key_runs(keep_commits=1)) == 3
    )

    former_partition_folders = notes.commit().folders_on([jan(4)])
    notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(4, jan(7), "d")]))
    expected = [(1, jan(1)), (2, jan(6)), (3, jan(3)), (4, jan(7)), (5, jan(4))]
    assert collect_sorted_rows(notes.read(), "id", "day") == expected
    assert notes.commit().folders_on([jan(4)]) == former_partition_folders


def test_upsert_matches_keys_that_bypassed_the_index(spark, notes):
    notes.insert_new(create_df(spark, NOTES_TABLE.ddl, [(4, jan(4), "d")]))
    notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(4, jan(5), "moved")]))
    assert collect_sorted_rows(notes.read()) == [*INITIAL_ROWS, (4, jan(5), "moved")]


def test_empty_batch_creates_no_commit(spark, notes):
    notes.upsert(create_df(spark, NOTES_TABLE.ddl, []))
    notes.insert_new(create_df(spark, NOTES_TABLE.ddl, INITIAL_ROWS))
    assert notes.commit().number == 1


def test_insert_new_appends_without_rewriting_files(spark, notes):
    previous_commit = notes.commit()
    notes.insert_new(
        create_df(
            spark,
            NOTES_TABLE.ddl,
            [INITIAL_ROWS[0], (4, jan(1), "d"), (4, jan(1), "d")],
        )
    )
    assert collect_sorted_rows(notes.read()) == [*INITIAL_ROWS, (4, jan(1), "d")]
    assert set(previous_commit.folders) < set(notes.commit().folders)


def test_partition_with_many_folders_is_compacted(spark, notes, monkeypatch):
    monkeypatch.setattr("lanetally.store.tables.FOLDERS_PER_DAY", 3)
    new_rows = [(row_id, jan(1), "late") for row_id in range(4, 8)]
    for row in new_rows:
        notes.insert_new(create_df(spark, NOTES_TABLE.ddl, [row]))
    assert collect_sorted_rows(notes.read()) == INITIAL_ROWS + new_rows
    assert (notes.commit().number, len(notes.commit().folders_on([jan(1)]))) == (5, 2)


def test_skewed_partition_is_written_by_multiple_tasks(spark, store):
    day_offset = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(1 + F.col("id") % 40).cast("int")
    )
    skewed_df = spark.range(600_000).withColumns(
        {
            "day": F.date_add(F.lit(jan(1)), day_offset),
            "note": F.md5(F.col("id").cast("string")),
        }
    )
    table = store.create(NOTES_TABLE)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        table.upsert(skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    hot_partition_df = table.read(DateWindow(jan(1), jan(1)))
    assert (
        len(hot_partition_df.inputFiles()) >= 4 and hot_partition_df.count() == 200_000
    )


def test_date_window_or_filter_prunes_partitions(notes):
    window_df = notes.read(DateWindow(jan(2), jan(2)))
    assert (collect_sorted_rows(window_df), len(window_df.inputFiles())) == (
        [INITIAL_ROWS[1]],
        1,
    )
    filtered_df = notes.read().filter(F.col("day") == jan(2))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(filtered_df)


def test_failed_write_leaves_table_unchanged(spark, notes, monkeypatch):
    original_write = notes.write_files
    failing_col = F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise(
        F.col("note")
    )
    monkeypatch.setattr(
        notes,
        "write_files",
        lambda df: original_write(df.withColumn("note", failing_col)),
    )
    with pytest.raises(Exception, match="disk full"):
        notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(1, jan(2), "moved")]))
    assert collect_sorted_rows(notes.read()) == INITIAL_ROWS


def test_failed_rejects_write_aborts_commit(spark, notes):
    rejects_df = spark.range(1).select(
        "id", F.raise_error("disk full").cast("string").alias("source")
    )
    with pytest.raises(Exception, match="disk full"):
        notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(9, jan(9), "z")]), rejects_df)
    assert collect_sorted_rows(notes.read()) == INITIAL_ROWS
    assert [Path(folder).name for folder in notes.unused_folders()] == [
        "day=2024-01-09"
    ]


def test_write_task_retry_does_not_duplicate_rows(spark, notes, monkeypatch):
    def fail_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    original_write = notes.write_files
    monkeypatch.setattr(
        notes,
        "write_files",
        lambda df: original_write(df.mapInArrow(fail_first_attempt, df.schema)),
    )
    notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(4, jan(1), "d")]))
    assert collect_sorted_rows(notes.read()) == [*INITIAL_ROWS, (4, jan(1), "d")]


def test_concurrent_write_fails_for_second_committer(spark, store, notes, monkeypatch):
    original_write = notes.write_files

    def write_after_concurrent_commit(df):
        store.open(NOTES_TABLE).upsert(
            create_df(spark, NOTES_TABLE.ddl, [(1, jan(1), "first")])
        )
        return original_write(df)

    monkeypatch.setattr(notes, "write_files", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        notes.upsert(create_df(spark, NOTES_TABLE.ddl, [(1, jan(1), "second")]))
    assert collect_sorted_rows(notes.read())[0] == (1, jan(1), "first")


def test_materialize_writes_to_checkpoint_dir(spark):
    (output_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in output_file


def test_cleanup_deletes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with released_afterwards():
        scoped_files = [
            file for df in materialize_all([outer_df] * 2) for file in df.inputFiles()
        ]
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert scoped_files and outer_df.count() == materialize(outer_df).count() == 3
