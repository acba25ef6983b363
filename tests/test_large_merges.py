"""Test merges that are too large for the session's shuffle partitions. All data is synthetic."""

from pathlib import Path
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F
from lanetally.store.schema import Field, Table
from tests.builders import jan
from tests.comparison import collect_sorted_rows

FIELDS = Field("id", "bigint"), Field("date", "date"), Field("count", "bigint")


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Use one shuffle partition and lower thresholds so a few hundred rows form a large batch."""
    monkeypatch.setattr("lanetally.operators.sizing.ROWS_PER_TASK", 50, raising=False)
    monkeypatch.setattr("lanetally.operators.sizing._SMALL_BYTES_PER_CORE", 1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def counts(spark, start: int, end: int, count: int):
    return spark.range(start, end).withColumns(
        {"date": F.lit(jan(8)), "count": F.lit(count)}
    )


def count_rows_per_file(table) -> list[int]:
    folders = (Path(table.path, "data", folder) for folder in table.commit().folders)
    counts_df = (
        table.spark.read.parquet(*map(str, folders))
        .groupBy("_metadata.file_path")
        .count()
    )
    return [row_count for (row_count,) in collect_sorted_rows(counts_df, "count")]


def test_large_upsert_scales_partitions_with_row_count(spark, store, one_partition):
    table = store.create(Table("counts", FIELDS, key=("id", "date"), dated_by="date"))
    table.upsert(counts(spark, 0, 400, 1))
    table.upsert(counts(spark, 200, 600, 2))
    assert collect_sorted_rows(table.read(), "id", "count") == [
        (n, 1 + (n >= 200)) for n in range(600)
    ]
    assert max(count_rows_per_file(table)) <= 100


def test_small_upsert_into_large_date_partition_is_repartitioned(
    spark, store, one_partition
):
    table = store.create(Table("counts", FIELDS, key=("id", "date"), dated_by="date"))
    table.overwrite(counts(spark, 0, 600, 1))
    table.upsert(counts(spark, 0, 1, 2))
    assert collect_sorted_rows(table.read(), "id", "count") == [
        (n, 1 + (n == 0)) for n in range(600)
    ]
    assert max(count_rows_per_file(table)) <= 100


def test_large_insert_deduplicates_in_multiple_tasks(
    spark, store, one_partition, monkeypatch
):
    table = store.create(Table("counts", FIELDS, key=("id",), dated_by="date"))
    table.insert_new(counts(spark, 0, 400, 1))
    original_write = table.write_files
    partition_sizes = []

    def spy_write_files(df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_write(df)

    monkeypatch.setattr(table, "write_files", spy_write_files)
    table.insert_new(counts(spark, 300, 800, 2).union(counts(spark, 300, 800, 2)))
    assert collect_sorted_rows(table.read(), "id", "count") == [
        (n, 1 + (n >= 400)) for n in range(800)
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 100


def test_large_upsert_moving_rows_between_dates_is_repartitioned(
    spark, store, one_partition, monkeypatch
):
    table = store.create(Table("counts", FIELDS, key=("id",), dated_by="date"))
    table.upsert(counts(spark, 0, 400, 1))
    original_write = table.write_files
    partition_sizes = []

    def spy_write_files(df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_write(df)

    monkeypatch.setattr(table, "write_files", spy_write_files)
    table.upsert(counts(spark, 200, 600, 2).withColumn("date", F.lit(jan(9))))
    expected = [(n, jan(8), 1) if n < 200 else (n, jan(9), 2) for n in range(600)]
    assert collect_sorted_rows(table.read(), "id", "date", "count") == expected
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 100
    index_df = spark.read.parquet(f"{table.path}/keys/{table.commit().key_runs[-1]}")
    assert max(
        collect_sorted_rows(index_df.groupBy("_metadata.file_path").count(), "count")
    ) <= (100,)
