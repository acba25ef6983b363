"""Quarantine storage for rejected records, so that no record is silently dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.operators.rows import empty_dataframe
from lanetally.operators.screening import REJECT_SCHEMA, ValidationResult
from lanetally.scratch import cached, new_scratch_path


class Quarantine:
    """An append-only, deduplicated Parquet table of rejected records."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        if not self._folder.names():
            return empty_dataframe(self._spark, REJECT_SCHEMA)
        return self._spark.read.schema(REJECT_SCHEMA).parquet(self._folder.path)

    def add(self, rejects: DataFrame) -> None:
        """Append only rejects not already stored, so repeated or resumed runs are idempotent."""
        if not self._folder.names():
            self._append(rejects.distinct())
            return
        with cached(rejects.distinct()) as incoming:
            # Rows from older downloads cannot be duplicates, so most of the history is never read.
            earliest = incoming.select(F.min("fetched_at")).scalar()
            recent = self.read().filter(
                F.isnull("fetched_at") | (F.col("fetched_at") >= earliest)
            )
            self._append(incoming.subtract(recent))

    def _append(self, rejects: DataFrame) -> None:
        rejects.write.mode("append").partitionBy("source").parquet(self._folder.path)


def quarantine_rejects(
    result: ValidationResult, quarantine_dir: str | None = None
) -> DataFrame:
    """Write the rejects to ``quarantine_dir`` or a new shared scratch path; return the valid rows.

    The input is scanned and parsed once for both outputs, however often the result is reused.
    """
    spark = result.rows.sparkSession
    with result.written_once() as materialized:
        Quarantine(spark, quarantine_dir or new_scratch_path(spark, "quarantine")).add(
            materialized.rejects
        )
    return materialized.rows
