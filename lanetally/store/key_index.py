"""An index from keys to their dates, for tables where a correction can move a row to another date.

Without it, finding the previous date of a re-posted key would mean scanning every date whose key
range contains that key. With unclustered ids, that is a full table scan.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lanetally.files import Folder
from lanetally.operators.rows import empty_dataframe
from lanetally.operators.selection import covering_range_filter
from lanetally.store.schema import Table

RUNS_PER_TIER = 8


class KeyIndex:
    """Runs of (key, date) entries, each a Parquet directory sorted by key and prefixed by its tier.

    Entries are never deleted, so lookups may return stale dates for a key but never miss one. The
    caller tracks the list of runs and commits it together with the data.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table):
        self.folder = Folder(spark, path)
        self._spark, self._table = spark, table
        self._schema = ", ".join(
            (*(f"{name} {table.type_of(name)}" for name in table.key), "_day date")
        )

    def add(
        self, runs: Sequence[str], df: DataFrame, num_partitions: int | None = None
    ) -> list[str]:
        """Write the keys of ``df`` to the index and return the updated list of runs.

        A full tier is compacted into a single run in the next tier, so the number of runs and the
        write amplification grow logarithmically with the number of batches. For a large batch,
        pass ``num_partitions`` to set the write parallelism.
        """
        retained_runs, tier = list(runs), 0
        while (
            len(
                tier_runs := [
                    run for run in retained_runs if run.startswith(f"{tier}-")
                ]
            )
            == RUNS_PER_TIER - 1
        ):
            retained_runs, tier = [
                run for run in retained_runs if run not in tier_runs
            ], tier + 1
        entries = df.select(*self._table.key, self._table.day().alias("_day"))
        entries = entries.unionByName(
            self._read([run for run in runs if run not in retained_runs])
        )
        run_name = f"{tier}-{uuid4().hex}"
        key_columns = self._table.key
        if num_partitions:
            entries = (
                entries.repartitionByRange(num_partitions, *key_columns)
                .distinct()
                .sortWithinPartitions(*key_columns)
            )
        else:
            entries = entries.distinct().orderBy(*key_columns)
        entries.write.parquet(f"{self.folder.path}/{run_name}")
        return [*retained_runs, run_name]

    def near_keys_of(self, runs: Sequence[str], batch: DataFrame) -> DataFrame:
        """Return entries that may match a key in ``batch``; Parquet statistics prune the rest."""
        return self._read(runs).filter(covering_range_filter(batch, self._table.key[0]))

    def _read(self, runs: Sequence[str]) -> DataFrame:
        if not runs:
            return empty_dataframe(self._spark, self._schema)
        paths = (f"{self.folder.path}/{run}" for run in runs)
        return self._spark.read.schema(self._schema).parquet(*paths)
