"""Build and maintain the violation category lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally import programme
from lanetally.functions.text import constant_map
from lanetally.store.schema import VIOLATION_CATEGORIES, Table
from lanetally.store.tables import Store, StoredTable


def build_category_rows(spark: SparkSession) -> DataFrame:
    entries = F.explode(constant_map(programme.VIOLATION_CATEGORIES))
    return spark.range(1, numPartitions=1).select(
        entries.alias(*VIOLATION_CATEGORIES.columns)
    )


def store_categories(store: Store) -> StoredTable:
    """Create the lookup table if it does not exist and upsert new or changed categories."""
    table = store.create(VIOLATION_CATEGORIES)
    if table.commit().folders:
        table.upsert(build_category_rows(store.spark).subtract(table.read()))
    else:
        table.overwrite(build_category_rows(store.spark))
    return table


def create_with_lookups(store: Store, table: Table) -> StoredTable:
    """Create a fact table if it does not exist, first loading the category lookup if referenced."""
    if VIOLATION_CATEGORIES in table.references.values():
        store_categories(store)
    return store.create(table)
