"""Publish the seven tables to a reporting database that enforces their constraints."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import replace
from functools import partial
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.files import Folder
from lanetally.operators.rows import skew_join, union_all
from lanetally.operators.screening import ValidationResult, validate_records
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.increments import Increment, fact_increment, lookup_increment
from lanetally.plans.views import Tables, open_tables
from lanetally.quarantine import Quarantine
from lanetally.scratch import new_scratch_path, materialize, get_scratch_root
from lanetally.session import is_local, run_concurrently
from lanetally.store.database import Database
from lanetally.store.schema import CAM_LOCATIONS, FACT_TABLES, LOOKUP_TABLES, Table

log = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.lanetally.database.url"
DAYS_PER_TRANSACTION = 31


def validate_for_publish(
    df: DataFrame, table: Table, parent_dfs: dict[Table, DataFrame]
) -> ValidationResult:
    """Reject rows that violate database constraints, so one bad row cannot fail the batch.

    Many databases ignore trailing spaces when comparing keys. Among keys that differ only in
    trailing spaces, the one with the fewest is published.
    """
    trimmed_key = [
        F.rtrim(c) if table.type_of(c) == "string" else F.col(c) for c in table.key
    ]
    padding_rank = F.row_number().over(
        Window.partitionBy(*trimmed_key).orderBy(*table.key)
    )
    flagged_df = df.withColumn("_padding_rank", padding_rank)

    rules = {f"no {column}": F.isnotnull(column) for column in table.required}
    for column, max_length in table.max_lengths.items():
        rules[f"{column} too long"] = F.zeroifnull(_utf16_length(column)) <= max_length
    for column, parent in table.references.items():
        parent_keys_df = parent_dfs[parent].select(
            column, F.lit(True).alias(f"_in_{parent.name}")
        )
        flagged_df = skew_join(
            flagged_df, parent_keys_df, [column], spread_by=table.key
        )
        rules[f"{column} not in {parent.name}"] = F.isnull(column) | F.col(
            f"_in_{parent.name}"
        )
    rules["key differs from another only in trailing spaces"] = (
        F.col("_padding_rank") == 1
    )

    return validate_records(
        materialize(flagged_df),
        table.name,
        rules,
        origin=F.concat_ws("/", *table.key),
        day=table.day() if table.dated_by else None,
        record=F.to_json(F.struct(*table.columns)),
    ).select(*table.columns)


def publish(
    tables: Tables,
    database: Database,
    quarantine: Quarantine,
    window: DateWindow = ALL_DATES,
    days_per_transaction: int = DAYS_PER_TRANSACTION,
    force: bool = False,
) -> DataFrame:
    """Upsert changed lookups and changed facts in ``window``; return one summary row per table.

    Parent tables are written first. Each published day is recorded in the database, so an
    interrupted run resumes where it stopped. With ``force``, everything is republished.
    """
    parent_dfs: dict[Table, DataFrame] = {}

    def prepare_increment(table: Table) -> tuple[Increment, DataFrame]:
        published_versions = {} if force else database.versions(table)
        if table in LOOKUP_TABLES:
            validated = validate_for_publish(tables.read(table), table, parent_dfs)
            parent_dfs[table] = validated.rows
            return (
                lookup_increment(table, validated.rows, published_versions),
                validated.rejects,
            )
        increment = fact_increment(
            tables, table, window, parent_dfs[CAM_LOCATIONS], published_versions
        )
        validated = validate_for_publish(increment.rows, table, parent_dfs)
        return replace(increment, rows=validated.rows), validated.rejects

    prepared = []
    for table_group in (LOOKUP_TABLES, FACT_TABLES):
        for table in table_group:
            database.create(table)
        prepared += run_concurrently(
            database.spark, [partial(prepare_increment, table) for table in table_group]
        )
    quarantine.add(union_all(rejects_df for _, rejects_df in prepared))

    summaries = []
    for publish_order, (increment, rejects_df) in enumerate(prepared, start=1):
        is_initial_load = database.is_empty(increment.table)
        for batch in increment.in_steps(days_per_transaction):
            database.upsert(batch.table, batch.rows, is_initial_load)
            database.record_versions(batch.table, batch.versions)
        summaries.append(
            _summarize_publish(
                increment, rejects_df, publish_order, database.count(increment.table)
            )
        )
    return union_all(summaries)


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    window: DateWindow = ALL_DATES,
    quarantine_dir: str | None = None,
    properties: Mapping[str, str] | None = None,
    type_names: Mapping[str, str] | None = None,
    connections: int = Database.connections,
    days_per_transaction: int = DAYS_PER_TRANSACTION,
    force: bool = False,
) -> DataFrame:
    """Publish the seven tables and return the published and quarantined row counts for each.

    The JDBC ``url`` defaults to the Spark config ``spark.lanetally.database.url``. If neither is
    set, a local session does a dry run against a temporary embedded database. See
    ``Database`` for ``properties``, ``type_names`` and ``connections``.
    """
    url = url or spark.conf.get(URL_CONFIG_KEY, None)
    quarantine = Quarantine(
        spark, quarantine_dir or new_scratch_path(spark, "held-back")
    )
    tables = open_tables(spark, data_dir)
    with nullcontext() if url else rehearsal_database(spark) as dry_run_db:
        url = url or dry_run_db.url
        database = Database(spark, url, properties or {}, connections, type_names or {})
        return publish(
            tables, database, quarantine, window, days_per_transaction, force
        )


@contextmanager
def rehearsal_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new embedded Derby database. Only this JVM can access it, so it needs local mode."""
    scratch_root = urlparse(get_scratch_root(spark))
    if not is_local(spark.sparkContext.master) or scratch_root.scheme not in (
        "",
        "file",
    ):
        raise ValueError(
            f"A cluster needs the URL of a database; pass one or set {URL_CONFIG_KEY}"
        )
    log.warning(
        "No database URL is given, so this is a rehearsal and nothing is published"
    )

    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:{Folder(spark, scratch_root.path).make_temporary('lanetally-rehearsal')}/database"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _summarize_publish(
    increment: Increment, rejects_df: DataFrame, publish_order: int, database_rows: int
) -> DataFrame:
    published_df = increment.rows.select(F.lit(True).alias("sent"))
    return published_df.union(rejects_df.select(F.lit(False))).agg(
        F.lit(increment.table.name).alias("table_name"),
        F.lit(publish_order).alias("publish_order"),
        F.count_if("sent").alias("published"),
        F.count_if(~F.col("sent")).alias("held_back"),
        F.lit(database_rows).cast("bigint").alias("database_rows"),
    )


def _utf16_length(column: str) -> Column:
    """Return the length in UTF-16 code units, a stricter measure in which an emoji counts as two."""
    return F.length(F.encode(column, "UTF-16BE")) / 2
