"""Incrementally maintained summary tables, so that nightly runs need not scan the fact history.

Each summary records the fact table commit that it reflects, and catches up by reading only the
days changed since. Reading an outdated or missing summary therefore still gives correct results.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.functions.dates import truncate_to_month
from lanetally.operators.rows import empty_dataframe
from lanetally.operators.selection import date_filter, all_not_null
from lanetally.session import run_concurrently
from lanetally.store.schema import CAMERA_FACT_TABLES, FACT_TABLES, Field, Table
from lanetally.store.tables import Commit, Store

TOTAL_TYPE = "decimal(38,3)"
# The column that is summed to give each table's control total.
CONTROL_TOTALS = {
    "traffic_counts": "count",
    "violations": "count",
    "financial": "amount",
    "amber_time_rejects": "amber_time",
    "rejections": "total",
    "cam_locations": "days_active",
}


@dataclass(frozen=True)
class SummaryTable:
    """An incrementally updated aggregate of a fact table.

    ``patch`` takes the fact table, the previous summary, the changed days and their current rows,
    and returns the updated summary.
    """

    facts: Table
    table: Table
    patch: Callable[[Table, DataFrame, Collection[date], DataFrame], DataFrame]

    def read(self, store: Store) -> DataFrame:
        """Return the summary as of the latest fact table commit, without writing anything."""
        return self._as_of(store, store.open(self.facts).commit())

    def update(self, store: Store) -> None:
        summary_table = store.create(self.table)
        fact_commit = store.open(self.facts).commit()
        if summary_table.commit().reflects != fact_commit.number:
            summary_table.overwrite(
                self._as_of(store, fact_commit), reflects=fact_commit.number
            )

    def _as_of(self, store: Store, fact_commit: Commit) -> DataFrame:
        fact_table = store.open(self.facts)
        summary_table = store.open(self.table)
        old = empty_dataframe(store.spark, self.table.ddl)
        base_commit_number = 0
        if summary_table.exists():
            summary_commit = summary_table.commit()
            old = summary_table.read_days(summary_commit.days, summary_commit)
            base_commit_number = summary_commit.reflects
        changed_days = fact_commit.days_changed_since(
            fact_table.commit(base_commit_number)
        )
        return (
            self.patch(
                self.facts,
                old,
                changed_days,
                fact_table.read_days(changed_days, fact_commit),
            )
            if changed_days
            else old
        )


def control_total(table: Table) -> Column:
    total = (
        F.sum(CONTROL_TOTALS[table.name])
        if table.name in CONTROL_TOTALS
        else F.lit(None)
    )
    return total.cast(TOTAL_TYPE).alias("total")


def totals_by_day(facts: Table, rows: DataFrame) -> DataFrame:
    """Return each day's row count, control total and an order-independent ``digest`` of its rows."""
    # xxhash64 skips nulls, so hash an is-null flag after each value.
    hash_inputs = (
        (F.col(field.name).cast(field.type), F.isnull(field.name))
        for field in facts.fields
    )
    digest = F.bit_xor(F.xxhash64(*chain.from_iterable(hash_inputs))).alias("digest")
    by_day = rows.groupBy(facts.day().alias("date"))
    return by_day.agg(F.count("*").alias("row_count"), control_total(facts), digest)


def day_totals(facts: Table) -> SummaryTable:
    """Define the summary table that holds ``totals_by_day`` for a stored fact table."""
    agg_fields = (
        Field("row_count", "bigint"),
        Field("total", TOTAL_TYPE),
        Field("digest", "bigint"),
    )
    table = Table(
        f"{facts.name}_by_date", (Field("date", "date"), *agg_fields), key=("date",)
    )
    return SummaryTable(facts, table, _update_day_totals)


def camera_months(facts: Table) -> SummaryTable:
    """Define the summary table that holds a bitmask of the ``days`` with rows per camera and month.

    The lowest bit is the first of the month. Unlike a min and max date, the bitmask stays correct
    when a correction removes a row from a day.
    """
    fields = (
        Field("location_code", "string"),
        Field("month", "date"),
        Field("days", "int"),
    )
    table = Table(f"{facts.name}_by_camera", fields, key=("location_code", "month"))
    return SummaryTable(facts, table, _update_camera_months)


def all_summaries() -> list[SummaryTable]:
    return [*map(day_totals, FACT_TABLES), *map(camera_months, CAMERA_FACT_TABLES)]


def update_summaries(store: Store, *tables: Table) -> None:
    """Update the summaries of the given fact tables."""
    summaries = [summary for summary in all_summaries() if summary.facts in tables]
    run_concurrently(
        store.spark, [partial(summary.update, store) for summary in summaries]
    )


def read_stored_activity(store: Store, facts: Table) -> DataFrame:
    """Return the first and last day of each location code in a stored fact table."""
    day_mask = F.col("days")
    lowest_bit = F.bit_count(day_mask.bitwiseAND(-day_mask) - 1)
    highest_bit = F.length(F.bin(day_mask)) - 1
    monthly_masks = camera_months(facts).read(store)
    return monthly_masks.groupBy(
        F.lit(facts.name).alias("table_name"), "location_code"
    ).agg(
        F.min(F.date_add("month", lowest_bit)).alias("first_date"),
        F.max(F.date_add("month", highest_bit)).alias("last_date"),
    )


def explode_active_days(monthly_masks: DataFrame) -> DataFrame:
    """Explode the ``camera_months`` bitmasks into one row per camera and active ``date``."""
    bit_positions = monthly_masks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(30)))
    )
    active_days = bit_positions.filter(F.getbit("days", "place") == 1)
    return active_days.select(
        "location_code", F.date_add("month", "place").alias("date")
    )


def _update_day_totals(
    facts: Table, old: DataFrame, days: Collection[date], rows: DataFrame
) -> DataFrame:
    return old.filter(~date_filter("date", days)).unionByName(
        totals_by_day(facts, rows)
    )


def _update_camera_months(
    facts: Table, old: DataFrame, days: Collection[date], rows: DataFrame
) -> DataFrame:
    changed_masks = defaultdict(int)
    for day in days:
        changed_masks[day.replace(day=1)] |= 1 << (day.day - 1)
    map_entries = ", ".join(
        f"DATE '{month}', {mask}" for month, mask in changed_masks.items()
    )
    unchanged_bits = old.withColumn(
        "days", F.expr(f"days & ~coalesce(map({map_entries})[month], 0)")
    )

    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(facts.day()) - 1)
    new_bits = rows.filter(all_not_null("location_code")).select(
        "location_code",
        truncate_to_month(facts.day()).alias("month"),
        day_bit.alias("days"),
    )
    grouped = unchanged_bits.unionByName(new_bits).groupBy("location_code", "month")
    return grouped.agg(F.bit_or("days").alias("days")).filter(F.col("days") != 0)
