"""Incremental aggregates that stay exact with late, duplicate or corrected rows.

Processed rows are kept in a date-partitioned table rather than in streaming state, which would
grow unbounded without a watermark. Each micro-batch reads only the partitions it affects.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanetally.functions.dates import truncate_to_hour, truncate_to_month
from lanetally.functions.numbers import AMOUNT_SUM_TYPE, sum_or_zero
from lanetally.functions.text import empty_if_null
from lanetally.operators.selection import all_not_null
from lanetally.plans.feeds import FINANCIAL_FACTS
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import FINANCIAL, Field, Table
from lanetally.store.tables import Store, StoredTable
from lanetally.streaming.ingest import stream_facts
from lanetally.streaming.pacing import CATCH_UP, Pacing, start_batches

LEDGER_BALANCES = Table(
    "ledger_balances",
    (
        Field("legacy_account_no", "string"),
        Field("month", "date"),
        Field("entries", "bigint"),
        Field("amount", AMOUNT_SUM_TYPE),
    ),
    key=("legacy_account_no", "month"),
)

_QUEUE_HOUR_FIELDS = (
    Field("hour", "timestamp_ntz"),
    Field("cam_type", "string"),
    Field("queue", "string"),
)
_DECISION_FIELDS = (Field("approved", "bigint"), Field("disapproved", "bigint"))

COUNTED_REVIEWS = Table(
    "counted_reviews",
    (Field("review_id", "bigint"), *_QUEUE_HOUR_FIELDS, *_DECISION_FIELDS),
    key=("review_id",),
    dated_by="hour",
)
HOURLY_REVIEWS = Table(
    "hourly_reviews",
    (*_QUEUE_HOUR_FIELDS, Field("reviews", "bigint"), *_DECISION_FIELDS),
    key=("hour", "cam_type", "queue"),
)


def update_totals(
    detail: StoredTable,
    totals: StoredTable,
    contribution: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally update ``totals`` to the latest commit of ``detail``.

    ``contribution`` maps detail rows to the columns of the totals table. Rows written since the
    last update are added and replaced rows are subtracted. The totals record the last commit
    applied, so a crash between the two table writes neither loses nor double-counts rows.
    """
    last_applied = totals.commit().reflects
    latest_commit = detail.commit()
    if last_applied == latest_commit.number:
        return
    changes = detail.changes(detail.commit(last_applied), latest_commit)

    key_cols = totals.table.key
    columns = totals.table.columns
    sum_cols = [name for name in columns if name not in key_cols]
    added_df = contribution(changes.added).select(*columns)
    retracted_df = contribution(changes.removed).select(
        *key_cols, *((-F.col(c)).alias(c) for c in sum_cols)
    )
    updated_df = (
        totals.read()
        .unionByName(added_df)
        .unionByName(retracted_df)
        .groupBy(*key_cols)
        .agg(*(sum_or_zero(name).alias(name) for name in sum_cols))
    )
    has_nonzero_total = F.array_contains(
        F.array(*(F.col(name) != 0 for name in sum_cols)), True
    )
    totals.overwrite(
        updated_df.filter(has_nonzero_total), reflects=latest_commit.number
    )


def stream_ledger_totals(
    landing: LandingZone, store: Store, pacing: Pacing = CATCH_UP
) -> StreamingQuery:
    """Stream ledger lines into ``financial`` and monthly account totals into ``ledger_balances``."""

    def add_balance_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"month": truncate_to_month("ledger_posting_date"), "entries": F.lit(1)}
        )

    tables = store.create(FINANCIAL), store.create(LEDGER_BALANCES)
    update_balances = partial(update_totals, *tables, add_balance_columns)
    return stream_facts(
        landing, store, FINANCIAL_FACTS, pacing, after_batch=update_balances
    )


def stream_review_totals(
    landing: LandingZone, store: Store, pacing: Pacing = CATCH_UP
) -> StreamingQuery:
    """Stream review throughput per queue and hour into ``hourly_reviews``.

    Duplicates of a review share a timestamp, so deduplication checks only that date's partition.
    """
    detail_table = store.create(COUNTED_REVIEWS)
    hourly_table = store.create(HOURLY_REVIEWS)

    def process_batch(batch_df: DataFrame) -> None:
        detail_table.insert_new(batch_df)
        update_totals(
            detail_table, hourly_table, lambda df: df.withColumn("reviews", F.lit(1))
        )

    reviews_df = (
        landing.stream("review_details", pacing.files_per_batch)
        .filter(all_not_null("reviewed_at"))
        .withColumns(
            {"hour": truncate_to_hour("reviewed_at"), "queue": empty_if_null("queue")}
        )
        .select(*COUNTED_REVIEWS.columns)
    )
    return start_batches(reviews_df, detail_table, pacing, process_batch)
