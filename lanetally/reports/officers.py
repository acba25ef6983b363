"""Reports on officer reviews of speed-camera events and their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import truncate_to_month
from lanetally.functions.text import trimmed
from lanetally.operators.ordered import (
    add_running_aggregates,
    running_sum,
    assign_range_partitions,
)
from lanetally.operators.rows import skew_join
from lanetally.operators.selection import all_not_null
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.views import read_table
from lanetally.scratch import materialize
from lanetally.sources.landing import read_landing_table
from lanetally.sources.workbooks import parse_actions
from lanetally.store.schema import REJECTIONS


def compare_officers(actions: DataFrame) -> DataFrame:
    """Compute each officer's workload, rejection rate and peer rejection rate.

    The peer rate covers the other officers in the same district.
    """
    officer_totals = materialize(
        actions.filter(all_not_null("officer_name", "reviewed", "rejected"))
        .groupBy("client_code", F.upper(trimmed("officer_name")).alias("officer"))
        .agg(
            F.count_distinct("action_date").alias("days"),
            F.sum("reviewed").alias("reviewed"),
            F.sum("rejected").alias("rejected"),
        )
    )
    district_totals = officer_totals.groupBy("client_code").agg(
        F.sum("reviewed").alias("all_reviewed"), F.sum("rejected").alias("all_rejected")
    )
    peer_counts = (
        F.col(f"all_{name}") - F.col(name) for name in ("rejected", "reviewed")
    )
    return skew_join(
        officer_totals, district_totals, ["client_code"], spread_by=["officer"]
    ).select(
        *officer_totals.columns,
        F.try_divide("rejected", "reviewed").alias("reject_rate"),
        F.try_divide(*peer_counts).alias("peer_rate"),
    )


def rank_reasons(rejections: DataFrame) -> DataFrame:
    """Rank each month's rejection reasons by frequency, with their share and cumulative share.

    Reasons are free text, so their cardinality per month is unbounded.
    """
    reason_totals = (
        rejections.filter(F.col("total") > 0)
        .groupBy(
            truncate_to_month("date").alias("month"),
            F.lower(trimmed("reject_reason")).alias("reason"),
        )
        .agg(F.sum("total").alias("rejections"))
    )
    rejection_count = F.col("rejections")
    order_by = [F.desc("rejections"), "reason"]
    partitioned = assign_range_partitions(reason_totals, ["month"], order_by)
    ranked = add_running_aggregates(
        partitioned,
        ["month"],
        order_by,
        ahead=running_sum(F.lit(1)),
        theirs=running_sum(rejection_count),
    )
    # Safe to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        partitioned.groupBy("month").agg(F.sum(rejection_count).alias("of_month"))
    )
    return ranked.join(monthly_totals, "month").select(
        "month",
        "reason",
        "rejections",
        (F.col("ahead") + 1).cast("int").alias("place"),
        (rejection_count / F.col("of_month")).alias("share"),
        ((F.col("theirs") + rejection_count) / F.col("of_month")).alias(
            "cumulative_share"
        ),
    )


def officer_scorecard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each officer with their peers in the same district."""
    workbooks = read_landing_table(spark, landing_dir, "officer_workbooks")
    return compare_officers(parse_actions(workbooks).rows)


def reject_reason_ranking(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Rank the rejection reasons for speed-camera events within each month."""
    return rank_reasons(read_table(spark, data_dir, REJECTIONS, window))
