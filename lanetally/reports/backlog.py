"""Daily backlog of events awaiting a decision. The site's pending lists are only snapshots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.functions.dates import twelve_hour_time
from lanetally.functions.numbers import sum_or_zero
from lanetally.operators.rows import union_all
from lanetally.operators.selection import site_type_filter, all_not_null
from lanetally.period import REPORTING_WINDOW, DateWindow
from lanetally.programme import ALL_TYPES
from lanetally.sources.landing import read_landing_table

DECISION_STAGES = ("Issued", "Rejected")
AGED_AFTER_DAYS = 7


def compute_wait_intervals(reviews: DataFrame) -> DataFrame:
    """Return each event's ``opened`` and ``closed`` dates; ``closed`` is null while it is pending.

    An event opens on its violation date and closes on its first decision, but never before it
    opens. Events with no parseable timestamp and events that expired undecided are excluded.
    """
    stage = F.col("stage")
    events = reviews.filter(all_not_null("event_number")).groupBy(
        "cam_type", "event_number"
    )
    events = events.agg(
        F.min(F.to_date(twelve_hour_time("vio_date"))).alias("opened"),
        F.min(F.when(stage.isin(*DECISION_STAGES), F.to_date("reviewed_at"))).alias(
            "decided"
        ),
        F.bool_or(stage.eqNullSafe("Expired")).alias("expired"),
    )
    closed_date = F.when(F.isnotnull("decided"), F.greatest("opened", "decided"))
    eligible = events.filter(
        all_not_null("opened") & (F.isnotnull("decided") | ~F.col("expired"))
    )
    return eligible.select(
        "cam_type", "event_number", "opened", closed_date.alias("closed")
    )


def compute_daily_backlog(
    reviews: DataFrame, window: DateWindow, aged_after_days: int
) -> DataFrame:
    """Count ``opened`` and ``closed`` events, the end-of-day ``backlog`` and its ``aged`` subset
    per camera type and day.

    To avoid exploding events into one row per pending day, each emits at most three deltas, which
    are summed by day. Deltas before the window are assigned to the day before it starts. A running
    sum over the calendar then gives the daily balances.
    """
    days = window.days()
    baseline_date = days[0] - timedelta(1)
    aged_date = F.date_add("opened", aged_after_days + 1)
    aged_flag = (F.isnull("closed") | (F.col("closed") > aged_date)).cast("int")

    def build_delta(
        day: Column, opened: int, closed: int, aged: Column | int
    ) -> Column:
        fields = {"date": day, "opened": opened, "closed": closed, "aged": aged}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    event_deltas = F.array(
        build_delta(F.col("opened"), 1, 0, 0),
        build_delta(aged_date, 0, 0, aged_flag),
        build_delta(F.col("closed"), 0, 1, -aged_flag),
    )
    deltas = compute_wait_intervals(reviews).select("cam_type", F.inline(event_deltas))
    deltas = deltas.filter(F.col("date") <= days[-1])
    all_dates = F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1])))
    calendar = reviews.select("cam_type").distinct().withColumn("date", all_dates)
    daily_deltas = (
        union_all(
            [
                deltas.withColumn("date", F.greatest("date", F.lit(baseline_date))),
                calendar,
            ]
        )
        .groupBy("cam_type", "date")
        .agg(*(sum_or_zero(name).alias(name) for name in ("opened", "closed", "aged")))
    )
    running_window = Window.partitionBy("cam_type").orderBy("date")
    return daily_deltas.select(
        "cam_type",
        "date",
        "opened",
        "closed",
        F.sum(F.col("opened") - F.col("closed")).over(running_window).alias("backlog"),
        F.sum("aged").over(running_window).alias("aged"),
    ).filter(F.col("date") > baseline_date)


def review_backlog_by_day(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = REPORTING_WINDOW,
    cam_type: str = ALL_TYPES,
    aged_after_days: int = AGED_AFTER_DAYS,
) -> DataFrame:
    """Count pending events at the end of each day, and those older than ``aged_after_days``."""
    reviews = read_landing_table(spark, landing_dir, "review_details").filter(
        site_type_filter(cam_type)
    )
    return compute_daily_backlog(reviews, window, aged_after_days)
