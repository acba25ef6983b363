"""Per-camera traffic reports: weekly calendar, outages and anomalies.

The traffic table has one row per camera and day, so every window partition here is bounded by
the number of calendar days.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.functions.dates import format_date
from lanetally.operators.selection import all_not_null
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.views import read_table
from lanetally.store.schema import TRAFFIC_COUNTS

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# The anomaly baseline uses the same weekday in the previous four weeks and requires at least
# three positive counts.
HISTORY_WEEKS = 4
MIN_HISTORY_POINTS = 3
ANOMALY_FACTOR = 2


def pivot_by_weekday(traffic: DataFrame) -> DataFrame:
    """Pivot counts to one row per camera and week (Monday to Sunday), with a column per day."""
    weekday = F.weekday("date")
    return (
        traffic.groupBy("location_code", F.date_sub("date", weekday).alias("week_of"))
        .agg(
            *(
                F.max(F.when(weekday == index, F.col("count"))).alias(name)
                for index, name in enumerate(WEEKDAYS)
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("week_of", format_date("week_of"))
    )


def find_outages(traffic: DataFrame) -> DataFrame:
    """Find the date gaps between each camera's days with a positive count."""
    prev_active_date = F.lag("date").over(
        Window.partitionBy("location_code").orderBy("date")
    )
    gaps = traffic.filter(F.col("count") > 0).select(
        "location_code",
        F.date_add(prev_active_date, 1).alias("first_day"),
        F.date_sub("date", 1).alias("last_day"),
        (F.datediff("date", prev_active_date) - 1).alias("days"),
    )
    return gaps.filter(F.col("days") > 0)


def find_anomalies(traffic: DataFrame) -> DataFrame:
    """Find counts below half or above twice the median of the weekday's recent positive counts."""
    count = F.col("count")
    baseline = F.col("usual")
    history = F.col("history")
    history_window = (
        Window.partitionBy("location_code", F.weekday("date"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7 * HISTORY_WEEKS, -7)
    )
    recent_counts = F.sort_array(
        F.collect_list(F.when(count > 0, count)).over(history_window)
    )
    median_index = (F.array_size(history) - 1) / 2
    lower, upper = (
        F.get(history, round_fn(median_index).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    direction = F.when(count < baseline / ANOMALY_FACTOR, "low").when(
        count > baseline * ANOMALY_FACTOR, "high"
    )
    return (
        traffic.withColumn("history", recent_counts)
        .filter(F.array_size(history) >= MIN_HISTORY_POINTS)
        .select("location_code", "date", "count", ((lower + upper) / 2).alias("usual"))
        .withColumn("direction", direction)
        .filter(all_not_null("direction"))
    )


def traffic_calendar(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report both vendors' traffic counts as a weekly calendar."""
    return pivot_by_weekday(read_table(spark, data_dir, TRAFFIC_COUNTS, window))


def camera_outages(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report date ranges with no traffic between each camera's first and last active day."""
    return find_outages(read_table(spark, data_dir, TRAFFIC_COUNTS, window))


def traffic_anomalies(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report daily counts that are outliers against the camera's baseline for that weekday."""
    history_start = window.start and window.start - timedelta(weeks=HISTORY_WEEKS)
    traffic = read_table(
        spark, data_dir, TRAFFIC_COUNTS, DateWindow(history_start, window.end)
    )
    return find_anomalies(traffic).filter(window.contains(F.col("date")))
