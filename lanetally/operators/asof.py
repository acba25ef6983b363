"""An as-of join with a bounded look-back."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanetally.functions.dates import epoch, seconds_between
from lanetally.operators.rows import latest_per_key, union_all
from lanetally.scratch import materialize


def join_latest_reading(
    events: DataFrame,
    readings: DataFrame,
    key: str,
    event_time: str,
    reading_time: str,
    look_back: timedelta,
    tie_break: Sequence[str],
) -> DataFrame:
    """Join each event to the latest reading for its key within ``look_back``, bounds inclusive.

    The match is added as the struct column ``reading``, null if there is none. Ties on time go to
    the greatest ``tie_break``. Timestamps must be timezone-naive whole seconds.

    To avoid a range join, distinct event and reading timestamps are unioned and forward-filled
    per key and time bucket of length ``look_back``. A window partition is therefore bounded by
    the number of seconds in two buckets, even for a hot key.
    """
    look_back_seconds = int(look_back.total_seconds())
    time_bucket = F.floor(F.col("_second") / look_back_seconds)

    events = materialize(events)
    event_timestamps = (
        events.select(key, event_time)
        .distinct()
        .withColumn("_second", seconds_between(epoch(), F.col(event_time)))
        .withColumn("_period", time_bucket)
    )
    candidate_readings = (
        latest_per_key(readings, [key, reading_time], tie_break)
        .select(
            key,
            F.struct(*readings.columns).alias("reading"),
            seconds_between(epoch(), F.col(reading_time)).alias("_second"),
        )
        .withColumn("_period", F.explode(F.array(time_bucket, time_bucket + 1)))
    )

    fill_window = (
        Window.partitionBy(key, "_period")
        .orderBy("_second", F.asc_nulls_first(event_time))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        union_all([event_timestamps, candidate_readings])
        .select(
            key,
            event_time,
            F.last("reading", ignorenulls=True).over(fill_window).alias("reading"),
        )
        .filter(
            seconds_between(F.col("reading")[reading_time], F.col(event_time))
            <= look_back_seconds
        )
    )
    return events.join(matches, [key, event_time], "left")
