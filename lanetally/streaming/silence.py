"""Monitor incoming vehicle counts for red-light cameras that have stopped reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanetally.operators.selection import all_not_null
from lanetally.sources.landing import LandingZone
from lanetally.store.schema import Field, Table
from lanetally.store.tables import Store
from lanetally.streaming.pacing import CATCH_UP, Pacing, start_batches

INACTIVITY_THRESHOLD_DAYS = 3

CAMERA_ACTIVITY = Table(
    "signs_of_life",
    (
        Field("location_code", "bigint"),
        Field("first_date", "date"),
        Field("last_date", "date"),
        Field("days_reported", "bigint"),
    ),
    key=("location_code",),
)


def stream_signs_of_life(
    landing: LandingZone, store: Store, pacing: Pacing = CATCH_UP
) -> StreamingQuery:
    """Upsert each camera's first date, last date and days reported into ``signs_of_life``.

    The state for each camera is its set of distinct dates. It grows by at most one entry per
    calendar day and handles duplicate and late records without a watermark.
    """
    activity_df = (
        landing.stream("vehicle_passes", pacing.files_per_batch)
        .filter(all_not_null("location_code", "ddate", "veh_pass"))
        .groupBy("location_code")
        .agg(
            F.min("ddate").alias("first_date"),
            F.max("ddate").alias("last_date"),
            F.array_size(F.collect_set("ddate")).alias("days_reported"),
        )
    )
    activity_table = store.create(CAMERA_ACTIVITY)
    return start_batches(activity_df, activity_table, pacing, activity_table.upsert)


def detect_silent_cameras(
    store: Store, threshold_days: int = INACTIVITY_THRESHOLD_DAYS
) -> DataFrame:
    """Return every camera with the days since its last report and a ``silent`` flag.

    Inactivity is measured against the latest date reported by any camera, not the wall clock, so
    a late vendor delivery does not flag every camera.
    """
    activity_df = store.read(CAMERA_ACTIVITY)
    days_silent = F.datediff(
        activity_df.select(F.max("last_date")).scalar(), "last_date"
    )
    return activity_df.withColumn("days_silent", days_silent).withColumn(
        "silent", F.col("days_silent") >= threshold_days
    )
