"""Reports on the review outcomes of red-light and over-height events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import (
    truncate_to_month,
    seconds_between,
    twelve_hour_time,
)
from lanetally.functions.numbers import sum_or_zero
from lanetally.functions.text import cleaned, empty_if_null, trimmed
from lanetally.operators.asof import join_latest_reading
from lanetally.operators.rows import (
    latest_per_key,
    with_column_evaluated_once,
    drop_redelivered_rows,
)
from lanetally.operators.selection import (
    numeric_location_filter,
    single_site_type_filter,
    site_type_filter,
    all_not_null,
)
from lanetally.period import ALL_DATES, REPORTING_WINDOW, DateWindow
from lanetally.programme import ALL_LOCATIONS, ALL_TYPES, OVER_HEIGHT, RED_LIGHT, STATE
from lanetally.scratch import materialize
from lanetally.sources.downloads import parse_self_tests
from lanetally.sources.landing import read_landing_table

SELF_TEST_VALIDITY = timedelta(hours=24)

# Approximate quantiles have a rank error of at most 1/10,000 of the group's rows; HyperLogLog
# distinct counts have a standard error of 0.8 percent.
QUANTILE_ACCURACY = 10_000
SKETCH_LOG_SIZE = 14


def with_violation_time(
    reviews: DataFrame, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Add ``violation_time``, dropping reviews where it is unparseable or outside ``window``."""
    parsed = with_column_evaluated_once(
        reviews, "violation_time", twelve_hour_time("vio_date")
    )
    return parsed.filter(all_not_null("violation_time")).filter(
        window.contains(_violation_day())
    )


def approval_outcomes(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    location: str = ALL_LOCATIONS,
    cam_type: str | None = None,
) -> DataFrame:
    """Sum approvals and disapprovals by camera type, violation date and review status.

    ``window`` filters on the review date, not the violation date. ``cam_type`` optionally
    restricts the report to RL or OH.
    """
    filtered = _read_reviews(spark, landing_dir).filter(
        single_site_type_filter(cam_type)
        & window.contains(F.to_date("reviewed_at"))
        & numeric_location_filter(location)
        & F.col("review_status").isNotNull()
    )
    reviews = drop_redelivered_rows(
        filtered,
        "review_id",
        "cam_type",
        "vio_date",
        "review_status",
        "disapproved",
        "approved",
    )
    return (
        with_violation_time(reviews)
        .groupBy(
            "cam_type",
            _violation_day().alias("vio_date"),
            trimmed("review_status").alias("review_status"),
        )
        .agg(
            *(
                sum_or_zero(outcome).alias(outcome)
                for outcome in ("disapproved", "approved")
            )
        )
    )


def expired_by_location(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    location: str = ALL_LOCATIONS,
) -> DataFrame:
    """Count each camera's red-light events that expired unreviewed and their share of its total."""
    filtered = _read_reviews(spark, landing_dir, RED_LIGHT).filter(
        window.contains(F.to_date(twelve_hour_time("vio_date")))
        & numeric_location_filter(location)
    )
    return (
        filtered.filter(all_not_null("location_code", "event_number"))
        .groupBy("location_code", "event_number")
        .agg(F.bool_or(F.col("stage") == "Expired").alias("has_expired"))
        .groupBy("location_code")
        .agg(F.count_if("has_expired").alias("expired"), F.count("*").alias("events"))
        .filter(F.col("expired") > 0)
        .withColumn("expired_share", F.col("expired") / F.col("events"))
    )


def in_state_vs_out_of_state(
    spark: SparkSession, landing_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Count issued red-light violations per month by in-state and out-of-state plates.

    Rows with a blank plate state count only towards the total.
    """
    issued = drop_redelivered_rows(
        _read_issued_reviews(spark, landing_dir, RED_LIGHT),
        "review_id",
        "vio_date",
        "plate_state",
    )
    is_in_state = F.upper(cleaned("plate_state")) == STATE
    return (
        with_violation_time(issued, window)
        .groupBy(truncate_to_month(_violation_day()).alias("month"))
        .agg(
            F.count("*").alias("t_count"),
            F.count_if(is_in_state).alias("in_state"),
            F.count_if(~is_in_state).alias("out_state"),
        )
    )


def straight_vs_right_turn(
    spark: SparkSession,
    landing_dir: str,
    window: DateWindow = ALL_DATES,
    location: str = ALL_LOCATIONS,
) -> DataFrame:
    """Count red-light events per camera and day by movement, using each event's latest review."""
    reviews = _read_reviews(spark, landing_dir, RED_LIGHT).filter(
        all_not_null("event_number")
    )
    events = latest_per_key(reviews, ["event_number"], ["review_id"])
    filtered = events.filter(all_not_null("location_code")).filter(
        numeric_location_filter(location)
    )

    movement = F.lower(trimmed("movement"))
    straight = F.count_if(movement == "straight")
    right_turn = F.count_if(movement == "right turn")
    return (
        with_violation_time(filtered, window)
        .groupBy("location_code", _violation_day().alias("violation_date"))
        .agg(
            straight.alias("straight"),
            right_turn.alias("right_turn"),
            (F.count("*") - straight - right_turn).alias("other"),
        )
    )


def violations_issued_by_location(
    spark: SparkSession, landing_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Count issued red-light violations per camera in ``window``, with each camera's share."""
    filtered = _read_issued_reviews(spark, landing_dir, RED_LIGHT).filter(
        all_not_null("location_code")
    )
    issued = drop_redelivered_rows(filtered, "review_id", "location_code", "vio_date")
    # Materialize this small aggregate so the grand total does not rescan the reviews.
    camera_totals = materialize(
        with_violation_time(issued, window)
        .groupBy("location_code")
        .agg(
            F.count("*").alias("issued"),
            F.min("violation_time").alias("first_violation"),
            F.max("violation_time").alias("last_violation"),
        )
    )
    return camera_totals.withColumn(
        "share", F.col("issued") / camera_totals.select(F.sum("issued")).scalar()
    )


def issued_without_passed_test(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find issued over-height violations whose latest prior self-test is missing or did not pass.

    ``finding`` is ``untested`` if the camera had no test in the preceding 24 hours, otherwise
    ``not passed``.
    """
    filtered = _read_issued_reviews(spark, landing_dir, OVER_HEIGHT).filter(
        all_not_null("location_code")
    )
    issued = with_violation_time(
        drop_redelivered_rows(filtered, "review_id", "location_code", "vio_date")
    )
    self_tests = parse_self_tests(
        read_landing_table(spark, landing_dir, "csv_reports")
    ).rows.select(
        F.col("location_code").alias("camera"),
        "test_time",
        "result",
        "file_id",
        "record_no",
    )
    joined = join_latest_reading(
        issued.drop("vio_date").withColumn(
            "camera", F.col("location_code").cast("string")
        ),
        self_tests,
        key="camera",
        event_time="violation_time",
        reading_time="test_time",
        look_back=SELF_TEST_VALIDITY,
        tie_break=["file_id", "record_no"],
    )
    return joined.filter(~F.lower("reading.result").eqNullSafe("pass")).select(
        "review_id",
        "location_code",
        "violation_time",
        "reading.test_time",
        F.when(F.col("reading").isNull(), "untested")
        .otherwise("not passed")
        .alias("finding"),
    )


def approx_review_lag_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 review lag in minutes, per camera type and queue."""
    reviewed = _read_reviews(spark, landing_dir).filter(all_not_null("reviewed_at"))
    reviews = drop_redelivered_rows(
        reviewed, "review_id", "cam_type", "queue", "vio_date", "reviewed_at"
    )
    violation_time = F.col("violation_time")
    reviewed_at = F.col("reviewed_at")
    lag_minutes = F.floor(seconds_between(violation_time, reviewed_at) / 60)
    quantiles = F.percentile_approx(lag_minutes, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_violation_time(reviews)
        .filter(reviewed_at >= violation_time)
        .groupBy("cam_type", empty_if_null("queue").alias("queue"))
        .agg(
            F.count("*").alias("reviews"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def approx_rolling_distinct(
    spark: SparkSession, landing_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct events and cameras reviewed in the ``days`` ending on each review date.

    Reviews are aggregated once into daily HyperLogLog sketches, so only the sketches are
    exploded across the rolling windows.
    """
    distinct_cols = {"events": "event_number", "locations": "location_code"}
    daily_sketches = (
        _read_reviews(spark, landing_dir)
        .filter(all_not_null("reviewed_at"))
        .groupBy("cam_type", F.to_date("reviewed_at").alias("day"))
        .agg(
            *(
                F.hll_sketch_agg(col, SKETCH_LOG_SIZE).alias(name)
                for name, col in distinct_cols.items()
            )
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("cam_type", F.date_add("day", F.col("age")).alias("date"))
        .agg(
            F.bool_or(F.col("age") == 0).alias("has_reviews"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
        .filter("has_reviews")
        .drop("has_reviews")
    )


def _read_reviews(
    spark: SparkSession, landing_dir: str, cam_type: str = ALL_TYPES
) -> DataFrame:
    return read_landing_table(spark, landing_dir, "review_details").filter(
        site_type_filter(cam_type)
    )


def _read_issued_reviews(
    spark: SparkSession, landing_dir: str, cam_type: str
) -> DataFrame:
    return _read_reviews(spark, landing_dir, cam_type).filter(
        F.col("stage") == "Issued"
    )


def _violation_day() -> Column:
    return F.to_date("violation_time")
