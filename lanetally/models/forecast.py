"""Forecasts of each camera's daily traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.models.evaluation import EvaluationResult, evaluate
from lanetally.period import REPORTING_MONTH, DateWindow
from lanetally.plans.views import read_table
from lanetally.scratch import materialize
from lanetally.store.schema import TRAFFIC_COUNTS

MIN_TRAINING_DAYS = 14


def forecast_by_weekday(traffic: DataFrame, horizon: DateWindow) -> EvaluationResult:
    """Forecast ``horizon`` from the positive counts before it, and score it against actuals.

    A day's ``forecast`` is the camera's median for that weekday, falling back to its overall
    median. Weekly seasonality explains most of the variation, and the median is robust to spikes,
    holidays and incomplete counts. The ``baseline`` is the camera's mean.
    """
    days = horizon.days()
    count = F.col("count")
    traffic = materialize(traffic.filter(F.col("date") <= days[-1]))

    # Exact medians are affordable because a camera has one count per day.
    weekday_medians = (
        F.median(F.when(F.weekday("date") == weekday, count)) for weekday in range(7)
    )
    camera_stats = (
        traffic.filter((F.col("date") < days[0]) & (count > 0))
        .groupBy("location_code")
        .agg(
            F.count("*").alias("training_days"),
            F.avg(count).alias("baseline"),
            F.median(count).alias("any_day"),
            F.array(*weekday_medians).alias("week"),
        )
        .filter(F.col("training_days") >= MIN_TRAINING_DAYS)
    )
    forecasts = (
        camera_stats.withColumn(
            "date", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1])))
        )
        .join(
            traffic.filter(horizon.contains(F.col("date"))),
            ["location_code", "date"],
            "left",
        )
        .select(
            "location_code",
            "date",
            count.alias("actual"),
            F.coalesce(F.get("week", F.weekday("date")), "any_day").alias("forecast"),
            "baseline",
        )
    )
    actual = F.when(F.col("actual") > 0, F.col("actual"))
    errors = (
        F.abs(F.col(predictor) - actual) for predictor in ("forecast", "baseline")
    )
    return evaluate(forecasts, "absolute error of the traffic forecast", *errors)


def forecast_traffic(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_MONTH,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast each camera's daily traffic for ``window``, with actual counts where available.

    The model and baseline errors are appended to the table in ``report_dir``.
    """
    result = forecast_by_weekday(read_table(spark, data_dir, TRAFFIC_COUNTS), window)
    result.report(report_dir)
    return result.rows.drop("baseline")
