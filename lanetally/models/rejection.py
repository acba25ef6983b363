"""Prediction of an event's rejection probability, used to prioritise the review queue."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.dates import twelve_hour_time
from lanetally.functions.numbers import log_odds, sum_or_zero
from lanetally.functions.text import cleaned, trimmed
from lanetally.models.evaluation import EvaluationResult, evaluate
from lanetally.operators.rows import skew_join, union_all, drop_redelivered_rows
from lanetally.period import REPORTING_MONTH
from lanetally.programme import STATE
from lanetally.scratch import materialize
from lanetally.sources.landing import read_landing_table

# Smoothing pseudo-count, which shrinks cameras with few reviews towards the base rejection rate.
PRIOR_REVIEWS = 20
MIN_PROBABILITY = 1e-6

_FEATURE_COLUMNS = ("cam_type", "movement", "is_home_plate", "hour")


def score_holdout_reviews(reviews: DataFrame, cutoff: date) -> EvaluationResult:
    """Train on decisions before ``cutoff`` and predict a rejection ``probability`` for the rest.

    The model is a logistic regression on features known before a review: camera type, movement,
    plate, hour of day and the camera's historical rejection rate. Cameras are target-encoded
    through a lookup table, so the model does not grow with the number of cameras.
    """
    events = _extract_labeled_events(reviews)
    is_training = F.to_date("reviewed_at") < cutoff
    training_counts = materialize(
        events.filter(is_training)
        .groupBy("location_code", *_FEATURE_COLUMNS, "rejected")
        .agg(F.count("*").alias("reviews"))
    )
    rejected_count = sum_or_zero("reviews", where=F.col("rejected"))
    total_count = sum_or_zero("reviews")
    (base_rate,) = training_counts.agg(
        (rejected_count + 0.5) / (total_count + 1)
    ).first()

    smoothed_rate = (rejected_count + base_rate * PRIOR_REVIEWS) / (
        total_count + PRIOR_REVIEWS
    )
    camera_encodings = training_counts.groupBy("location_code").agg(
        F.round(log_odds(smoothed_rate) - log_odds(F.lit(base_rate)), 1).alias("record")
    )

    def add_camera_encoding(df: DataFrame, spread_by: tuple[str, ...]) -> DataFrame:
        return skew_join(df, camera_encodings, ["location_code"], spread_by).fillna(
            {"record": 0.0}
        )

    # Aggregate cameras with the same rounded encoding, so training scans a small weighted table.
    model = _build_regression_pipeline().fit(
        add_camera_encoding(
            union_all([training_counts, _uniform_prior_rows(reviews.sparkSession)]),
            _FEATURE_COLUMNS,
        )
        .groupBy(
            "record", *_FEATURE_COLUMNS, F.col("rejected").cast("double").alias("label")
        )
        .agg(total_count.alias("reviews"))
        .transform(materialize)
    )

    lower_clipped = F.greatest(
        F.get(vector_to_array("chances"), 1), F.lit(MIN_PROBABILITY)
    )
    probability = F.least(lower_clipped, F.lit(1 - MIN_PROBABILITY))
    predictions = model.transform(
        add_camera_encoding(events.filter(~is_training), ("review_id",))
    ).select("review_id", "rejected", probability.alias("probability"))
    losses = _log_loss(F.col("probability")), _log_loss(F.lit(base_rate))
    return evaluate(predictions, "log loss of the rejection model", *losses)


def predict_review_rejection(
    spark: SparkSession,
    landing_dir: str,
    cutoff: date = REPORTING_MONTH.start,
    report_dir: str | None = None,
) -> DataFrame:
    """Return the rejection probability and actual outcome of each review on or after ``cutoff``.

    The model and baseline log losses are appended to the table in ``report_dir``.
    """
    result = score_holdout_reviews(
        read_landing_table(spark, landing_dir, "review_details"), cutoff
    )
    result.report(report_dir)
    return result.rows


def _extract_labeled_events(reviews: DataFrame) -> DataFrame:
    decided_reviews = reviews.filter(F.col("stage").isin("Issued", "Rejected"))
    passthrough_columns = ("review_id", "reviewed_at", "location_code", "cam_type")
    return drop_redelivered_rows(
        decided_reviews,
        *passthrough_columns,
        "movement",
        "plate_state",
        "vio_date",
        "stage",
    ).select(
        *passthrough_columns,
        F.lower(cleaned("movement")).alias("movement"),
        (F.upper(trimmed("plate_state")) == STATE).alias("is_home_plate"),
        F.hour(twelve_hour_time("vio_date")).alias("hour"),
        (F.col("stage") == "Rejected").alias("rejected"),
    )


def _build_regression_pipeline() -> Pipeline:
    """Build the pipeline. Feature hashing gives null and unseen values no weight, not an error."""
    hasher = FeatureHasher(
        inputCols=[*_FEATURE_COLUMNS, "record"],
        categoricalCols=["hour"],
        outputCol="features",
        numFeatures=4096,
    )
    classifier = LogisticRegression(
        weightCol="reviews", probabilityCol="chances", regParam=3e-3, tol=1e-4
    )
    return Pipeline(stages=[hasher, classifier])


def _uniform_prior_rows(spark: SparkSession) -> DataFrame:
    """Return one featureless row per class, so training works even if a class is missing."""
    outcomes = spark.range(2, numPartitions=1)
    return outcomes.select(
        (F.col("id") == 1).alias("rejected"), F.lit(1).alias("reviews")
    )


def _log_loss(probability: Column) -> Column:
    return -F.log(F.when(F.col("rejected"), probability).otherwise(1 - probability))
