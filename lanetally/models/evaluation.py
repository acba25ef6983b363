"""Evaluation of model predictions against a baseline on holdout data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.scratch import new_scratch_path, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predicted ``rows`` and mean model and baseline losses, which are None without actuals."""

    rows: DataFrame
    measure: str
    model_loss: float | None
    baseline_loss: float | None

    def report(self, report_dir: str | None = None) -> None:
        """Log both losses and append them to a Parquet table for tracking model drift."""
        log.info(
            "%s: model %s, baseline %s",
            self.measure,
            self.model_loss,
            self.baseline_loss,
        )
        spark = self.rows.sparkSession
        losses = spark.range(1, numPartitions=1).select(
            F.current_timestamp().alias("evaluated_at"),
            F.lit(self.measure).alias("measure"),
            F.lit(self.model_loss).cast("double").alias("model"),
            F.lit(self.baseline_loss).cast("double").alias("baseline"),
        )
        losses.write.mode("append").parquet(
            report_dir or new_scratch_path(spark, "losses")
        )


def evaluate(
    predictions: DataFrame, measure: str, model_loss: Column, baseline_loss: Column
) -> EvaluationResult:
    """Materialize the predictions and compute the mean model and baseline losses."""
    predictions = materialize(predictions)
    return EvaluationResult(
        predictions,
        measure,
        *predictions.agg(F.avg(model_loss), F.avg(baseline_loss)).first()
    )
