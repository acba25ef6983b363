"""Imputation of traffic counts missed during camera outages.

A count is modelled as a camera factor times a day factor, fitted so that the observed cells
reproduce every camera's and every day's total. Given the day factors, the camera factors have a
closed form, so only the day factors are optimised. The model therefore has one parameter per
calendar day, regardless of the number of cameras. Each solver iteration is one Spark pass.
"""

import json
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.plans.views import read_table
from lanetally.scratch import cached, materialize
from lanetally.store.schema import TRAFFIC_COUNTS

# Weakly linked cameras amplify errors in the totals, so the tolerance is much tighter than the
# precision required of the estimates.
TOLERANCE = 1e-10
MAX_ITERATIONS = 5_000
LBFGS_HISTORY_SIZE = 200


def estimate_missing_days(traffic: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each day without a positive count in a camera's active period.

    The estimate is null when the camera and the day are not in the same connected component of
    observed cells, because their relative levels are then not identifiable.
    """
    observed = materialize(traffic.filter(F.col("count") > 0))
    daily = observed.groupBy(F.unix_date("date").alias("day")).agg(
        F.sum("count").alias("total")
    )
    day_numbers, day_totals = (
        np.array(sorted(daily.collect()), dtype=np.int64).reshape(-1, 2).T
    )

    indexed_days = F.posexplode(_array_literal(day_numbers, "int")).alias("slot", "day")
    calendar = F.broadcast(
        traffic.sparkSession.range(1, numPartitions=1)
        .select(indexed_days)
        .select("slot", F.date_from_unix_date("day").alias("date"))
    )
    cameras = materialize(
        observed.join(calendar, "date")
        .groupBy("location_code")
        .agg(
            F.sum("count").alias("total"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
            F.collect_list("date").alias("dates"),
        )
    )

    # Pre-aggregate cameras with the same observed days to reduce the data scanned in each pass.
    with cached(
        cameras.groupBy("slots").agg(F.sum("total").alias("total"))
    ) as patterns:
        components = _array_literal(
            _label_connected_days(patterns, len(day_totals)), "int"
        )
        factors = _array_literal(
            solve_day_factors(
                day_totals, lambda day_factors: _fitted_totals(patterns, day_factors)
            )
        )

    active_dates = F.sequence(F.array_min("dates"), F.array_max("dates"))
    estimate = F.col("level") * F.get(factors, "slot")
    return (
        cameras.withColumns(
            {
                "level": _camera_level(factors),
                "group": F.get(components, F.get("slots", 0)),
            }
        )
        .withColumn("date", F.explode(F.array_except(active_dates, "dates")))
        .join(calendar, "date", "left")
        .select(
            "location_code",
            "date",
            F.when(F.get(components, "slot") == F.col("group"), estimate).alias(
                "estimate"
            ),
        )
    )


def solve_day_factors(
    totals: np.ndarray, predict_totals: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Solve for the day factors at which ``predict_totals`` reproduces ``totals``.

    The residual is the gradient of a convex function of the log factors, which L-BFGS minimises.
    Iterative proportional fitting would also converge, but takes thousands of passes when groups
    of cameras have few days in common.
    """
    log_factors = np.zeros(len(totals))
    fitted = predict_totals(np.exp(log_factors))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step = None
    for _ in range(MAX_ITERATIONS):
        residual = fitted - totals
        if np.all(np.abs(residual) <= TOLERANCE * totals):
            return np.exp(log_factors)
        if step is None:
            step = _descent_direction(residual, np.maximum(fitted, totals), history)
        trial = predict_totals(np.exp(log_factors + step))
        if (trial - totals) @ step > -0.8 * (residual @ step):
            step = step / 2
            continue
        if step @ (trial - fitted) > 0:
            history.append((step, trial - fitted))
        log_factors = log_factors + step
        fitted = trial
        step = None
    raise RuntimeError(f"The day factors did not settle within {MAX_ITERATIONS} passes")


def impute_missing_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute traffic counts for outage days from the fitted camera and day factors."""
    return estimate_missing_days(read_table(spark, data_dir, TRAFFIC_COUNTS))


def _descent_direction(
    gradient: np.ndarray, curvature: np.ndarray, history: deque
) -> np.ndarray:
    """Return the L-BFGS direction, scaled so that no log factor changes by more than 2."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= curvature
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return -direction / max(1, np.abs(direction).max() / 2)


def _fitted_totals(patterns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Compute daily totals under ``factors``, with each camera scaled to its observed total."""
    levels = (
        patterns.withColumn("level", _camera_level(_array_literal(factors)))
        .select("level", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(F.sum("level"))
    )
    return factors * np.array([level for _, level in sorted(levels.collect())])


def _label_connected_days(patterns: DataFrame, num_days: int) -> np.ndarray:
    """Label each day with its connected component, where days sharing a camera are linked."""
    labels = np.arange(num_days)
    while True:
        label_lookup = _array_literal(labels, "int")
        pattern_labels = F.array_distinct(
            F.transform("slots", lambda slot: F.get(label_lookup, slot))
        )
        merges = (
            patterns.withColumn("lowest", F.array_min(pattern_labels))
            .withColumn("group", F.explode(pattern_labels))
            .filter(F.col("lowest") < F.col("group"))
            .groupBy("group")
            .agg(F.min("lowest"))
            .collect()
        )
        if not merges:
            return labels
        label_map = np.arange(num_days)
        for label, min_label in sorted(merges):
            label_map[label] = label_map[min_label]
        labels = label_map[labels]


def _camera_level(factors: Column) -> Column:
    factor_sum = F.aggregate(
        "slots", F.lit(0.0), lambda acc, slot: acc + F.get(factors, slot)
    )
    return F.col("total") / factor_sum


def _array_literal(values: np.ndarray, element_type: str = "double") -> Column:
    """Build a constant array from one JSON literal to avoid a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")
