import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanetally.models import attribution, forecast, imputation, profiles, rejection
from lanetally.period import REPORTING_MONTH, DateWindow
from lanetally.plans import duckdb_sql
from lanetally.plans.views import read_table
from lanetally.programme import SHARED_ACCOUNT
from lanetally.sources.landing import read_landing_table
from lanetally.store.schema import FINANCIAL, TRAFFIC_COUNTS
from tests.builders import (
    RED_LIGHT_RENTAL_ACCOUNT,
    SPEED_RENTAL_ACCOUNT,
    at,
    create_df,
    jan,
    review,
)
from tests.comparison import collect_sorted_rows, run_sql


def create_traffic_df(spark, rows):
    return create_df(spark, TRAFFIC_COUNTS.ddl, rows)


def test_imputation_recovers_multiplicative_counts_or_null_if_unidentifiable(spark):
    observed = {"A": (1, 4), "B": (1, 2), "C": (2, 3), "D": (4, 7), "apart": (5,)}
    level = {"A": 1, "B": 1000, "C": 7, "D": 30, "apart": 2}
    rows = [
        (code, jan(day), level[code] * (day + 1))
        for code in observed
        for day in observed[code]
    ]
    estimates_df = imputation.estimate_missing_days(
        create_traffic_df(spark, [*rows, ("A", jan(2), 0)])
    )
    assert collect_sorted_rows(estimates_df) == [
        ("A", jan(2), pytest.approx(3)),
        ("A", jan(3), pytest.approx(4)),
        ("D", jan(5), None),
        ("D", jan(6), None),
    ]


def test_imputation_matches_iterative_proportional_fitting(spark, season_dir):
    cells = [
        row for row in run_sql(season_dir, duckdb_sql.TRAFFIC_COUNTS) if row[2] > 0
    ]
    codes, days = (sorted({cell[axis] for cell in cells}) for axis in (0, 1))
    counts = np.zeros((len(codes), len(days)))
    for code, day, count in cells:
        counts[codes.index(code), days.index(day)] = count
    day_factors = np.ones(len(days))
    for _ in range(200):
        camera_factors = counts.sum(axis=1) / ((counts > 0) @ day_factors)
        day_factors = counts.sum(axis=0) / (camera_factors @ (counts > 0))

    estimates = imputation.impute_missing_traffic(spark, season_dir).collect()
    assert len(estimates) > 100
    for code, day, estimate in estimates:
        if day in days:
            assert estimate == pytest.approx(
                camera_factors[codes.index(code)] * day_factors[days.index(day)]
            )
        else:
            assert estimate is None


def test_day_factors_converge_with_minimal_overlap_between_cameras():
    rng = np.random.default_rng(6)
    true_factors = rng.uniform(0.5, 2, 60)
    observed_mask = np.eye(59, 60) + np.eye(59, 60, 1)
    counts = observed_mask * np.outer(np.exp(rng.normal(7, 2, 59)), true_factors)

    def predict_day_totals(factors):
        return factors * (
            counts.sum(axis=1) / (observed_mask @ factors) @ observed_mask
        )

    ratios = (
        imputation.solve_day_factors(counts.sum(axis=0), predict_day_totals)
        / true_factors
    )
    assert ratios == pytest.approx(ratios[0], rel=1e-5)


def test_forecast_beats_mean_baseline_on_holdout_month(spark, season_dir, tmp_path):
    rows = forecast.forecast_traffic(
        spark, season_dir, report_dir=str(tmp_path)
    ).collect()
    training_means_sql = f"""
        SELECT location_code, avg(count) FROM ({duckdb_sql.TRAFFIC_COUNTS})
        WHERE date < DATE '2024-02-01' AND count > 0 GROUP BY 1 HAVING count(*) >= 14
    """
    means = dict(run_sql(season_dir, training_means_sql))
    assert sorted(row[:2] for row in rows) == sorted(
        product(means, REPORTING_MONTH.days())
    )

    observed_rows = [row for row in rows if (row.actual or 0) > 0]
    model_mae = np.mean([abs(row.forecast - row.actual) for row in observed_rows])
    baseline_mae = np.mean(
        [abs(means[row.location_code] - row.actual) for row in observed_rows]
    )
    assert model_mae < 0.5 * baseline_mae
    (reported_losses,) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "model", "baseline"
    )
    assert reported_losses == pytest.approx((model_mae, baseline_mae))


def test_forecast_ignores_outliers_future_data_and_short_histories(spark):
    rows = [
        ("A", jan(day), 9000 if day == 1 else 100) for day in range(1, 22) if day % 7
    ]
    rows += [
        ("A", jan(22), 5),
        ("A", jan(23), 0),
        *(("B", jan(day), 1) for day in range(9, 25)),
    ]
    result = forecast.forecast_by_weekday(
        create_traffic_df(spark, rows), DateWindow(jan(22), jan(28))
    )
    actuals = {22: 5, 23: 0}
    expected = [("A", jan(day), actuals.get(day), 100.0) for day in range(22, 29)]
    assert (collect_sorted_rows(result.rows.drop("baseline")), result.model_loss) == (
        expected,
        95,
    )


def test_clusters_are_compact_and_independent_of_partitioning(spark, season_dir):
    profiles_df = profiles.build_weekday_profiles(
        read_table(spark, season_dir, TRAFFIC_COUNTS)
    )
    clustered_df = profiles.cluster_profiles(profiles_df)
    members = defaultdict(list)
    for row in clustered_df.collect():
        members[row.cluster].append(row.profile)

    def compute_sse(points):
        return ((points - np.mean(points, axis=0)) ** 2).sum()

    assert sorted(members) == [0, 1, 2, 3]
    assert sum(map(compute_sse, members.values())) < 0.1 * compute_sse(
        sum(members.values(), [])
    )
    assert collect_sorted_rows(
        profiles.cluster_profiles(profiles_df.repartition(5))
    ) == collect_sorted_rows(clustered_df)


@pytest.mark.parametrize("weekends", [[], [5], [1, 2, 3, 9000]], ids=len)
def test_few_distinct_profiles_get_separate_clusters_regardless_of_volume(
    spark, weekends
):
    rows = [
        (
            f"{profile_id}x{volume}",
            jan(day),
            volume * (weekend_count if day > 5 else 1000),
        )
        for profile_id, weekend_count in enumerate(weekends)
        for volume in (1, 3)
        for day in range(1, 8)
    ]
    profiles_df = profiles.build_weekday_profiles(
        create_traffic_df(spark, [*rows, ("mondays", jan(1), 5)])
    )
    assert collect_sorted_rows(
        profiles.cluster_profiles(profiles_df), "location_code", "cluster"
    ) == [
        (f"{profile_id}x{volume}", profile_id)
        for profile_id in range(len(weekends))
        for volume in (1, 3)
    ]


def test_rejection_model_beats_base_rate_on_holdout_reviews(spark, season_dir):
    reviews_df = read_landing_table(spark, season_dir, "review_details")
    result = rejection.score_holdout_reviews(reviews_df, REPORTING_MONTH.start)
    rows = result.rows.collect()
    log_losses = [
        -math.log(prob if rejected else 1 - prob) for _, rejected, prob in rows
    ]
    assert np.mean(log_losses) == pytest.approx(result.model_loss)
    assert result.model_loss < 0.92 * result.baseline_loss

    holdout_sql = """
        SELECT DISTINCT review_id, stage = 'Rejected' FROM review_details
        WHERE stage IN ('Issued', 'Rejected') AND reviewed_at >= DATE '2024-02-01' ORDER BY 1
    """
    assert sorted(row[:2] for row in rows) == run_sql(season_dir, holdout_sql)


@pytest.mark.parametrize("history", [0, 5], ids=["no history", "never rejected"])
def test_scores_edge_case_reviews_without_label_leakage(spark, land, history):
    null_features = {
        "location_code": None,
        "movement": None,
        "plate_state": None,
        "reviewed_at": at(32, 0),
    }
    reviews = [
        review(1, None, **null_features),
        review(2, None, stage="Rejected", **null_features),
    ]
    reviews += [
        review(3, "###", location_code=9, movement="U-turn", reviewed_at=at(40))
    ]
    landing_dir = land(review_details=reviews + [review(4)] * history)
    probs = [
        row[2]
        for row in collect_sorted_rows(
            rejection.predict_review_rejection(spark, landing_dir)
        )
    ]
    assert len(probs) == 3 and probs[0] == probs[1] and all(0 < p < 1 for p in probs)


def test_attribution_recovers_masked_programmes_from_payees(spark, season_dir):
    account = F.col("legacy_account_no")
    labeled_df = read_table(spark, season_dir, FINANCIAL).filter(
        account.isin(RED_LIGHT_RENTAL_ACCOUNT, SPEED_RENTAL_ACCOUNT)
    )
    true_accounts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(labeled_df, *FINANCIAL.key, "legacy_account_no")
    }
    is_masked = F.pmod(F.xxhash64("journal_entry_no"), F.lit(3)) == 0
    masked_account = F.when(is_masked, SHARED_ACCOUNT).otherwise(account)
    masked_df = labeled_df.withColumn("legacy_account_no", masked_account)

    rows = attribution.split_shared_account(masked_df).collect()
    is_correct = [
        (row.program == "RL") == (true_accounts[row[:2]] == RED_LIGHT_RENTAL_ACCOUNT)
        for row in rows
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.85


def test_attribution_preserves_amounts_and_splits_evenly_without_evidence(
    spark, awkward_dir
):
    rows = sorted(attribution.attribute_shared_account(spark, awkward_dir).collect())
    assert [row.red_light_probability for row in rows] == [0.75, 0.75, 0.5]
    assert all(row.red_light_amount + row.speed_amount == row.amount for row in rows)
