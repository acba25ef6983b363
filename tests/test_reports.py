from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from lanetally.functions import duckdb_sql as sql
from lanetally.period import DateWindow
from lanetally.plans.duckdb_sql import AMBER_TIME_REJECTS
from lanetally.reports import (
    cameras,
    deployments,
    duckdb_sql,
    finance,
    reviews,
    traffic,
    violations,
)
from lanetally.store.schema import TRAFFIC_COUNTS, VIOLATIONS
from lanetally.sources.downloads import pending_client_approval
from tests.builders import at, camera_page, create_df, jan
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

WITH_BOTH_DATASETS = pytest.mark.parametrize("data", ["awkward_dir", "season_dir"])


def test_review_reports_filter_by_window_and_location(spark, awkward_dir):
    review_window = DateWindow(jan(9), jan(9))
    outcomes_df = reviews.approval_outcomes(
        spark, awkward_dir, review_window, "1051", "OH"
    )
    assert collect_sorted_rows(outcomes_df, "vio_date", "approved")[:2] == [
        (jan(9), 2),
        (jan(10), 1),
    ]
    plan = get_physical_plan(outcomes_df, "formatted")
    assert "EqualTo(cam_type,OH)" in plan and "plate_state" not in plan

    movements_df = reviews.straight_vs_right_turn(
        spark, awkward_dir, review_window, "1001"
    )
    assert collect_sorted_rows(movements_df) == [(1001, jan(9), 0, 1, 0)]
    assert reviews.expired_by_location(spark, awkward_dir, location="7").isEmpty()
    with pytest.raises(ValueError):
        reviews.approval_outcomes(spark, awkward_dir, cam_type="SC")


def test_self_test_covers_violations_for_exactly_one_day(spark, awkward_dir):
    findings_df = reviews.issued_without_passed_test(spark, awkward_dir)
    assert collect_sorted_rows(findings_df, "violation_time", "finding") == [
        (at(9, 4, 1), "untested"),
        (at(10, 4), "not passed"),
        (at(12, 4), "untested"),
        (at(14, 5), "untested"),
    ]


def test_outages_are_gaps_between_days_with_traffic(spark):
    counts = {1: 0, 2: 5, 3: -1, 5: 0, 6: 5, 7: 5, 9: 5, 10: 0}
    traffic_df = create_df(
        spark, TRAFFIC_COUNTS.ddl, [("A", jan(day), n) for day, n in counts.items()]
    )
    outages = collect_sorted_rows(traffic.find_outages(traffic_df))
    assert outages == [("A", jan(3), jan(5), 3), ("A", jan(8), jan(8), 1)]


def test_anomalies_require_history_and_more_than_twofold_deviation(spark):
    monday_counts = {
        "A": [100, 900, 100, 201, 0],
        "B": [100, 100, 100, 200, 50],
        "C": [9, 0, 9, 900],
    }
    rows = [
        (code, jan(1 + 7 * week), n)
        for code, counts in monday_counts.items()
        for week, n in enumerate(counts)
    ]
    assert collect_sorted_rows(
        traffic.find_anomalies(create_df(spark, TRAFFIC_COUNTS.ddl, rows))
    ) == [
        ("A", jan(22), 201, 100.0, "high"),
        ("A", jan(29), 0, 150.5, "low"),
    ]


def test_top_cameras_include_previous_month_rank_outside_top_n(spark):
    issued_by_month = {
        jan(1): {"A": 5, "B": 5, "C": 5, "D": 1, "E": 0},
        jan(32): {"D": 9, "E": 8, "A": 1},
    }
    rows = [
        (day, code, 5, "x", n)
        for day, counts in issued_by_month.items()
        for code, n in counts.items()
    ]
    assert collect_sorted_rows(
        violations.rank_top_cameras_by_month(
            create_df(spark, VIOLATIONS.ddl, rows), places=2
        )
    ) == [
        (jan(1), 1, "A", 5, None),
        (jan(1), 2, "B", 5, None),
        (jan(32), 1, "D", 9, 4),
        (jan(32), 2, "E", 8, None),
    ]


def test_shared_account_counts_in_both_programs_but_once_in_total(spark, awkward_dir):
    january_df = finance.program_monthly_totals(spark, awkward_dir).filter(
        "month = '2024-01-01'"
    )
    assert collect_sorted_rows(january_df, "program", "expense") == [
        ("ALL", Decimal("119.00")),
        ("RL", Decimal("110.00")),
        ("SC", Decimal("112.00")),
    ]


def test_nested_and_adjacent_deployments_merge_into_one_interval(
    spark, awkward_dir, many_partitions
):
    seconds_per_hour = 3600
    assert collect_sorted_rows(deployments.deployment_coverage(spark, awkward_dir)) == [
        (
            "RL",
            "Elm & Oak",
            4,
            2,
            12 * seconds_per_hour,
            seconds_per_hour,
            3 * seconds_per_hour,
        )
    ]


def test_status_history_is_exact_when_skewed_site_spans_partitions(
    spark, land, many_partitions
):
    captures = [
        camera_page(1 + (n % 9 == 0), "Elm St", limit=n // 5 % 2, fetched_at=at(n % 3))
        for n in range(300)
    ]
    landing_dir = land(site_pages=captures)
    history_df = cameras.camera_status_history(spark, landing_dir)
    assert_matches_sql(history_df, landing_dir, duckdb_sql.CAMERA_STATUS_HISTORY)


def test_sites_group_adjacent_cameras_transitively_in_all_directions(spark):
    points = {
        "e": (0, 0),
        "d": (1, -1),
        "c": (2, 0),
        "b": (2, 1),
        "f": (3, 1),
        "g": (3, 1),
    }
    points |= {"a": (5, 1)}
    step = Decimal("0.0001")
    rows = [(code, 39 + y * step, -76 + x * step) for code, (y, x) in points.items()]
    rows += [("no latitude", None, Decimal(-76)), ("zero", Decimal(39), Decimal(0))]
    locations_df = create_df(
        spark, "location_code string, lat decimal(6,4), long decimal(6,4)", rows
    )
    expected = [("a", "a", 1), *((code, "b", 6) for code in "bcdefg")]
    assert collect_sorted_rows(cameras.group_into_sites(locations_df)) == expected


def assert_quantiles(
    values: list, estimates: dict[float, object], relative_error: float
) -> None:
    values = sorted(values)
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = relative_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


@WITH_BOTH_DATASETS
def test_review_lag_quantiles_are_within_their_rank_error(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    lags = defaultdict(list)
    statement = f"""
        SELECT cam_type, coalesce(queue, ''),
               floor(epoch(reviewed_at - {sql.twelve_hour_time("vio_date")}) / 60) AS lag
        FROM (SELECT DISTINCT * FROM review_details) WHERE lag >= 0
    """
    for cam_type, queue, lag in run_sql(landing_dir, statement):
        lags[cam_type, queue].append(lag)

    rows = reviews.approx_review_lag_quantiles(spark, landing_dir).collect()
    assert {row[:2]: row.reviews for row in rows} == {
        key: len(v) for key, v in lags.items()
    }
    for row in rows:
        assert_quantiles(
            lags[row[:2]], {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.002
        )


@WITH_BOTH_DATASETS
def test_amber_time_quantiles_are_within_their_rank_error(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    statement = f"""
        SELECT location_code, list(amber_time) FROM ({AMBER_TIME_REJECTS})
        WHERE location_code IS NOT NULL AND amber_time > 0 GROUP BY 1
    """
    amber_times = dict(run_sql(landing_dir, statement))
    rows = deployments.approx_amber_time_quantiles(spark, landing_dir).collect()
    assert {row[0]: row[1:3] for row in rows} == {
        code: (len(times), min(times)) for code, times in amber_times.items()
    }
    for row in rows:
        assert_quantiles(
            amber_times[row[0]], {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, 0.01
        )


@WITH_BOTH_DATASETS
def test_rolling_distinct_counts_are_within_five_percent(spark, request, data):
    landing_dir = request.getfixturevalue(data)
    statement = """
        SELECT cam_type, day, count(DISTINCT event_number), count(DISTINCT location_code)
        FROM (SELECT DISTINCT cam_type, reviewed_at::DATE AS day FROM review_details)
        JOIN review_details USING (cam_type)
        WHERE reviewed_at::DATE BETWEEN day - 29 AND day GROUP BY ALL ORDER BY ALL
    """
    estimates = collect_sorted_rows(reviews.approx_rolling_distinct(spark, landing_dir))
    for estimate, exact in zip(estimates, run_sql(landing_dir, statement), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@pytest.mark.parametrize("cam_type", ["ALL", "SC"])
@pytest.mark.parametrize("query", [reviews.approval_outcomes, pending_client_approval])
def test_approval_reports_reject_unsupported_camera_types(
    spark, awkward_dir, query, cam_type
):
    with pytest.raises(ValueError, match=f"'{cam_type}' is not one of RL, OH$"):
        query(spark, awkward_dir, cam_type=cam_type)
