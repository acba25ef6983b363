"""Compare each exact-result query with its DuckDB SQL and check its plan for scaling hazards."""

from functools import partial

import pytest

from lanetally.catalog import discover_queries
from lanetally.plans import duckdb_sql as plans_sql
from lanetally.quality import duckdb_sql as quality_sql
from lanetally.reports import duckdb_sql as reports_sql
from lanetally.sources import duckdb_sql as sources_sql
from tests.comparison import assert_matches_sql, find_scaling_hazards

QUERIES = discover_queries()

STATEMENTS = {
    "load_traffic_counts": plans_sql.TRAFFIC_COUNTS,
    "load_violations": plans_sql.VIOLATIONS,
    "load_financials": plans_sql.FINANCIAL,
    "load_amber_rejects": plans_sql.AMBER_TIME_REJECTS,
    "load_reject_reasons": plans_sql.REJECTIONS,
    "load_camera_locations": plans_sql.CAM_LOCATIONS,
    "full_refresh": plans_sql.REFRESHED_TABLE_TOTALS,
    "refresh_without_speed_source": plans_sql.REFRESHED_TOTALS_WITHOUT_SPEED,
} | {
    name: getattr(module, name.upper())
    for module in (sources_sql, plans_sql, reports_sql, quality_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


def check(spark, folder: str, name: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert find_scaling_hazards(result_df) == []
    assert_matches_sql(result_df, folder, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases(
    request, side_by_side, spark, awkward_dir, name
):
    side_by_side(request, partial(check, spark, awkward_dir))


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_generated_season(
    request, side_by_side, spark, season_dir, name
):
    side_by_side(request, partial(check, spark, season_dir))
