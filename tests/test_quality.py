import pytest

from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.refresh import full_refresh
from lanetally.quality import landed, loaded
from lanetally.reports.cameras import camera_activity_overview
from lanetally.reports.duckdb_sql import CAMERA_ACTIVITY_OVERVIEW
from lanetally.store.schema import CAM_LOCATIONS, TRAFFIC_COUNTS, VIOLATION_CATEGORIES
from tests.builders import camera_page, create_df, jan, passes
from tests.comparison import assert_matches_sql, collect_sorted_rows


def test_audit_distinguishes_exact_duplicates_from_duplicate_keys(spark, awkward_dir):
    profiles = collect_sorted_rows(landed.duplicate_key_audit(spark, awkward_dir))
    assert profiles[-1] == ("vehicle_passes", 10, 1, 2, 5, 1, 3)


def test_download_passes_with_enough_records_and_no_errors(spark, awkward_dir):
    assert collect_sorted_rows(
        landed.report_window_check(spark, awkward_dir).drop("report")
    )[:4] == [
        (1, 4, 1, 1, 1, False),
        (2, 0, 0, 0, 0, False),
        (3, 6, 0, 0, 0, True),
        (4, 1, 0, 0, 0, False),
    ]


def test_strict_check_reports_orphan_location_codes(spark, awkward_dir, land):
    with pytest.raises(
        loaded.BrokenReferenceError, match="without a camera: 4040, 999"
    ):
        loaded.orphan_location_codes(spark, awkward_dir, strict=True)
    valid_dir = land(
        site_pages=[camera_page(1, "Elm St")], vehicle_passes=[passes(1, jan(1), 5)]
    )
    assert loaded.orphan_location_codes(spark, valid_dir, strict=True).isEmpty()


def test_strict_check_truncates_message_and_saves_all_orphan_codes(spark, land):
    landing_dir = land(
        vehicle_passes=[passes(code, jan(1), 5) for code in range(1000, 1150)]
    )
    with pytest.raises(
        loaded.BrokenReferenceError, match="1099 and more; all are in"
    ) as exc_info:
        loaded.orphan_location_codes(spark, landing_dir, strict=True)
    assert collect_sorted_rows(spark.read.parquet(exc_info.value.path)) == [
        (str(n),) for n in range(1000, 1150)
    ]


def test_counts_breaches_for_every_constraint_type(spark):
    rows = [
        ("1", jan(1), 1),
        ("1", jan(1), 2),
        ("2", jan(1), 3),
        ("2", None, 4),
        (None, jan(1), 5),
    ]
    parent_tables = {CAM_LOCATIONS: create_df(spark, "location_code string", [("1",)])}
    traffic_df = create_df(spark, TRAFFIC_COUNTS.ddl, rows)
    breaches_df = loaded.count_constraint_breaches(
        traffic_df, TRAFFIC_COUNTS, parent_tables
    )
    assert dict(collect_sorted_rows(breaches_df, "rule", "breaches")) == {
        "primary key": 1,
        "not null location_code": 1,
        "not null date": 1,
        "foreign key location_code": 2,
    }


def test_store_results_match_source_landing_zone(spark, awkward_dir, store):
    full_refresh(spark, awkward_dir, store.root, ALL_DATES)
    overview_df = camera_activity_overview(spark, store.root)
    assert_matches_sql(overview_df, awkward_dir, CAMERA_ACTIVITY_OVERVIEW)

    quarantine_counts = collect_sorted_rows(
        loaded.quarantine_summary(spark, store.root)
    )
    assert quarantine_counts == collect_sorted_rows(
        loaded.quarantine_summary(spark, awkward_dir)
    )
    assert quarantine_counts[0][2:5] == ("amber time out of range", False, 3)

    audit_df = loaded.table_constraint_audit(spark, store.root)
    assert collect_sorted_rows(audit_df.filter("breaches > 0")) == [
        (table, "foreign key location_code", 1)
        for table in ("amber_time_rejects", "traffic_counts", "violations")
    ]

    categories_table = store.open(VIOLATION_CATEGORIES)
    categories_table.overwrite(categories_table.read().filter("violation_cat > 0"))
    with pytest.raises(loaded.BrokenReferenceError, match="missing from the lookup: 0"):
        loaded.orphan_location_codes(spark, store.root, strict=True)


def test_min_rows_is_configurable_per_table(spark, awkward_dir):
    window = DateWindow(jan(8), jan(8))
    result_df = loaded.thin_day_check(spark, awkward_dir, window, {"rejections": 3})
    passed_df = result_df.filter("status = 'ok'")
    assert collect_sorted_rows(passed_df, "table_name", "min_rows") == [
        ("financial", 1),
        ("rejections", 3),
    ]
    with pytest.raises(ValueError, match="traffic'"):
        loaded.thin_day_check(spark, awkward_dir, min_rows={"traffic": 1})
