from datetime import date
from decimal import Decimal

import pytest

from lanetally.period import DateWindow
from lanetally.plans import loads, merges
from lanetally.plans.cameras import CODES_WITHOUT_CAMERA
from lanetally.plans.categories import store_categories
from lanetally.plans.refresh import dates_to_process, load_camera_locations
from lanetally.store import schema
from tests.builders import amber, at, camera_page, jan, passes, summary, traffic_sheet
from tests.comparison import collect_sorted_rows


def get_quarantine_reasons(store, table):
    return collect_sorted_rows(store.open(table).quarantine.read(), "origin", "reason")


def test_load_is_idempotent(spark, awkward_dir, store):
    def load(**options):
        df = loads.load_traffic_counts(spark, awkward_dir, store.root, **options)
        return collect_sorted_rows(df), get_quarantine_reasons(
            store, schema.TRAFFIC_COUNTS
        )

    first_result = load()
    assert load() == first_result
    assert store.open(schema.TRAFFIC_COUNTS).commit().number == 1
    assert load(force=True) == first_result


def test_loaded_days_are_skipped_per_source_unless_forced(spark, land, store):
    initial_rows = [passes(1, jan(1), 10)]
    new_rows = [passes(1, jan(1), 11), passes(1, jan(2), 20), passes(1, jan(3), 30)]
    sheets = [traffic_sheet(jan(1), jan(1), ("VRW1", 5))]
    updated_dir = land(vehicle_passes=initial_rows + new_rows, traffic_sheets=sheets)
    window = DateWindow(jan(1), jan(2))
    loads.load_traffic_counts(
        spark, land(vehicle_passes=initial_rows), store.root, window
    )

    unforced_df = loads.load_traffic_counts(spark, updated_dir, store.root, window)
    assert collect_sorted_rows(unforced_df) == [
        ("1", jan(1), 10),
        ("1", jan(2), 20),
        ("VRW1", jan(1), 5),
    ]
    forced_df = loads.load_traffic_counts(
        spark, updated_dir, store.root, window, force=True
    )
    assert collect_sorted_rows(forced_df)[0] == ("1", jan(1), 11)


def test_day_is_marked_loaded_when_another_source_overrides_all_rows(
    spark, land, store
):
    landing_dir = land(
        vehicle_passes=[passes(1, jan(1), 10)],
        traffic_sheets=[traffic_sheet(jan(1), jan(1), ("1", 99), fetched_at=at(30))],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            loads.load_traffic_counts(spark, landing_dir, store.root), "count"
        ) == [(10,)]
    assert store.open(schema.TRAFFIC_COUNTS).commit().number == 1


def test_reloading_old_day_preserves_correction(spark, land, store):
    landing_dir = land(
        amber_rejects=[amber(1, at(3)), amber(1, at(9), fetched_at=at(30))]
    )
    loads.load_amber_rejects(spark, landing_dir, store.root)
    reloaded_df = loads.load_amber_rejects(
        spark, landing_dir, store.root, DateWindow(end=jan(5)), True
    )
    assert collect_sorted_rows(reloaded_df, "violation_date") == [(at(9),)]


def test_amber_records_are_rounded_or_quarantined(spark, awkward_dir, store):
    merged_df = merges.merge_amber_corrections(spark, awkward_dir, store.root)
    assert collect_sorted_rows(merged_df, "event_number", "amber_time", "action") == [
        (1, Decimal("2.001"), "moved"),
        (2, Decimal("-99.999"), "unchanged"),
        (3, 0, "unchanged"),
        (9, 3, "updated"),
        (10, 3, "inserted"),
    ]
    assert get_quarantine_reasons(store, schema.AMBER_TIME_REJECTS) == [
        ("10", "no deployment number"),
        ("11", "no event number"),
        *((line_id, "amber time out of range") for line_id in "467"),
        ("8", "no amber time"),
        ("9", "no date"),
    ]


def test_violations_load_stores_categories_and_flags_unknown_labels(
    spark, awkward_dir, store
):
    df = loads.load_violations(spark, awkward_dir, store.root)
    assert df.filter("location_code = 'VRW2'").count() == 10
    conflicting_key_df = df.filter(
        "location_code = '1001' AND details = 'Citations Issued'"
    )
    assert collect_sorted_rows(conflicting_key_df, "count") == [(11,)]

    warnings_df = store.open(schema.VIOLATIONS).quarantine.read().filter("kept")
    assert collect_sorted_rows(warnings_df, "origin", "reason") == [
        (i, "unknown category label") for i in "45"
    ]
    categories = store_categories(store)
    assert (categories.read().count(), categories.commit().number) == (6, 1)


def test_financials_load_per_programme_with_shared_account(spark, awkward_dir, store):
    def load(cam_type):
        df = loads.load_financials(spark, awkward_dir, store.root, cam_type=cam_type)
        return " ".join(
            entry for (entry,) in collect_sorted_rows(df, "journal_entry_no")
        )

    assert load("SC") == "008 010 011 012 014"
    assert load("RL") == "001 002 008 010 011 012 013 014"
    with pytest.raises(ValueError, match="'bus'"):
        load("bus")


def test_reject_reasons_deduplicate_to_last_row_of_latest_workbook(
    spark, awkward_dir, store
):
    df = loads.load_reject_reasons(spark, awkward_dir, store.root)
    assert collect_sorted_rows(
        df, "reject_reason", "pd_review", "supervisor_review", "total"
    ) == [
        ("Dark", 4, None, None),
        ("Only early", 2, 0, 2),
        ("dark ", 6, 0, 6),
    ]
    assert get_quarantine_reasons(store, schema.REJECTIONS) == [
        ("2", "no reason"),
        ("2", "wrong cell count"),
        ("4", "heading missing"),
        ("5", "heading missing"),
    ]


def test_camera_dates_prefer_page_then_traffic_then_violations(spark, land):
    landing_dir = land(
        site_pages=[camera_page(code, "1 Elm St", "to be set") for code in (1, 2, 3)]
        + [camera_page(4, "1 Elm St", "Jan 9, 2024"), camera_page(5, "1 Elm St")],
        vehicle_passes=[passes(1, jan(5), 0)],
        location_summary=[
            summary(code, 1, report_date=jan(day))
            for code in "124"
            for day in (3, 1, 7)
        ],
    )
    cameras_df = load_camera_locations(spark, landing_dir)
    assert collect_sorted_rows(
        cameras_df, "location_code", "effective_date", "last_record", "days_active"
    ) == [
        ("1", jan(5), jan(5), 0),
        ("2", jan(1), jan(7), 6),
        ("3", None, None, None),
        ("4", jan(9), jan(7), -2),
        ("5", date(2021, 7, 4), None, None),
    ]


def test_reports_ungeocoded_speed_cameras_and_unknown_codes(
    spark, awkward_dir, store, caplog
):
    cameras_df = load_camera_locations(spark, awkward_dir, store.root).filter(
        "cam_type = 'SC'"
    )
    assert collect_sorted_rows(cameras_df, "location_code", "lat") == [
        ("VRW1", Decimal("39.3001")),
        ("VRW2", None),
        ("VRW3", Decimal("39.3")),
    ]
    quarantined_df = (
        store.open(schema.CAM_LOCATIONS)
        .quarantine.read()
        .filter("reason LIKE 'speed%'")
    )
    assert collect_sorted_rows(quarantined_df, "record") == [
        ("VRW3 - 2 Lost Ln",),
        ("VRW7 - 9 Zero Rd",),
    ]
    assert collect_sorted_rows(store.read(CODES_WITHOUT_CAMERA), "location_code") == [
        ("4040",),
        ("9" * 30,),
    ]
    assert "have no camera" in caplog.text


def test_force_lists_every_day_in_window(spark, awkward_dir):
    days = collect_sorted_rows(
        dates_to_process(spark, awkward_dir, today=jan(91), force=True)
    )
    assert (len(days), days[0][1], days[-1][1]) == (5 * 90, jan(1), jan(90))
