from datetime import datetime
from decimal import Decimal

import pytest

from lanetally.period import DateWindow
from lanetally.quarantine import Quarantine
from lanetally.sources import (
    amber,
    definitions,
    downloads,
    geocodes,
    lanes,
    ledger,
    pages,
    summary,
    traffic,
    workbooks,
)
from lanetally.sources.duckdb_sql import GEOCODE_CAMERA_ADDRESSES
from tests.builders import RED_LIGHT_FINES_ACCOUNT, jan
from tests.comparison import (
    edit_distance,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

EXPECTED_QUARANTINE = {
    lanes.lane_report_rows: [
        ("1", "10", "wrong cell count"),
        ("1", "9", "wrong cell count"),
    ],
    traffic.traffic_sheet_cells: [
        ("1", "8", "no location code"),
        ("1", "9", "wrong cell count"),
    ],
    workbooks.officer_actions: [("2", "7", "wrong cell count")],
    downloads.approval_summary_by_queue: [
        ("1", "2", "date outside the requested window"),
        ("1", "3", "unreadable date"),
        ("1", "4", "wrong field count"),
        ("4", "1", "date outside the requested window"),
    ],
    downloads.pending_client_approval: [("8", "3", "wrong field count")],
    definitions.report_parameters: [
        ("3", None, "error answer"),
        *((file_id, None, "not a complete JSON object") for file_id in "457"),
    ],
    pages.overheight_camera_list: [("11", "3", "not one code and one address")],
}


@pytest.mark.parametrize("query", EXPECTED_QUARANTINE, ids=lambda query: query.__name__)
def test_invalid_records_are_quarantined_once(spark, awkward_dir, tmp_path, query):
    for _ in range(2):
        query(spark, awkward_dir, quarantine_dir=str(tmp_path))
    quarantined_df = Quarantine(spark, str(tmp_path)).read()
    assert (
        collect_sorted_rows(quarantined_df, "origin", "position", "reason")
        == EXPECTED_QUARANTINE[query]
    )


@pytest.mark.parametrize(
    "query",
    [
        summary.location_summary_counts,
        downloads.approval_summary_by_queue,
        pages.deployment_report,
    ],
    ids=lambda query: query.__name__,
)
def test_site_queries_reject_speed_camera_type(spark, awkward_dir, query):
    with pytest.raises(ValueError, match="'SC' is not one of RL, OH, ALL"):
        query(spark, awkward_dir, cam_type="SC")


def test_lane_rows_preserve_line_numbers_and_parse_invalid_cells_as_null(
    spark, awkward_dir
):
    lanes_df = lanes.lane_report_rows(spark, awkward_dir).filter("file_id = 1")
    assert collect_sorted_rows(
        lanes_df, "line_no", "location_code", "vehicle_count", "last_violation"
    ) == [
        (3, "VRW1", 1234, None),
        (5, "VRW1", -4, datetime(2024, 3, 10, 2, 30)),
        (6, "VRW2", None, None),
        (7, None, None, None),
        (8, "VRW3", 0, None),
    ]


def test_later_lane_report_replaces_only_listed_cameras(spark, awkward_dir):
    totals_df = lanes.lane_location_rollup(spark, awkward_dir)
    assert len(totals_df.columns) == 17
    columns = (
        "location_code",
        "location_description",
        "vehicle_count",
        "citations_issued",
    )
    assert collect_sorted_rows(totals_df, *columns)[1:] == [
        ("VRW1", "1 ELM ST, REAR", 1230, 2),
        ("VRW2", "1 ELM ST", 0, 0),
        ("VRW3", "1 ELM ST", 0, 7),
    ]


def test_speed_traffic_sheet_has_one_column_per_day(spark, awkward_dir):
    sheet_df = traffic.speed_traffic_sheet(
        spark, awkward_dir, DateWindow(jan(7), jan(41))
    )
    assert len(sheet_df.columns) == 4 + 35
    assert collect_sorted_rows(sheet_df, *sheet_df.columns[:9])[-1] == (
        *("VRW3", "1 ELM ST", jan(8), jan(11)),
        *(None, 8, 6, 7, 9),
    )


def test_location_filter_matches_as_string_and_is_pushed_down(spark, awkward_dir):
    window = DateWindow(jan(8), jan(9))
    counts_df = traffic.traffic_counts_by_location(spark, awkward_dir, window, "1001")
    assert collect_sorted_rows(counts_df, "date", "count") == [
        (jan(8), 100),
        (jan(9), -1),
    ]
    plan = get_physical_plan(counts_df, "formatted")
    assert (
        "EqualTo(location_code,1001)" in plan
        and "LessThanOrEqual(ddate,2024-01-09)" in plan
    )

    report_df = amber.amber_report_for_location(
        spark, awkward_dir, window, ["01001", " 1001", "x"]
    )
    assert report_df.isEmpty()


def test_summary_counts_filter_by_window_location_and_camera_type(spark, awkward_dir):
    def collect_counts(**filters):
        counts_df = summary.location_summary_counts(spark, awkward_dir, **filters)
        return collect_sorted_rows(counts_df, "location_code", "violation_cat", "count")

    assert collect_counts(window=DateWindow(end=jan(8)), location="1001") == [
        ("1001", 5, 6)
    ]
    assert collect_counts(cam_type="OH") == [("1002", 0, 0)]


def test_ledger_detail_preserves_individual_transactions(spark, awkward_dir):
    detail_df = ledger.general_ledger_detail(
        spark, awkward_dir, RED_LIGHT_FINES_ACCOUNT, agency="55"
    )
    assert collect_sorted_rows(detail_df, "journal_entry_no", "amount") == [
        ("", 1),
        ("001", Decimal("-1234.57")),
        ("001", -10),
        ("002", 0),
        ("003", None),
        ("004", None),
        ("007", 1),
    ]


def test_failed_download_does_not_supersede_previous_download(spark, awkward_dir):
    approvals_df = downloads.approval_summary_by_queue(
        spark, awkward_dir, cam_type="RL"
    )
    assert collect_sorted_rows(
        approvals_df, "record_no", "queue", "approved", "disapproved"
    ) == [
        (1, 'Look, "first"', 1200, None),
        (5, None, 0, 0),
    ]


def test_empty_snapshot_clears_pending_approvals(spark, awkward_dir):
    pending_df = downloads.pending_client_approval(spark, awkward_dir)
    assert collect_sorted_rows(
        pending_df, "cam_type", "event_number", "days_waiting"
    ) == [
        ("RL", None, None),
        ("RL", 7, 5),
    ]


def test_address_lookup_uses_first_match_in_latest_picklist(spark, awkward_dir):
    addresses_df = definitions.speed_camera_address_lookup(spark, awkward_dir)
    assert collect_sorted_rows(addresses_df, "location_code", "address") == [
        ("1001", None),
        ("VRW1", None),
        ("VRW2", None),
        ("VRW3", "2 Lost Ln"),
    ]


def test_portal_reports_support_filters(spark, awkward_dir):
    parameters_df = definitions.report_parameters(
        spark, awkward_dir, report_name="OTHER"
    )
    assert collect_sorted_rows(parameters_df, "parameter_no", "option_count") == [
        (1, None),
        (2, 0),
    ]
    address_df = definitions.speed_camera_address_lookup(
        spark, awkward_dir, location="VRW3"
    )
    assert collect_sorted_rows(address_df, "address") == [("2 Lost Ln",)]
    totals_df = lanes.lane_location_rollup(spark, awkward_dir, DateWindow(jan(9)))
    assert collect_sorted_rows(totals_df, "date") == [(jan(16),)]
    assert "GreaterThanOrEqual(report_date,2024-01-09)" in get_physical_plan(
        totals_df, "formatted"
    )


def test_camera_page_fields(spark, awkward_dir):
    fields = {
        row[0]: row[2:]
        for row in collect_sorted_rows(pages.camera_page_fields(spark, awkward_dir))
    }
    common_fields = ("2", "Dec 30, 2020", "clerk")
    assert fields[1] == (
        "1001",
        "Elm & Oak &lt;",
        *common_fields,
        "Jul 4, 2021",
        "35",
        "Active",
        "RL",
    )
    assert fields[5] == (
        "1002",
        "1 Ash St",
        *common_fields,
        "to be set",
        "",
        "Active",
        "OH",
    )
    assert fields[9] == fields[10] == (None,) * 9


def test_deployment_report_for_all_is_union_of_both_camera_types(spark, season_dir):
    window = DateWindow(jan(1), jan(31))
    red_light_rows, over_height_rows, all_rows = (
        collect_sorted_rows(
            pages.deployment_report(spark, season_dir, window, cam_type)
        )
        for cam_type in ("RL", "OH", "ALL")
    )
    assert (
        red_light_rows
        and over_height_rows
        and all_rows == sorted(red_light_rows + over_height_rows)
    )
    assert all(row[4].date() >= jan(1) and row[5].date() <= jan(31) for row in all_rows)


def test_geocoding_uses_first_candidate_only_if_valid(spark, awkward_dir):
    geocoded_df = geocodes.geocode_camera_addresses(spark, awkward_dir)
    coordinates = {
        location: (lat, long) for location, _, lat, long in geocoded_df.collect()
    }
    assert coordinates["100 blk N. Elm Hw SB"] == (
        Decimal("39.3001"),
        Decimal("-76.6001"),
    )
    assert coordinates["3 Edge Rd"] == (Decimal("39.38"), None)
    assert coordinates["Elm & Oak &lt;"] == coordinates["2 Lost Ln"] == (None, None)


@pytest.mark.parametrize("data", ["awkward_dir", "season_dir"])
def test_geocode_suggestions_match_brute_force_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    saved_addresses = {
        address
        for (address,) in run_sql(data_dir, "SELECT address FROM geocode_candidates")
    }
    expected = []
    for address in {
        row[1] for row in run_sql(data_dir, GEOCODE_CAMERA_ADDRESSES)
    } - saved_addresses:
        distance, nearest = min(
            (edit_distance(address, candidate), candidate)
            for candidate in saved_addresses
        )
        expected.append(
            (address, nearest, distance) if distance <= 2 else (address, None, None)
        )
    assert any(suggestion for _, suggestion, _ in expected)
    assert collect_sorted_rows(
        geocodes.suggest_geocode_matches(spark, data_dir)
    ) == sorted(expected)
