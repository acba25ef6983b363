"""Test named queries on small synthetic datasets against hand-calculated results."""

from decimal import Decimal
from typing import NamedTuple

import pytest

from lanetally.catalog import discover_queries
from tests import builders as made
from tests.builders import (
    RED_LIGHT_FINES_ACCOUNT,
    at,
    jan,
    ledger,
    passes,
    review,
    summary,
)
from tests.comparison import collect_sorted_rows


class Example(NamedTuple):
    """Input landing ``tables`` and the expected ``rows`` after applying the ``where`` filter."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"


LATER_FETCH = {"fetched_at": at(40)}
EVENING = at(8, 17, 30)
ONE_DAY = ("Jan 8, 2024 00:00:00", "Jan 9, 2024 00:00:00")
OUTCOMES = [
    summary("7 - Elm", 3),
    summary("7 - Elm", 1, category_label="1- In Process"),
    summary("7 - Elm", 1, category_label="2- Vendor/City Non Violations"),
]
NESTED_TABLE_HTML = (
    "<table><tr><td><TABLE id='>'><tr><td>deep</td></tr></TABLE></td></tr></table >"
)
PICKLIST_RESPONSE = made.picklist("VRW1 - Elm St")

EXAMPLES = {
    "incremental_traffic_load": Example(
        {
            "vehicle_passes": [
                passes(1, jan(8), 5),
                passes(1, jan(8), 6, **LATER_FETCH),
                passes(1, jan(9), 7, **LATER_FETCH),
            ],
            "traffic_sheets": [
                made.traffic_sheet(jan(9), jan(9), ("1", 70), ("V1", 80)),
                made.traffic_sheet(
                    jan(8), jan(8), ("1", 50), ("V1", 60), **LATER_FETCH
                ),
            ],
        },
        [
            ("1", jan(8), 5, 1),
            ("1", jan(9), 7, 2),
            ("V1", jan(8), 60, 2),
            ("V1", jan(9), 80, 1),
        ],
    ),
    "forced_violations_reload": Example(
        {
            "location_summary": [
                summary("7 - Elm", 2),
                summary("7 - Elm", 9, **LATER_FETCH),
                summary("7 - Elm", 3, report_date=jan(16)),
                summary("7 - Elm", 4, report_date=jan(16), **LATER_FETCH),
                summary("8 - Oak", 1, report_date=jan(16), **LATER_FETCH),
            ]
        },
        [
            (jan(8), "7", 5, "Notice Posted", 2, 2, "unchanged"),
            (jan(16), "7", 5, "Notice Posted", 4, 3, "updated"),
            (jan(16), "8", 5, "Notice Posted", 1, None, "inserted"),
        ],
    ),
    "merge_ledger_reposts": Example(
        {
            "ledger_lines": [
                ledger("1", "1/8/2024", "$5"),
                ledger("2", "1/8/2024", "$2"),
                ledger("1", "2/1/2024", "$7", **LATER_FETCH),
                ledger("3", "2/1/2024", "$1", **LATER_FETCH),
            ]
        },
        [(jan(8), 2, 1, 0, 0, 1, 7, 2), (jan(32), 0, 2, 1, 1, 0, 0, 8)],
    ),
    "rebuild_camera_locations": Example(
        {
            "site_pages": [
                made.camera_page(1, "Elm St", effective="Jan 1, 2024"),
                made.camera_page(2, "Oak St", **LATER_FETCH),
                made.camera_page(3, "Ash St"),
            ],
            "vehicle_passes": [
                passes(1, jan(5), 9),
                passes(1, jan(35), 9, **LATER_FETCH),
            ],
        },
        [
            ("1", "updated", "days_active,last_record", jan(35), 34),
            ("2", "inserted", "", None, None),
            ("3", "unchanged", "", None, None),
        ],
    ),
    "daily_self_test": Example(
        {
            "csv_reports": [
                made.download(
                    "self_test",
                    "TestDate,Location,Result,Notes",
                    '1/9/2024 06:00:00, 7 ,Fail,"dirty, wet"',
                    "cut short",
                    cam_type="OH",
                )
            ]
        },
        [(1, 1, "D1", at(9, 6), "7", "Fail", "dirty, wet")],
    ),
    "in_state_vs_out_of_state": Example(
        {
            "review_details": [
                *(review(1, plate_state=state) for state in (" zq", "XY", "")),
                review(2, stage="Rejected"),
            ]
        },
        [(jan(1), 3, 1, 1)],
    ),
    "violations_issued_by_location": Example(
        {
            "review_details": [
                review(1),
                review(2),
                review(3, "Jan  9 2024  1:00AM"),
                review(4, location_code=7),
                review(5, cam_type="OH"),
            ]
        },
        [(7, 1, EVENING, EVENING, 0.25), (1001, 3, EVENING, at(9, 1), 0.75)],
    ),
    "speed_camera_picklist": Example(
        {
            "report_definitions": [
                made.picklist("VRW1 - Elm", "no separator", "VRW2 - Oak")
            ]
        },
        [
            (1, 2, 1, "D1", at(20), "VRW1", "Elm"),
            (1, 2, 3, "D1", at(20), "VRW2", "Oak"),
        ],
    ),
    "report_parameters": Example(
        {
            "report_definitions": [
                PICKLIST_RESPONSE | {"body": PICKLIST_RESPONSE["body"] + suffix}
                for suffix in (
                    " \r\n",
                    '{"Message":"An error has occurred"}',
                    ",{}",
                    "]}",
                    " x}",
                )
            ]
        },
        [
            (
                1,
                2,
                "Detail",
                True,
                None,
                "Violation Locations",
                "PICKLIST",
                None,
                None,
                1,
            )
        ],
        where="parameter_no = 2",
    ),
    "current_report_definitions": Example(
        {
            "report_definitions": [
                PICKLIST_RESPONSE,
                PICKLIST_RESPONSE | {"body": made.ERROR_PAGE} | LATER_FETCH,
            ]
        },
        [("D1", "LOCATION PERFORMANCE DETAIL", at(20), 1, None, None, None, True, 2)],
    ),
    "deployment_report": Example(
        {
            "site_pages": [
                made.deployment_page(
                    made.deployment(1, *ONE_DAY, "Elm"),
                    f"<tr><td colspan=8>{NESTED_TABLE_HTML}</td></tr>",
                    made.deployment(2, *ONE_DAY, f"Elm</p>{NESTED_TABLE_HTML}<p>"),
                    made.deployment(3, *ONE_DAY, "Elm"),
                    f"</table><table>{made.deployment(4, *ONE_DAY)}",
                )
            ]
        },
        [
            (
                1,
                row_no,
                "RL",
                deployment_no,
                at(8, 0),
                at(9, 0),
                "Elm",
                "Doe, J",
                "Loop",
                "1",
                "0",
            )
            for row_no, deployment_no in ((2, "1"), (4, "2"), (5, "3"))
        ],
    ),
    "required_and_range_audit": Example(
        {"amber_rejects": [made.amber(None, at(8)), made.amber(2, at(8), 100.0)]},
        [
            ("amber_rejects", "amber_time", "range", 2, 1),
            ("amber_rejects", "event_number", "required", 2, 1),
        ],
        where="breaches > 0",
    ),
    "text_length_audit": Example(
        {
            "location_summary": [
                summary("7", 1, description="x" * length) for length in (100, 101)
            ]
        },
        [("violations", "details", 100, 1, 101)],
        where="breaches > 0",
    ),
    "camera_bounds_check": Example(
        {
            "site_pages": [
                made.camera_page(1, "Elm St"),
                made.camera_page(2, "Oak St"),
            ],
            "geocode_candidates": [
                made.candidate("ELM ST", y=39.2),
                made.candidate("OAK ST"),
            ],
        },
        [("1", "RL", Decimal("39.2"), Decimal("-76.6"), True, False)],
    ),
    "unknown_review_statuses": Example(
        {
            "review_details": [
                review(1, review_status="Odd "),
                review(2, review_status="Odd", location_code=7, reviewed_at=at(10)),
                review(3),
            ]
        },
        [("RL", "Odd", 2, 2, at(9, 10))],
    ),
    "missing_deployment_months": Example(
        {
            "site_pages": [
                made.deployment_page(),
                made.deployment_page(page_month=jan(-30), html=made.ERROR_PAGE),
            ]
        },
        [
            ("D1", "RL", 2023, 11, 0),
            ("D1", "RL", 2023, 12, 1),
            ("D1", "RL", 2024, 2, 0),
        ],
    ),
    "missing_daily_downloads": Example(
        {
            "location_summary": [
                summary("7 - Elm", 1),
                *(
                    summary("8 - Oak", 1, cam_type="OH", report_date=jan(day))
                    for day in (7, 8)
                ),
            ],
            "lane_reports": [
                made.lane_file(made.lane("VRW1")),
                {"body": made.ERROR_PAGE, "report_date": jan(7)},
            ],
            "officer_workbooks": [
                made.workbook(reasons_sheet=None, report_date=jan(7))
            ],
        },
        [
            ("lane_reports", "D1", None, jan(7), "unusable"),
            ("location_summary", "D1", "RL", jan(7), "never fetched"),
            ("officer_workbooks", "D1", None, jan(8), "never fetched"),
        ],
        where="date BETWEEN '2024-01-07' AND '2024-01-08'",
    ),
    "review_backlog_by_day": Example(
        {
            "review_details": [
                review(1, "Jan  1 2024  5:30PM", stage="Referred", reviewed_at=at(2)),
                review(1, "Jan  2 2024  5:30PM", reviewed_at=at(10)),
                review(1, "Jan  2 2024  5:30PM", reviewed_at=at(11), stage="Rejected"),
                review(2, "Jan  1 1900 12:00AM", stage="issued"),
                review(3, reviewed_at=at(3)),
                review(4, stage="Expired", reviewed_at=None),
                review(5, stage="Expired", reviewed_at=None),
                review(5),
                review(6, "###"),
                review(None, cam_type="OH"),
            ]
        },
        [
            *(("OH", jan(day), 0, 0, 0, 0) for day in (8, 9, 10)),
            ("RL", jan(8), 2, 1, 3, 1),
            ("RL", jan(9), 0, 1, 2, 2),
            ("RL", jan(10), 0, 1, 1, 1),
        ],
        where="date BETWEEN '2024-01-08' AND '2024-01-10'",
    ),
    "refresh_night_by_night": Example(
        {
            "location_summary": [summary("7 - Elm", 2, fetched_at=at(46, 23))],
            "lane_reports": [made.lane_file(made.lane("VRW1"), fetched_at=at(47, 0))],
            "vehicle_passes": [passes(7, jan(-40), 1), passes(7, jan(8), 5)],
            "traffic_sheets": [
                made.traffic_sheet(jan(8), jan(8), ("VRW1", 9), fetched_at=at(47))
            ],
            # The second nightly run changes event 1's date, so the third finds its old date empty.
            "amber_rejects": [
                made.amber(1, at(8)),
                made.amber(1, at(9), fetched_at=at(50)),
                made.amber(2, at(8), fetched_at=at(50)),
            ],
        },
        [
            (jan(46), "amber_time_rejects", 1, jan(8), jan(8), 3),
            (jan(46), "traffic_counts", 2, jan(-40), jan(8), 6),
            (jan(46), "violations", 1, jan(8), jan(8), 2),
            (jan(60), "amber_time_rejects", 1, jan(9), jan(9), 3),
            (jan(60), "traffic_counts", 3, jan(-40), jan(8), 15),
            (jan(60), "violations", 1, jan(8), jan(8), 2),
            (jan(61), "amber_time_rejects", 2, jan(8), jan(9), 6),
            (jan(61), "traffic_counts", 3, jan(-40), jan(8), 15),
            (jan(61), "violations", 1, jan(8), jan(8), 2),
        ],
        where="total IS NOT NULL",
    ),
    "thin_day_check": Example(
        {
            "vehicle_passes": [
                passes(code, jan(day), 9)
                for day, camera_count in (
                    (1, 80),
                    (2, 33),
                    (3, 34),
                    (8, 39),
                    (15, 40),
                    (22, 80),
                    (29, 80),
                )
                for code in range(camera_count)
            ]
        },
        [
            ("traffic_counts", jan(2), 33, 34, 33, "thin"),
            ("traffic_counts", jan(3), 34, 34, 34, "ok"),
            ("traffic_counts", jan(4), 0, 34, None, "missing"),
            ("traffic_counts", jan(8), 39, 34, 80, "thin"),
            ("traffic_counts", jan(9), 0, 34, 33, "missing"),
            ("traffic_counts", jan(15), 40, 34, 80, "ok"),
        ],
        where="table_name = 'traffic_counts' AND dayofyear(date) IN (2, 3, 4, 8, 9, 15)",
    ),
    "lane_totals_check": Example(
        {
            "lane_reports": [
                made.lane_file(
                    made.lane("VRW1", total_rejects=3, non_events=1, controllable=1),
                    made.lane("VRW2", total_docs_issued=2, nov_issued=2),
                )
            ]
        },
        [(1, 3, "total_rejects", jan(8), "VRW1", 3, 2)],
    ),
    "summary_total_reconciliation": Example(
        {
            "location_summary": [
                summary("All Locations", 5),
                summary("7 - Elm", 3),
                summary("8 - Oak", 1, cam_type="OH"),
            ]
        },
        [
            ("D1", "OH", jan(8), at(20), None, 1, None),
            ("D1", "RL", jan(8), at(20), 5, 3, 2),
        ],
    ),
    "ledger_collapsed_lines": Example(
        {
            "ledger_lines": [
                ledger("1", "1/8/2024", "$5", trx_no="a"),
                ledger("1", "1/8/2024", "$2", trx_no="b"),
                ledger("2", "1/8/2024", "$9", trx_no="c"),
            ]
        },
        [("1", "07-1", 2, 7, 2, 5)],
    ),
    "violation_category_totals": Example(
        {"location_summary": [summary("7 - Elm", 3), summary("8 - Oak", 4)]},
        [(4, "Uncontrollable Reject", 0, 0, 0), (5, "Violation Issued", 2, 7, 2)],
        where="violation_cat > 3",
    ),
    "violation_rate_by_month": Example(
        {
            "location_summary": OUTCOMES,
            "vehicle_passes": [passes(7, jan(8), 2000), passes(7, jan(9), 500)],
        },
        [("7", jan(1), 1, 2000, 5, 3, 1.5)],
    ),
    "violation_rate_trend": Example(
        {
            "location_summary": [
                summary("7", 2 * day, report_date=jan(day)) for day in range(1, 15)
            ],
            "vehicle_passes": [passes(7, jan(day), 1000) for day in range(1, 15)],
        },
        [("7", 14, 15, 2, 2)],
    ),
    "issuance_funnel": Example(
        {"location_summary": OUTCOMES},
        [
            (*labels, 0, 1, 1, 0, 0, 3, 5, 0.75)
            for labels in (("all", "all"), ("unknown", "2024-01"), ("unknown", "all"))
        ],
    ),
    "traffic_calendar": Example(
        {"vehicle_passes": [passes(7, jan(8), 5), passes(7, jan(14), 2)]},
        [("7", "01/08/2024", 5, None, None, None, None, None, 2, 7)],
    ),
    "officer_scorecard": Example(
        {
            "officer_workbooks": [
                made.workbook(
                    map(made.action, ("Doe", " doe", "Roe"), (10, 10, 10), (5, 0, 1))
                )
            ]
        },
        [("D1", "DOE", 1, 20, 5, 0.25, 0.1), ("D1", "ROE", 1, 10, 1, 0.1, 0.25)],
    ),
    "reject_reason_ranking": Example(
        {
            "officer_workbooks": [
                made.workbook(
                    reasons=["Dark\t1\t0\t1", "dark \t2\t0\t2", "Fog\t1\t0\t1"]
                )
            ]
        },
        [(jan(1), "dark", 3, 1, 0.75, 0.75), (jan(1), "fog", 1, 2, 0.25, 1)],
    ),
    "violation_restatements": Example(
        {
            "location_summary": [
                summary("7 - Elm", count, fetched_at=at(day))
                for day, count in ((20, 3), (21, 5), (22, 4))
            ]
        },
        [(5, 13, 1, 1, 2, 2), (5, 14, 1, 1, -1, 1)],
    ),
    "amber_rejects_by_deployment": Example(
        {
            "site_pages": [made.deployment_page(made.deployment(7, *ONE_DAY))],
            "amber_rejects": [made.amber(1, at(8), 2.5), made.amber(2, at(10))],
        },
        [("7", at(8, 0), at(9, 0), 2, 1, Decimal("2.5"))],
    ),
    "revenue_per_violation": Example(
        {
            "site_pages": [made.camera_page(7, "Elm St")],
            "location_summary": [summary("7 - Elm", 4)],
            "ledger_lines": [ledger("1", "1/8/2024", "($10)")],
        },
        [("RL", jan(1), 4, 10, 0, 2.5, 0)],
    ),
    "account_running_balance": Example(
        {
            "ledger_lines": [
                ledger("1", "1/8/2024", "$5"),
                ledger("2", "1/8/2024", "($2)"),
                ledger("3", "1/9/2024", "($4)"),
            ]
        },
        [
            (RED_LIGHT_FINES_ACCOUNT, jan(8), 2, 5, -2, 3),
            (RED_LIGHT_FINES_ACCOUNT, jan(9), 1, 0, -4, -1),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(request, side_by_side, spark, tmp_path, name):
    def check_example(name: str) -> None:
        tables, expected, predicate = EXAMPLES[name]
        result_df = discover_queries()[name](
            spark, made.write_landing(tmp_path / name, **tables)
        )
        rounded_rows = [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_rows(result_df.filter(predicate))
        ]
        assert rounded_rows == expected

    side_by_side(request, check_example)
