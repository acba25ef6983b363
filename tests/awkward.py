"""A small landing zone dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text.
"""

from datetime import datetime
from math import inf, nan

from lanetally.programme import SHARED_ACCOUNT
from tests.builders import (
    ERROR_PAGE,
    RED_LIGHT_RENTAL_ACCOUNT,
    SPEED_FINES_ACCOUNT,
    SPEED_RENTAL_ACCOUNT,
    action,
    amber,
    at,
    camera_page,
    candidate,
    deployment,
    deployment_page,
    download,
    expense,
    jan,
    lane,
    lane_file,
    ledger,
    passes,
    picklist,
    review,
    summary,
    traffic_sheet,
    workbook,
)

LATER_FETCH = {"fetched_at": at(40)}
OVER_HEIGHT = {"cam_type": "OH", "location_code": 1051}

LANE_REPORTS = [
    lane_file(
        lane(
            "VRW1", " ", vehicle_count="1,234", citations_issued=2, total_docs_issued=3
        ),
        "",
        lane("\xa0VRW1 ", "1 ELM ST, REAR", "3/10/2024 02:30:00", vehicle_count=" -4 "),
        lane("VRW2", last="2/30/2024 10:00:00", vehicle_count="n/a", total_rejects=""),
        lane("", vehicle_count="1" * 16, event_count="9" * 15, non_events="+1"),
        lane("VRW3", citations_issued=1, total_docs_issued=1),
        lane("VRW4") + "\tone too many",
        "VRW5\tcut off",
        newline="\r\n",
    ),
    lane_file(lane("VRW3", citations_issued=7, total_docs_issued=7), **LATER_FETCH),
    lane_file(
        lane("1001", citations_issued=50, total_docs_issued=50), report_date=jan(16)
    ),
    {"body": None},
    {"body": ""},
    {"body": ERROR_PAGE, "client_code": "D2"},
]

TRAFFIC_SHEETS = [
    traffic_sheet(
        jan(8),
        jan(10),
        (" VRW1\xa0", "3,853", "3853.9", ""),
        ("VRW2", "-0.5", "1e3", "12."),
        ("VRW3", 5, 6, 7),
        ("VRW3", 8, "", ""),
        (" ", 1, 2, 3),
        ("VRW4", 1, 2),
    ),
    traffic_sheet(jan(10), jan(11), ("VRW3", "", 9), ("1001", 77, 78), **LATER_FETCH),
    traffic_sheet(jan(9), jan(8), ("VRW9",)),
    {"start_date": jan(8), "end_date": jan(8), "body": None},
]

VEHICLE_PASSES = [
    passes(1001, jan(8), 100),
    passes(1001, jan(8), 100, line_id=1),
    passes(1001, jan(8), 90, fetched_at=at(10)),
    passes(1001, jan(8), None, **LATER_FETCH),
    passes(1001, jan(9), -1),
    passes(1001, jan(11), 120),
    passes(1001, jan(16), 400, **LATER_FETCH),
    passes(4040, jan(8), 0),
    passes(None, jan(8), 5),
    passes(1002, None, 5),
]

LOCATION_SUMMARY = [
    summary("001001 - Elm St", 4),
    summary("001001 - Elm St", 4, line_id=1),
    summary("1001", 6, **LATER_FETCH),
    summary("1002 - Oak St", 0, category_label="6- Renamed", cam_type="OH"),
    summary("1002 - Oak St", 3, category_label=None, description=""),
    summary("9" * 30, 1),
    summary("1001 - Elm St", 9, description="Citations Issued", report_date=jan(16)),
    summary(
        "1001 - Elm St",
        11,
        description="Citations Issued",
        report_date=jan(16),
        **LATER_FETCH,
    ),
    summary(
        "1001 - Elm St",
        2,
        description="\U0001f6a6" * 101,
        report_date=jan(33),
        **LATER_FETCH,
    ),
    summary(" 1003 - Ash St", 1),
    summary("000 - Depot", 1),
    summary(None, 1),
    summary("1004 - Yew St", None),
    summary("1004 - Yew St", 1, description=None),
    summary("All Locations", 12),
    summary("All Locations", 7, **LATER_FETCH),
]

AMBER_REJECTS = [
    amber(1, at(8), 2.0005, amber_reject_code="AT1"),
    amber(1, at(9), 2.0005, location_code=None, **LATER_FETCH),
    amber(2, at(8, 10), -99.9994),
    amber(2, at(8, 10), nan, **LATER_FETCH),
    amber(3, datetime(2024, 3, 10, 2, 30), 0.0, location_code=4040),
    amber(4, at(8), 99.9995),
    amber(5, at(8), inf),
    amber(6, at(8), None),
    amber(7, None),
    amber(8, at(8), deployment_no=None),
    amber(None, at(8)),
    amber(9, at(10), amber_reject_code="AT1"),
    amber(9, at(10), **LATER_FETCH),
    amber(10, at(11), **LATER_FETCH),
]

LEDGER_LINES = [
    ledger(" 001\xa0", "1/8/2024 12:00:00 AM", "($1,234.565)\t", trx_no="1"),
    ledger("001", "1/9/2024", "($10.00)", trx_no="2", **LATER_FETCH),
    ledger(
        "002", " 01/08/2024", " ", trx_description=' say "hi", \\ and\r\nbye\nnow é'
    ),
    ledger("002", "2/30/2024", "$5.00", **LATER_FETCH),
    ledger("003", "1/8/2024", "see note"),
    ledger("004", "1/8/2024", "$12,000,000,000.00"),
    ledger("005", "1/8/2024", "$1.00", agency_or_category=None),
    ledger("006", "1/8/2024", "$1.00", legacy_account_no="000380004100000"),
    ledger("  ", "1/8/2024", "$1.00"),
    ledger("007", "1/8/2024", "$1.00", account_no=None),
    ledger(
        "008",
        "2/2/2024",
        "-$75.00",
        legacy_account_no=f" {SPEED_FINES_ACCOUNT} ",
        **LATER_FETCH,
    ),
    expense("010", SHARED_ACCOUNT, "$100.01", "0031", "Optics"),
    expense("011", SHARED_ACCOUNT, "($0.01)", "0031", "OPTICS"),
    expense("012", SHARED_ACCOUNT, "$3.00", None, ""),
    expense("013", RED_LIGHT_RENTAL_ACCOUNT, "$7.00", "0031", "Optics"),
    expense("014", SPEED_RENTAL_ACCOUNT, "$9.00", "0032", None),
]

OFFICER_WORKBOOKS = [
    workbook([action("Stale, A", 1, 1)], ["Dark\t1\t0\t1", "Only early\t2\t0\t2"]),
    workbook(
        [
            action(" doe, é ", 10, 2),
            "",
            action("DOE, É", "1,000", 8, "1/7/2024"),
            "short\tline",
        ]
        + [action("Roe, B", 0, 0, "soon"), action("", 5, 1), action("Poe, C", "", 1)],
        ["5\tDark\t3\t2", "n/a\tDark\t4\t", "6\tdark \t6\t0", "1\t \t1\t0", "1\tShort"],
        header="Total Count\tReject Reason Factors\tPD Review\tSupervisor Review",
        fetched_at=at(21),
    ),
    workbook([action("Incomplete, A", 1, 1)], reasons_sheet=None, **LATER_FETCH),
    workbook(
        [action("Lone, A", 4, 1)],
        ["Dark\t1\t0\t1"],
        "Reason\tA\tB\tC",
        client_code="D2",
    ),
    workbook(actions_sheet=None, reasons_sheet="", client_code="D3"),
]

CSV_REPORTS = [
    download(
        "queue_summary",
        "",
        '"Review Date",Queue,Approved,Disapproved,Referred,Queue',
        ' 1/8/2024 ,"Look, ""first""","1,200",n/a,,other',
        "",
        "1/15/2024,Late,1,1,1,x",
        "soon,Undated,1,1,1,x",
        "1/9/2024,Short\rof fields",
        "1/14/2024,,0,0,0,",
    ),
    download("queue_summary", ERROR_PAGE, **LATER_FETCH),
    download(
        "queue_summary",
        "Queue,Review Date,Approved",
        *["A,1/9/2024,3"] * 6,
        cam_type="OH",
    ),
    download("queue_summary", "Review Date", "1/9/2024", end_date=None),
    download(
        "self_test",
        "TestDate,Location,Result,Notes",
        "1/8/2024 04:00:00,1051,Fail,",
        '1/8/2024 04:00:00,1051,PASS ,"two\r\n\r\nlines"',
        "1/10/2024 04:00:00,1051,,",
        "1/12/2024 04:00:01,1051,Pass,",
        "1/14/2024 04:00:00,01051,Pass,",
        cam_type="OH",
    ),
    download("self_test", "TestDate,Location", "1/8/2024 04:00:00,1001"),
    download("self_test", body=None, cam_type="OH", **LATER_FETCH),
    download(
        "pending_approval", "Event Number,Violation Date", "7,1/15/2024", "n/a,", "8"
    ),
    download("pending_approval", "Event Number,Queue", "9,Old", cam_type="OH"),
    download("pending_approval", "Event Number,Queue", cam_type="OH", **LATER_FETCH),
]

REPORT_DEFINITIONS = [
    picklist(
        "VRW1 - 100 blk N. Elm Hw SB", "VRW2 - ", "VRW3 - 1 Ash St", "VRW7 - 9 Zero Rd"
    ),
    picklist(
        "VRW3 - 2 Lost Ln",
        "VRW3 - 1 Ash St - rear",
        "VRW1",
        " - 5 Nowhere",
        None,
        **LATER_FETCH,
    ),
    picklist(
        body='{"Message":"An error has occurred.","Parameters":[{}]}', fetched_at=at(50)
    ),
    picklist(body=picklist("VRW8 - 1 Ash St")["body"][:-19], fetched_at=at(50)),
    picklist(body='[{"Parameters":[{}]}]'),
    picklist(
        body='{"Parameters":[null,{"ParmList":[]}],"Message":"cached"}',
        report_name="OTHER",
    ),
    picklist(body=None),
]

SITE_PAGES = [
    camera_page(1001, "Elm &amp; Oak &amp;lt;"),
    camera_page(1001, "Elm &amp; Oak &amp;lt;", fetched_at=at(21)),
    camera_page(1001, "Elm &amp; Oak &amp;lt;", status="Inactive", fetched_at=at(22)),
    camera_page(1001, "Elm &amp; Oak &amp;lt;", **LATER_FETCH),
    camera_page(1002, "1 Ash St", "to be set", limit="", site="OH"),
    camera_page("0007", "1 Ashh Stt", limit="9" * 12, site="", **LATER_FETCH),
    camera_page(1009, "3 Edge Rd", "Feb 30, 2021"),
    camera_page("", "Depot"),
    camera_page(1, "", html="<p>No location exists with the selected ID!</p>"),
    camera_page(1, "", html=None),
    {
        "layout": "options",
        "url": "/form",
        "cam_type": "OH",
        "html": '<select id="ComboBox01"><option>8 - Other</option></select>'
        "<SELECT name=place ID=ComboBox0><OPTION selected>All Locations</OPTION>"
        "<option value=1>1051 - O&#39;Dell &amp; Low </option><option>a - b - c</option></SELECT>",
    },
    {
        "layout": "options",
        "url": "/form",
        "cam_type": "OH",
        "html": ERROR_PAGE,
        **LATER_FETCH,
    },
    deployment_page(
        deployment(7, "Jan 8, 2024 00:00:00", "Jan 8, 2024 10:00:00"),
        deployment(7, "Jan 8, 2024 00:00:00", "Jan 8, 2024 10:00:00"),
        deployment(8, "Jan 8, 2024 01:00:00", "Jan 8, 2024 02:00:00"),
        deployment(9, "Jan 8, 2024 10:00:00", "Jan 8, 2024 11:00:00"),
        deployment(10, "Jan 8, 2024 14:00:00", "Jan 8, 2024 15:00:00"),
        deployment(11, "Jan 9, 2024 00:00:00", "&nbsp;"),
        deployment(12, "Oct 31, 2023 23:59:59", "Nov 2, 2023 00:00:00"),
        deployment(13, "Feb 29, 2024 23:59:59", "Feb 1, 2024 00:00:00", ""),
        "<tr><td colspan=8><p>End of list</p></td></tr>",
    ),
    deployment_page(html=ERROR_PAGE, **LATER_FETCH),
    deployment_page(html=None, page_month=jan(32)),
]

GEOCODE_CANDIDATES = [
    candidate("100 NORTH ELM HWY", 39.30005, -76.60005),
    candidate("100 NORTH ELM HWY", 10.0, 10.0),
    candidate("1 ASH ST", 39.3, -76.6),
    candidate("ELM & OAK &LT;", score=80.0),
    candidate("ELM & OAK &LT;", candidate_rank=2),
    candidate("2 LOST LN", score=nan),
    candidate("3 EDGE RD", 39.38, -120.0),
    candidate("9 ZERO RD", 0.00004),
    candidate(""),
]

REVIEW_DETAILS = [
    review(1),
    review(1, review_id=1),
    review(2, stage="Referred", review_status="\xa0Sent To Supervisor", approved=None),
    review(2, " Jan 9 2024   12:05AM ", movement=" RIGHT TURN", plate_state=" zq"),
    review(
        3,
        "Mar 10 2024  2:30AM",
        reviewed_at=datetime(2024, 3, 10, 3, 30),
        plate_state=" ",
    ),
    review(
        4,
        "Jan  1 1900 12:00AM",
        review_status="",
        movement=None,
        plate_state="XJ",
        queue=None,
    ),
    review(5, "Feb 30 2024  1:00PM", review_status="approved"),
    review(6, None, stage="Expired", reviewed_at=None, review_status=None),
    review(None, location_code=None, stage="Rejected", reviewed_at=at(8, 17, 29, 59)),
    review(
        7,
        "########",
        location_code=7,
        stage="Rejected",
        reviewed_at=at(35),
        movement="U-turn",
    ),
    review(20, "Jan  9 2024  4:00AM", **OVER_HEIGHT),
    review(21, "Jan  9 2024  4:01AM", **OVER_HEIGHT),
    review(22, "Jan 10 2024  4:00AM", **OVER_HEIGHT),
    review(23, "Jan 12 2024  4:00AM", **OVER_HEIGHT),
    review(24, "Jan 14 2024  5:00AM", **OVER_HEIGHT),
]

EDGE_CASE_TABLES = {
    "lane_reports": LANE_REPORTS,
    "traffic_sheets": TRAFFIC_SHEETS,
    "vehicle_passes": VEHICLE_PASSES,
    "location_summary": LOCATION_SUMMARY,
    "amber_rejects": AMBER_REJECTS,
    "ledger_lines": LEDGER_LINES,
    "officer_workbooks": OFFICER_WORKBOOKS,
    "csv_reports": CSV_REPORTS,
    "report_definitions": REPORT_DEFINITIONS,
    "site_pages": SITE_PAGES,
    "geocode_candidates": GEOCODE_CANDIDATES,
    "review_details": REVIEW_DETAILS,
}
