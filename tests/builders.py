"""Test data builders for small landing tables. All names, addresses and amounts are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetally.sources.landing import SCHEMAS
from lanetally.sources.lanes import MEASURES

RED_LIGHT_FINES_ACCOUNT = "B00742144100000"
RED_LIGHT_RENTAL_ACCOUNT = "200738500900418"
SPEED_FINES_ACCOUNT = "B00742344100000"
SPEED_RENTAL_ACCOUNT = "200738501700418"
ERROR_PAGE = "<html><body><h1>Report service is busy</h1></body></html>"
REASONS_HEADER = "Reject Reason Factors\tPD Review\tSupervisor Review\tTotal Count"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def jan(day: int) -> date:
    """Return the date for a day of the year 2024, so ``jan(32)`` is February 1."""
    return date(2023, 12, 31) + timedelta(day)


def at(day: int, hour: int = 2, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2023, 12, 31, hour, minute, second) + timedelta(day)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_landing(root: Path, **tables: list[dict]) -> str:
    for table in SCHEMAS:
        write_landing_file(root, table, tables.pop(table, []))
    assert not tables
    return str(root)


def write_landing_file(root: Path | str, table: str, rows: list[dict]) -> Path:
    """Append a file to a landing table, with sequential ids and defaults for non-null columns."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    defaults = {
        "fetched_at": at(20),
        "client_code": "D1",
        "cam_type": "RL",
        "report_date": jan(8),
    }
    records = [
        {schema.names[0]: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    folder = Path(root, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def save(root: Path, files: dict[str, str | bytes]) -> str:
    """Write raw files from a mapping of paths, relative to ``root``, to their contents."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def lane(code: str, description: str = "1 ELM ST", last: str = "", **measures) -> str:
    cells = [code, description, 1, *(measures.get(name, 0) for name in MEASURES), last]
    return "\t".join(map(str, cells))


def lane_file(*lines: str, newline: str = "\n", **overrides) -> dict:
    return {
        "body": newline.join(["Lane results", lane("Location Code"), *lines, ""]),
        **overrides,
    }


def traffic_sheet(start: date, end: date, *lines: tuple, **overrides) -> dict:
    data = (
        "\t".join(map(str, (code, "1 ELM ST", "", "", *counts)))
        for code, *counts in lines
    )
    body = "\n".join(["Vehicles", "By day", "Location code\tDescription", *data])
    return {"start_date": start, "end_date": end, "body": body, **overrides}


def passes(
    code: int | None, day: date | None, vehicle_count: int | None, **overrides
) -> dict:
    return {"location_code": code, "ddate": day, "veh_pass": vehicle_count, **overrides}


def summary(locations: str | None, count: int | None, **overrides) -> dict:
    defaults = {
        "category_label": "5- Violations Mailed",
        "description": "Notice Posted",
    }
    return {"locations": locations, "detail_count": count, **defaults, **overrides}


def amber(
    event_id: int | None,
    event_time: datetime | None,
    seconds: float | None = 3.0,
    **overrides,
) -> dict:
    event_columns = {
        "event_number": event_id,
        "vio_date": event_time,
        "amber_time": seconds,
    }
    return {"location_code": 1001, "deployment_no": 7, **event_columns, **overrides}


def ledger(
    entry_no: str | None, posting_date: str | None, amount: str | None, **overrides
) -> dict:
    return {
        "journal_entry_no": entry_no,
        "ledger_posting_date": posting_date,
        "amount": amount,
        "account_no": "07-1",
        "legacy_account_no": RED_LIGHT_FINES_ACCOUNT,
        "account_type": "Revenue",
        "agency_or_category": "55",
        **overrides,
    }


def expense(
    entry_no: str,
    account: str,
    amount: str,
    vendor_id: str | None,
    vendor_name: str | None,
) -> dict:
    vendor = {
        "vendor_id_or_customer_id": vendor_id,
        "vendor_or_customer_name": vendor_name,
    }
    return ledger(
        entry_no,
        "1/9/2024",
        amount,
        legacy_account_no=account,
        account_type="Expense",
        **vendor,
    )


def review(
    event_id: int | None, event_time: str | None = "Jan  8 2024  5:30PM", **overrides
) -> dict:
    return {
        "event_number": event_id,
        "vio_date": event_time,
        "location_code": 1001,
        "reviewed_at": at(9, 10),
        "queue": "First Look",
        "review_status": "Approved  ",
        "approved": 1,
        "disapproved": 0,
        "stage": "Issued",
        "movement": "Straight",
        "plate_state": "ZQ",
        **overrides,
    }


def workbook(actions=(), reasons=(), header: str = REASONS_HEADER, **overrides) -> dict:
    return {
        "actions_sheet": "\r\n".join(
            ["Decisions", "D1", "\t" * 8, *actions, "Total" + "\t" * 8]
        ),
        "reasons_sheet": "\n".join(
            ["Reasons", header, *reasons, "Total\t9\t9\t9", "", ""]
        ),
        **overrides,
    }


def action(officer: str, reviewed, rejected, day: str = "01/08/2024") -> str:
    return f"{day}\tPolice Review\t{officer}\t{reviewed}\t1\t{rejected}\t0.50\t\t.5"


def download(report: str, *records: str, **overrides) -> dict:
    window = {"start_date": jan(8), "end_date": jan(14)}
    return {"report": report, "body": "\r\n".join(records), **window, **overrides}


def picklist(*descriptions: str | None, **overrides) -> dict:
    entries = [
        {"Value": (text or "").split(" ")[0], "Description": text}
        for text in descriptions
    ]
    parameter = {
        "ParmTitle": "Violation Locations",
        "ParmDataType": "PICKLIST",
        "ParmList": entries,
    }
    response = {
        "Parameters": [
            {"ParmTitle": "District", "ParmValue": "null or false"},
            parameter,
        ],
        "Definition": {"ReportName": "Detail", "DisabledYn": True},
        "Message": None,
    }
    return {
        "report_name": "LOCATION PERFORMANCE DETAIL",
        "body": json.dumps(response),
        **overrides,
    }


def camera_page(
    code,
    address: str,
    effective="Jul 4, 2021",
    limit="35",
    status="Active",
    site="RL",
    **overrides,
) -> dict:
    html = (
        f"<P>Database:&nbsp;<B>Verrowick{site}</B></P><pre>Effective Date</pre>\n"
        f"<p class=detail><b>Site Code:</b> {code}&nbsp;&nbsp;{address}<br>\n"
        "<b>Jurisdiction:</b> 2<br>\n<b>Date Created:</b>\xa0Dec 30, 2020<br>\n"
        f"<b>Created By:</b> clerk<br>\n<b>Effective Date:</b>&nbsp;{effective}<br>\n"
        f"<b>Speed Limit:</b> {limit}<br>\n<b>Status:</b> {status}</p>"
    )
    return {"layout": "camera", "url": "/camera", "html": html, **overrides}


def deployment(
    deployment_no, start: str, end: str, location: str = "Elm &amp; Oak"
) -> str:
    cells = [
        f"<A HREF=/d>{deployment_no}</A> (new)",
        start,
        end,
        location,
        "Doe, J",
        "Loop",
        1,
        0,
    ]
    return (
        "<TR>"
        + "".join(f"<td align=left><p>{cell}</p></td>" for cell in cells)
        + "</TR>"
    )


def deployment_page(*rows: str, **overrides) -> dict:
    sample_row = deployment(0, "Jan 1, 2024 00:00:00", "Jan 2, 2024 00:00:00")
    html = (
        f'<table class="detail" border="10">{sample_row}</table>\n'
        f"<TABLE BORDER=1 width='90%' Class='detail'><tr><th>No</th></tr>{''.join(rows)}</TABLE>"
    )
    return {
        "layout": "deployments",
        "url": "/month",
        "page_month": jan(1),
        "html": html,
        **overrides,
    }


def candidate(
    street: str, y: float | None = 39.3, x: float | None = -76.6, **overrides
) -> dict:
    location = {"address": f"{street}, Verrowick, ZQ", "x": x, "y": y}
    return {"candidate_rank": 1, "score": 95.0, **location, **overrides}
