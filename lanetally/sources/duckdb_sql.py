"""DuckDB SQL equivalents of the report parsers, over views named after the landing tables."""

from datetime import date, timedelta

from lanetally.functions import duckdb_sql as sql

NIGHTLY_WINDOW = "BETWEEN DATE '2023-12-02' AND DATE '2024-02-29'"

_LANE_MEASURES = """
    vehicle_count event_count total_rejects non_events controllable uncontrollable pd_non_events
    pd_controllable pd_uncontrollable events_in_workflow total_docs_issued citations_issued
    nov_issued warning_issued
""".split()
_LANE_NUMBERS = ", ".join(
    f"{sql.whole(f'c[{index}]')} AS {name}"
    for index, name in enumerate(["lane", *_LANE_MEASURES], 3)
)
_LANE_SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in _LANE_MEASURES
)

LANE_REPORT_ROWS = f"""
SELECT file_id, line_no::INT AS line_no, client_code, report_date AS date,
       {sql.clean("c[1]")} AS location_code, {sql.clean("c[2]")} AS location_description,
       {_LANE_NUMBERS}, {sql.numeric_time("c[18]")} AS last_violation
FROM (SELECT *, string_split(line, chr(9)) AS c FROM lane_reports, {sql.lines("body")})
WHERE line_no > 2 AND len(c) = 18
"""

LANE_LOCATION_ROLLUP = f"""
SELECT date, location_code,
       first(location_description ORDER BY line_no) FILTER (location_description IS NOT NULL)
           AS location_description,
       {_LANE_SUMS}
FROM (
    SELECT r.* FROM ({LANE_REPORT_ROWS}) r JOIN lane_reports f USING (file_id)
    WHERE location_code IS NOT NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY date, location_code ORDER BY fetched_at DESC, file_id DESC)
)
GROUP BY date, location_code
"""

_DESCRIBED_CELLS = f"""
SELECT file_id, line_no::INT AS line_no, start_date + (place - 5)::INT AS date,
       {sql.trim("c[1]")} AS location_code, {sql.trim("c[2]")} AS description,
       split_part({sql.extract_decimal_text("cell")}, '.', 1)::BIGINT AS count, fetched_at
FROM (SELECT *, string_split(line, chr(9)) AS c FROM traffic_sheets, {sql.lines("body")}),
     unnest(c) WITH ORDINALITY AS u(cell, place)
WHERE line_no > 3 AND len(c) = 5 + (end_date - start_date) AND place > 4
  AND location_code <> '' AND {sql.extract_decimal_text("cell")} IS NOT NULL
"""

TRAFFIC_SHEET_CELLS = f"SELECT * EXCLUDE (description) FROM ({_DESCRIBED_CELLS})"

_DAY_COLUMNS = ", ".join(
    f"max(count) FILTER (date = DATE '{day}') AS \"{day:%m/%d/%Y}\""
    for day in (date(2023, 12, 2) + timedelta(offset) for offset in range(90))
)

SPEED_TRAFFIC_SHEET = f"""
SELECT location_code, last(description ORDER BY date) AS description,
       min(date) FILTER (count > 0) AS first_event, max(date) FILTER (count > 0) AS last_event,
       {_DAY_COLUMNS}
FROM (
    FROM ({_DESCRIBED_CELLS}) WHERE date {NIGHTLY_WINDOW}
    {sql.qualify_latest("location_code, date", "fetched_at", "file_id", "line_no")}
)
GROUP BY location_code
"""

TRAFFIC_COUNTS_BY_LOCATION = f"""
SELECT location_code::VARCHAR AS location_code, ddate AS date, veh_pass::BIGINT AS count, fetched_at
FROM vehicle_passes WHERE location_code IS NOT NULL AND ddate IS NOT NULL AND veh_pass IS NOT NULL
{sql.qualify_latest("location_code, ddate", "fetched_at", "line_id")}
"""

SUMMARY_VERSIONS = r"""
SELECT report_date AS date, ltrim(regexp_extract(locations, '^\d*'), '0') AS location_code,
       coalesce(list_position(
           ['1- In Process', '2- Vendor/City Non Violations',
            '3- Vendor/City Rejects(Controllable)', '4- Vendor/City Rejects(Uncontrollable)',
            '5- Violations Mailed'], category_label), 0) AS violation_cat,
       description AS details, detail_count::BIGINT AS count, cam_type,
       client_code, fetched_at, line_id
FROM location_summary
WHERE location_code <> '' AND description IS NOT NULL AND detail_count IS NOT NULL
"""

LOCATION_SUMMARY_COUNTS = f"""
SELECT * EXCLUDE (client_code, fetched_at, line_id) FROM ({SUMMARY_VERSIONS})
{sql.qualify_latest("date, location_code, violation_cat, details", "fetched_at", "line_id")}
"""

AMBER_REPORT_FOR_LOCATION = f"""
SELECT DISTINCT request, line_id, event_number, location_code, deployment_no, vio_date,
       CASE WHEN NOT isnan(amber_time) THEN amber_time END AS amber_time, amber_reject_code
FROM (SELECT *, unnest(['999', '1001', 'NOWHERE']) AS request FROM amber_rejects)
WHERE vio_date::DATE {NIGHTLY_WINDOW} AND request IN ('999', location_code::VARCHAR)
"""

_LEDGER_TEXT = """
    journal_entry_no account_no legacy_account_no source_journal trx_reference trx_description
    user_who_posted trx_no vendor_id_or_customer_id vendor_or_customer_name document_no trx_source
    account_description account_type agency_or_category
""".split()
_POSTING_DAY = f"split_part({sql.trim('ledger_posting_date')}, ' ', 1)"

TYPED_LEDGER_LINES = f"""
SELECT * REPLACE (
    {", ".join(f"{sql.trim(name)} AS {name}" for name in _LEDGER_TEXT)},
    {sql.numeric_date(_POSTING_DAY)} AS ledger_posting_date, {sql.amount("amount")} AS amount
)
FROM ledger_lines
"""

GENERAL_LEDGER_DETAIL = f"""
SELECT * EXCLUDE (fetched_at) FROM ({TYPED_LEDGER_LINES})
WHERE legacy_account_no = 'B00742144100000' AND ledger_posting_date {NIGHTLY_WINDOW}
{sql.qualify_latest("journal_entry_no, account_no, trx_no", "fetched_at", "line_id")}
"""

_ABOVE_FOOTER = "line_no < max(line_no) FILTER (line <> '') OVER (PARTITION BY file_id)"

OFFICER_ACTIONS = f"""
SELECT client_code, report_date, line_no::INT AS line_no,
       {sql.numeric_date("c[1]")} AS action_date,
       nullif(c[2], '') AS queue, nullif(c[3], '') AS officer_name,
       {sql.whole("c[4]")} AS reviewed, {sql.whole("c[5]")} AS accepted,
       {sql.whole("c[6]")} AS rejected,
       {sql.extract_decimal_text("c[7]")}::DOUBLE AS percent_accepted,
       {sql.extract_decimal_text("c[9]")}::DOUBLE AS percent_rejected
FROM (
    SELECT *, string_split(line, chr(9)) AS c
    FROM (
        SELECT * FROM officer_workbooks WHERE reasons_sheet IS NOT NULL
        {sql.qualify_latest("client_code, report_date", "fetched_at", "file_id")}
    ), {sql.lines("actions_sheet")}
    QUALIFY {_ABOVE_FOOTER}
)
WHERE line_no > 3 AND len(c) = 9
"""

REJECT_REASON_VERSIONS = f"""
SELECT client_code, report_date AS date,
       c[list_position(h, 'Reject Reason Factors')] AS reject_reason,
       {sql.whole("c[list_position(h, 'PD Review')]")} AS pd_review,
       {sql.whole("c[list_position(h, 'Supervisor Review')]")} AS supervisor_review,
       {sql.whole("c[list_position(h, 'Total Count')]")} AS total, fetched_at, file_id, line_no
FROM (
    SELECT *, string_split(line, chr(9)) AS c,
           string_split(max(line) FILTER (line_no = 2) OVER (PARTITION BY file_id), chr(9)) AS h
    FROM officer_workbooks, {sql.lines("reasons_sheet")}
    QUALIFY {_ABOVE_FOOTER}
)
WHERE line_no > 2 AND len(c) = len(h) AND {sql.trim("reject_reason")} <> ''
  AND list_has_all(h, ['Reject Reason Factors', 'PD Review', 'Supervisor Review', 'Total Count'])
"""

CSV_FILES = r"""
SELECT * EXCLUDE (body), [
    [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || r, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ]
    FOR r IN regexp_extract_all(body, '(?:"[^"]*"|[^\r\n]|\r[^\n])+')
] AS parsed
FROM csv_reports
"""


def _latest_csv_records_sql(report: str, required_column: str, request_key: str) -> str:
    return f"""(
        SELECT *, parsed[1] AS h, (place - 1)::INT AS record_no
        FROM (
            SELECT * FROM ({CSV_FILES})
            WHERE report = '{report}' AND list_contains(parsed[1], '{required_column}')
            {sql.qualify_latest(request_key, "fetched_at", "file_id")}
        ), unnest(parsed) WITH ORDINALITY AS u(f, place)
        WHERE place > 1 AND len(f) = len(parsed[1])
    )"""


def _field_sql(column_name: str) -> str:
    return f"f[list_position(h, '{column_name}')]"


_WINDOW_REQUEST = "client_code, cam_type, start_date, end_date"

APPROVAL_SUMMARY_BY_QUEUE = f"""
SELECT file_id, record_no, client_code, cam_type,
       {sql.numeric_date(_field_sql("Review Date"))} AS review_date,
       {sql.clean(_field_sql("Queue"))} AS queue, {sql.whole(_field_sql("Approved"))} AS approved,
       {sql.whole(_field_sql("Disapproved"))} AS disapproved,
       {sql.whole(_field_sql("Referred"))} AS referred
FROM {_latest_csv_records_sql("queue_summary", "Review Date", _WINDOW_REQUEST)}
WHERE review_date BETWEEN start_date AND end_date
"""

DAILY_SELF_TEST = f"""
SELECT file_id, record_no, client_code, {sql.numeric_time(_field_sql("TestDate"))} AS test_time,
       {sql.clean(_field_sql("Location"))} AS location_code,
       {sql.clean(_field_sql("Result"))} AS result, {sql.clean(_field_sql("Notes"))} AS notes
FROM {_latest_csv_records_sql("self_test", "TestDate", _WINDOW_REQUEST)}
WHERE cam_type = 'OH' AND test_time::DATE BETWEEN start_date AND end_date
"""

PENDING_CLIENT_APPROVAL = f"""
SELECT client_code, cam_type, record_no, {sql.whole(_field_sql("Event Number"))} AS event_number,
       {sql.clean(_field_sql("Location"))} AS location,
       {sql.numeric_date(_field_sql("Violation Date"))} AS violation_date,
       {sql.clean(_field_sql("Queue"))} AS queue,
       (fetched_at::DATE - violation_date)::INT AS days_waiting
FROM {_latest_csv_records_sql("pending_approval", "Event Number", "client_code, cam_type")}
"""

_USABLE_ANSWERS = """
SELECT * FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM report_definitions)
WHERE json_type(answer) = 'OBJECT' AND NOT regexp_matches(
    coalesce(answer ->> 'Message', ''),
    'An error has occurred|No HTTP resource was found that matches the request URI')
"""
_PARAMETERS = (
    "unnest(answer -> '$.Parameters[*]') WITH ORDINALITY AS p(parameter, parameter_no)"
)
_ENTRIES = "unnest(parameter -> '$.ParmList[*]') WITH ORDINALITY AS e(entry, entry_no)"

REPORT_PARAMETERS = f"""
SELECT file_id, parameter_no::INT AS parameter_no,
       answer ->> '$.Definition.ReportName' AS report_name,
       (answer ->> '$.Definition.DisabledYn')::BOOLEAN AS disabled,
       (parameter ->> 'ParmId')::BIGINT AS parm_id, parameter ->> 'ParmTitle' AS parm_title,
       parameter ->> 'ParmDataType' AS parm_data_type,
       parameter ->> 'ParmDescription' AS parm_description,
       parameter ->> 'ParmValue' AS parm_value,
       json_array_length(parameter ->> 'ParmList')::INT AS option_count
FROM ({_USABLE_ANSWERS}), {_PARAMETERS}
"""

CURRENT_REPORT_DEFINITIONS = f"""
SELECT client_code, report_name, fetched_at, file_id,
       (answer ->> '$.Definition.ReportId')::BIGINT AS report_id,
       (answer ->> '$.Definition.ReportVersion')::BIGINT AS report_version,
       answer ->> '$.Definition.ReportDescription' AS description,
       (answer ->> '$.Definition.DisabledYn')::BOOLEAN AS disabled,
       json_array_length(answer ->> 'Parameters')::INT AS parameters
FROM ({_USABLE_ANSWERS}) {sql.qualify_latest("client_code, report_name", "fetched_at", "file_id")}
"""

SPEED_CAMERA_PICKLIST = f"""
SELECT file_id, parameter_no::INT AS parameter_no, entry_no::INT AS entry_no, client_code,
       fetched_at, pieces[1] AS location_code, pieces[2] AS location
FROM (
    SELECT *, string_split(entry ->> 'Description', ' - ') AS pieces
    FROM ({_USABLE_ANSWERS}), {_PARAMETERS}, {_ENTRIES}
    WHERE report_name = 'LOCATION PERFORMANCE DETAIL'
      AND (parameter ->> 'ParmTitle') = 'Violation Locations'
)
WHERE len(pieces) = 2 AND pieces[1] <> ''
"""

SPEED_CAMERA_ADDRESS_LOOKUP = f"""
SELECT client_code, location_code, address
FROM (
    SELECT DISTINCT client_code, location_code FROM ({LANE_REPORT_ROWS})
    WHERE location_code IS NOT NULL
)
LEFT JOIN (
    SELECT client_code, entry ->> 'Value' AS location_code,
           first(string_split(entry ->> 'Description', ' - ')[2] ORDER BY parameter_no, entry_no)
               AS address
    FROM (
        SELECT * FROM ({_USABLE_ANSWERS}) WHERE report_name = 'LOCATION PERFORMANCE DETAIL'
        {sql.qualify_latest("client_code", "fetched_at", "file_id")}
    ), {_PARAMETERS}, {_ENTRIES}
    WHERE (parameter ->> 'ParmDataType') = 'PICKLIST'
    GROUP BY ALL
) USING (client_code, location_code)
"""

CAMERA_PAGE_FIELDS = rf"""
SELECT page_id, fetched_at, unnest(CASE WHEN usable THEN found END),
       CASE WHEN NOT usable THEN NULL
            WHEN contains(all_text, 'VerrowickRL') THEN 'RL'
            WHEN contains(all_text, 'VerrowickOH') THEN 'OH' ELSE '' END AS cam_type
FROM (
    SELECT page_id, fetched_at, array_to_string(paragraphs, chr(10)) AS all_text,
           regexp_extract(
               replace([p FOR p IN paragraphs IF contains(p, 'Effective Date')][1], chr(160), ' '),
               'Site Code:\s*(\d*)\s*(.*?)\s+Jurisdiction: (\S)\s*Date Created: (.*?)\s+'
               || 'Created By: (.*?)\s+Effective Date: (.*?)\s+Speed Limit: (\d*)\s+Status: (\w*)',
               ['site_code', 'location', 'jurisdiction', 'date_created', 'created_by',
                'effective_date', 'speed_limit', 'status']) AS found,
           coalesce(found['jurisdiction'] <> ''
               AND NOT contains(all_text, 'No location exists with the selected ID!'), false)
               AS usable
    FROM (
        SELECT *, [{sql.html_to_text("p")} FOR p IN {sql.extract_elements("html", "p")}] AS paragraphs
        FROM site_pages WHERE layout = 'camera'
    )
)
"""

_CAMERA_SELECT = (
    r"""(?s)<(?i:select)[^>]*\s(?i:id)=["'']?ComboBox0\b[^>]*>(.*?)</(?i:select)>"""
)

OVERHEIGHT_CAMERA_LIST = f"""
SELECT client_code, option_no::INT AS option_no, pieces[1] AS location_code,
       pieces[2] AS description
FROM (
    SELECT *, string_split({sql.html_to_text("content")}, ' - ') AS pieces
    FROM (
        SELECT *, regexp_extract_all(html, '{_CAMERA_SELECT}', 1)[1] AS listed
        FROM site_pages WHERE layout = 'options' AND cam_type = 'OH' AND listed IS NOT NULL
        {sql.qualify_latest("client_code", "fetched_at", "page_id")}
    ), unnest({sql.extract_elements("listed", "option")}) WITH ORDINALITY AS o(content, option_no)
)
WHERE len(pieces) = 2
"""

DEPLOYMENT_PAGES = r"""
SELECT *, [
    t FOR t IN regexp_extract_all(html, '(?is)<table\s.*?</table>')
    IF regexp_matches(t, '^[^>]*\s(?i:class)=["'']?detail["''\s>]')
       AND regexp_matches(t, '^[^>]*\s(?i:border)=["'']?1["''\s>]')
][1] AS detail
FROM site_pages WHERE layout = 'deployments'
"""

DEPLOYMENT_REPORT = f"""
SELECT page_id, row_no::INT AS row_no, cam_type,
       coalesce({sql.html_to_text(sql.extract_elements("p[1]", "a") + "[1]")}, '') AS id,
       {sql.named_time("v[2]")} AS start_time, {sql.named_time("v[3]")} AS end_time,
       v[4] AS location, v[5] AS officer, v[6] AS equip_type, v[7] AS issued, v[8] AS rejected
FROM (
    SELECT *, [coalesce({sql.html_to_text("content")}, '') FOR content IN p] AS v
    FROM (
        SELECT *, [{sql.extract_elements("td", "p")}[1] FOR td IN {sql.extract_elements("tr", "td")}] AS p
        FROM (
            SELECT * FROM ({DEPLOYMENT_PAGES}) WHERE detail IS NOT NULL
            {sql.qualify_latest("client_code, cam_type, page_month", "fetched_at", "page_id")}
        ), unnest({sql.extract_elements("detail", "tr")}) WITH ORDINALITY AS r(tr, row_no)
    )
)
WHERE len(p) = 8 AND start_time >= DATE '2023-11-01' AND end_time < DATE '2024-03-01'
"""

GEOCODE_CAMERA_ADDRESSES = rf"""
SELECT location, query_address,
       CASE WHEN isfinite(score) AND score > 80 THEN {sql.round_to_decimal("y", 6, 4)} END AS lat,
       CASE WHEN isfinite(score) AND score > 80 THEN {sql.round_to_decimal("x", 6, 4)} END AS long
FROM (
    SELECT location,
           upper(replace(location, 'ß', 'SS'))
               .replace(' BLK ', ' ').replace(' BLOCK ', ' ').replace('JONES FALLS', 'I-83')
               .replace('BLKLOCH', 'LOCH').replace(' HW', ' HWY')
               .replace(' SB', '').replace(' NB', '').replace(' WB', '').replace(' EB', '')
               .regexp_replace('^(\d*) N\.? ', '\1 NORTH ')
               .regexp_replace('^(\d*) S\.? ', '\1 SOUTH ')
               .regexp_replace('^(\d*) E\.? ', '\1 EAST ')
               .regexp_replace('^(\d*) W\.? ', '\1 WEST ') || ', Verrowick, ZQ' AS query_address
    FROM (
        SELECT location FROM ({CAMERA_PAGE_FIELDS})
        UNION SELECT location FROM ({SPEED_CAMERA_PICKLIST})
    )
    WHERE location IS NOT NULL
)
LEFT JOIN (
    SELECT DISTINCT ON (address) * FROM geocode_candidates ORDER BY candidate_rank, candidate_id
) ON address = query_address
"""
