"""DuckDB SQL equivalents of the data quality checks."""

from lanetally.functions import duckdb_sql as sql
from lanetally.plans import duckdb_sql as loaded
from lanetally.sources import duckdb_sql as parsed


def _key_profile_sql(table: str, *key: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows,
           (SELECT count(*) - count(DISTINCT line_id) FROM {table}) AS repeated_rows,
           (SELECT count(DISTINCT line_id) FROM {table} WHERE NOT ({key_not_null})) AS null_key_lines,
           count(*) AS distinct_keys, count(*) FILTER (lines > 1) AS repeated_keys,
           coalesce(max(lines), 0) AS max_lines_per_key
    FROM (
        SELECT count(DISTINCT line_id) AS lines FROM {table} WHERE {key_not_null}
        GROUP BY {", ".join(key)}
    )
    """


DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_profile_sql("amber_rejects", "event_number"),
        _key_profile_sql("vehicle_passes", "location_code", "ddate"),
        _key_profile_sql(
            "ledger_lines", sql.clean("journal_entry_no"), sql.clean("account_no")
        ),
    ]
)


def _breach_count_sql(table: str, column: str, rule: str, breach_condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) AS checked, count(*) FILTER ({breach_condition}) AS breaches
    FROM (SELECT DISTINCT * FROM {table})
    """


def _required_checks_sql(table: str, *columns: str) -> list[str]:
    return [
        _breach_count_sql(
            table, column, "required", sql.clean(f"{column}::VARCHAR") + " IS NULL"
        )
        for column in columns
    ]


def _range_check_sql(table: str, column: str, precision: int, scale: int) -> str:
    out_of_range = f"{column} IS NOT NULL AND {sql.round_to_decimal(column, precision, scale)} IS NULL"
    return _breach_count_sql(table, column, "range", out_of_range)


REQUIRED_AND_RANGE_AUDIT = " UNION ALL ".join(
    [
        *_required_checks_sql(
            "amber_rejects", "event_number", "deployment_no", "vio_date", "amber_time"
        ),
        *_required_checks_sql("vehicle_passes", "location_code", "ddate"),
        *_required_checks_sql("location_summary", "description", "detail_count"),
        *_required_checks_sql(
            "ledger_lines", "journal_entry_no", "account_no", "ledger_posting_date"
        ),
        _range_check_sql("amber_rejects", "amber_time", 5, 3),
        _range_check_sql("geocode_candidates", "x", 6, 4),
        _range_check_sql("geocode_candidates", "y", 6, 4),
        _breach_count_sql(
            "ledger_lines", "amount", "range", sql.amount("amount") + " IS NULL"
        ),
    ]
)

REPORT_WINDOW_CHECK = f"""
SELECT file_id, report, count(*) FILTER (fits) AS records, count(*) FILTER (NOT fits) AS malformed,
       count(*) FILTER (fits AND day IS NULL) AS unreadable_dates,
       count(*) FILTER (fits AND (day < start_date OR day > end_date)) AS outside_window,
       records > 5 AND malformed + unreadable_dates + outside_window = 0 AS passed
FROM csv_reports
LEFT JOIN (
    SELECT file_id, len(f) = len(parsed[1]) AS fits,
           CASE report WHEN 'self_test' THEN {sql.numeric_time("f[dated]")}::DATE
                       ELSE {sql.numeric_date("f[dated]")} END AS day
    FROM (
        SELECT *, list_position(parsed[1], if(report = 'self_test', 'TestDate', 'Review Date'))
                  AS dated
        FROM ({parsed.CSV_FILES})
    ), unnest(parsed[2:]) AS u(f)
    WHERE dated IS NOT NULL
) USING (file_id)
WHERE report IN ('queue_summary', 'self_test')
GROUP BY file_id, report
"""

UNKNOWN_REVIEW_STATUSES = f"""
SELECT cam_type, status AS review_status, count(DISTINCT review_id) AS reviews,
       count(DISTINCT location_code) AS locations, min(reviewed_at) AS first_seen
FROM (SELECT *, coalesce({sql.trim("review_status")}, '') AS status FROM review_details)
WHERE status NOT IN ('Approved', 'Sent To Supervisor', 'Timed Out', 'Lawful Turn',
    'Frame Too Dark', 'Tag Smeared', 'View Blocked', 'Lens Fogged', 'Escorted Convoy',
    'Owner Not Found', 'Clip Cut Short', 'Sensor Fault')
GROUP BY 1, 2
"""

MISSING_DEPLOYMENT_MONTHS = f"""
SELECT client_code, cam_type, year, month, count(page_id) AS captures
FROM (
    SELECT DISTINCT client_code, cam_type, unnest([2023, 2023, 2024, 2024]) AS year,
           unnest([11, 12, 1, 2]) AS month
    FROM site_pages
)
LEFT JOIN (
    SELECT *, year(page_month)::INT AS year, month(page_month)::INT AS month
    FROM ({parsed.DEPLOYMENT_PAGES})
) USING (client_code, cam_type, year, month)
GROUP BY 1, 2, 3, 4 HAVING count(detail) = 0
"""

_ANSWERED_WORKBOOKS = """
SELECT client_code, report_date AS date FROM officer_workbooks
WHERE len(string_split(string_split(actions_sheet, chr(10))[3], chr(9))) = 9
"""

MISSING_DAILY_DOWNLOADS = " UNION ALL ".join(
    f"""(
        SELECT '{table}' AS table_name, client_code, kind AS cam_type, date,
               if(EXISTS (FROM {table} AS landed WHERE report_date = missing.date
                          AND landed.client_code IS NOT DISTINCT FROM missing.client_code
                          AND {cam_type} IS NOT DISTINCT FROM missing.kind),
                  'unusable', 'never fetched') AS problem
        FROM (
            SELECT *, DATE '2023-12-02' + unnest(range(90))::INT AS date
            FROM (SELECT DISTINCT client_code, {cam_type} AS kind FROM {table})
            EXCEPT SELECT client_code, {cam_type}, date FROM ({valid_rows_sql})
        ) AS missing
    )"""
    for table, cam_type, valid_rows_sql in (
        ("lane_reports", "NULL::VARCHAR", parsed.LANE_REPORT_ROWS),
        ("location_summary", "cam_type", parsed.SUMMARY_VERSIONS),
        ("officer_workbooks", "NULL::VARCHAR", _ANSWERED_WORKBOOKS),
    )
)

THIN_DAY_CHECK = f"""
SELECT table_name, date, coalesce(n, 0) AS row_count, min_rows::BIGINT AS min_rows,
       median(n) OVER (PARTITION BY table_name, weekday(date)) AS usual_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN n < min_rows OR n < usual_rows / 2 THEN 'thin'
            ELSE 'ok' END AS status
FROM (
    SELECT *, DATE '2024-03-01' - unnest(range(1, 91))::INT AS date
    FROM (VALUES ('traffic_counts', 34), ('violations', 1001), ('financial', 1),
                 ('amber_time_rejects', 11), ('rejections', 6)) AS t(table_name, min_rows)
)
LEFT JOIN (SELECT table_name, date, count(*) AS n FROM ({loaded.FACT_MEASURES}) GROUP BY ALL)
USING (table_name, date)
"""

THIN_DAYS = (
    f"SELECT * EXCLUDE (min_rows, status) FROM ({THIN_DAY_CHECK}) WHERE status = 'thin'"
)

LANE_TOTALS_CHECK = f"""
SELECT * FROM (
    SELECT file_id, line_no, unnest(['total_rejects', 'total_docs_issued']) AS rule, date,
           location_code, unnest([total_rejects, total_docs_issued]) AS printed,
           unnest([
               list_sum([0, non_events, controllable, uncontrollable, pd_non_events,
                         pd_controllable, pd_uncontrollable]),
               list_sum([0, citations_issued, nov_issued, warning_issued])
           ])::BIGINT AS computed
    FROM ({parsed.LANE_REPORT_ROWS})
)
WHERE printed <> computed
"""

SUMMARY_TOTAL_RECONCILIATION = """
SELECT client_code, cam_type, report_date, fetched_at,
       (sum(detail_count) FILTER (locations = 'All Locations'))::BIGINT AS printed,
       (coalesce(sum(detail_count), 0) - coalesce(printed, 0))::BIGINT AS computed,
       printed - computed AS difference
FROM (SELECT DISTINCT * FROM location_summary)
GROUP BY 1, 2, 3, 4 HAVING printed IS DISTINCT FROM computed
"""

LEDGER_COLLAPSED_LINES = f"""
SELECT journal_entry_no, account_no, count(*) AS transactions,
       sum(t.amount)::DECIMAL(22,2) AS full_amount, any_value(f.amount) AS stored_amount,
       (full_amount - stored_amount)::DECIMAL(22,2) AS lost_amount
FROM (
    FROM ({loaded.LEDGER_VERSIONS})
    {sql.qualify_latest("journal_entry_no, account_no, coalesce(trx_no, '')", "fetched_at", "line_id")}
) t
JOIN ({loaded.FINANCIAL}) f USING (journal_entry_no, account_no)
GROUP BY 1, 2 HAVING transactions > 1
"""

ORPHAN_LOCATION_CODES = f"""
SELECT table_name, location_code, count(*) AS row_count, min(date) AS first_date,
       max(date) AS last_date
FROM (
    SELECT 'traffic_counts' AS table_name, location_code, date FROM ({loaded.TRAFFIC_COUNTS})
    UNION ALL SELECT 'violations', location_code, date FROM ({loaded.VIOLATIONS})
    UNION ALL SELECT 'amber_time_rejects', location_code, violation_date::DATE
    FROM ({loaded.AMBER_TIME_REJECTS})
)
ANTI JOIN ({loaded.UNDATED_CAMERAS}) USING (location_code)
WHERE location_code IS NOT NULL GROUP BY 1, 2
"""


def _length_checks_sql(table: str, limit: int, columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_allowed,
               count(*) FILTER (length({column}) > {limit}) AS breaches,
               max(length({column}))::INT AS longest
        FROM {table}
        """ for column in columns.split())


_SHORT_LEDGER_TEXT = """
    account_no legacy_account_no source_journal trx_reference user_who_posted trx_no
    vendor_id_or_customer_id document_no trx_source account_type agency_or_category
"""

TEXT_LENGTH_AUDIT = f"""
WITH financial AS ({loaded.FINANCIAL}), amber_time_rejects AS ({loaded.AMBER_TIME_REJECTS}),
     rejections AS ({loaded.REJECTIONS}), violations AS ({loaded.VIOLATIONS})
{_length_checks_sql("financial", 30, "journal_entry_no")}
UNION ALL {_length_checks_sql("financial", 50, _SHORT_LEDGER_TEXT)}
UNION ALL {_length_checks_sql("financial", 100, "vendor_or_customer_name")}
UNION ALL {_length_checks_sql("financial", 255, "trx_description account_description")}
UNION ALL {_length_checks_sql("amber_time_rejects", 100, "amber_reject_code")}
UNION ALL {_length_checks_sql("rejections", 100, "reject_reason")}
UNION ALL {_length_checks_sql("violations", 100, "details location_code")}
"""

CAMERA_BOUNDS_CHECK = f"""
SELECT location_code, cam_type, lat, long,
       coalesce(NOT (39.2 < lat AND lat < 39.38), false) AS lat_outside,
       coalesce(NOT (-76.73 < long AND long < -76.52), false) AS long_outside
FROM ({loaded.UNDATED_CAMERAS}) WHERE lat_outside OR long_outside
"""
