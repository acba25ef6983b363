"""DuckDB SQL reference queries for the expected results of loads, merges and refreshes."""

from lanetally.functions import duckdb_sql as sql
from lanetally.sources import duckdb_sql as parsed
from lanetally.sources.duckdb_sql import NIGHTLY_WINDOW
from lanetally.store import schema
from lanetally.store.schema import Table

_ANY_DAY = "IS NOT NULL"
_FETCHED_TABLES = """
    lane_reports traffic_sheets officer_workbooks report_definitions amber_rejects vehicle_passes
    location_summary site_pages ledger_lines
""".split()
_SPEED_PORTAL = _FETCHED_TABLES[:4]


def with_filtered_tables(query: str, condition: str, tables: list[str]) -> str:
    """Wrap ``query`` in CTEs that filter each of ``tables`` by ``condition``."""
    ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE {condition})" for name in tables
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


def _before_february(query: str) -> str:
    return with_filtered_tables(
        query, "fetched_at < DATE '2024-02-01'", _FETCHED_TABLES
    )


_TRAFFIC_VERSIONS = f"""
SELECT location_code, date, count, 0 AS source, fetched_at, file_id AS id, line_no
FROM ({parsed.TRAFFIC_SHEET_CELLS})
UNION ALL
SELECT location_code::VARCHAR, ddate, veh_pass, 1, fetched_at, line_id, 0 FROM vehicle_passes
WHERE location_code IS NOT NULL AND ddate IS NOT NULL AND veh_pass IS NOT NULL
"""

LEDGER_VERSIONS = f"""
SELECT * FROM ({parsed.TYPED_LEDGER_LINES})
WHERE agency_or_category = '55'
  AND legacy_account_no IN ('2007000000441058320071904', 'B00742144100000', 'B00742244100000',
      '200738500900418', 'B00742344100000', '200738501700418', '200738500900462')
  AND journal_entry_no <> '' AND account_no <> ''
  AND ledger_posting_date IS NOT NULL AND amount IS NOT NULL
"""


def _traffic_counts(days: str) -> str:
    return f"""
    SELECT location_code, date, count FROM ({_TRAFFIC_VERSIONS}) WHERE date {days}
    {sql.qualify_latest("location_code, date", "source", "fetched_at", "id", "line_no")}
    """


def _violations(days: str) -> str:
    return f"""
    SELECT date, location_code, violation_cat, details, count
    FROM (
        SELECT date, location_code, 0 AS source,
               unnest([1, 2, 2, 3, 3, 4, 4, 5, 5, 5]) AS violation_cat,
               unnest(['Events still in WF', 'Non Events', 'PD Non Events', 'Controllable',
                       'PD Controllable', 'Uncontrollable', 'PD Uncontrollable',
                       'Citations Issued', 'Nov Issued', 'Warning Issued']) AS details,
               unnest([events_in_workflow, non_events, pd_non_events, controllable,
                       pd_controllable, uncontrollable, pd_uncontrollable,
                       citations_issued, nov_issued, warning_issued]) AS count
        FROM ({parsed.LANE_LOCATION_ROLLUP})
        UNION ALL BY NAME
        SELECT *, 1 AS source FROM ({parsed.LOCATION_SUMMARY_COUNTS})
    )
    WHERE date {days}
    {sql.qualify_latest("date, location_code, violation_cat, details", "source")}
    """


def _financial(days: str) -> str:
    return f"""
    SELECT * EXCLUDE (line_id, fetched_at) FROM ({LEDGER_VERSIONS})
    WHERE ledger_posting_date {days}
    {sql.qualify_latest("journal_entry_no, account_no", "fetched_at", "line_id")}
    """


_AMBER_VERSIONS = f"""
FROM (SELECT *, {sql.round_to_decimal("amber_time", 5, 3)} AS seconds FROM amber_rejects)
WHERE event_number IS NOT NULL AND deployment_no IS NOT NULL AND seconds IS NOT NULL
"""


def _amber_time_rejects(days: str) -> str:
    return f"""
    SELECT event_number, location_code::VARCHAR AS location_code, deployment_no,
           vio_date AS violation_date, seconds AS amber_time, amber_reject_code
    FROM ({_AMBER_VERSIONS}) WHERE vio_date::DATE {days}
    {sql.qualify_latest("event_number", "fetched_at", "line_id")}
    """


def _rejections(days: str) -> str:
    return f"""
    SELECT * EXCLUDE (fetched_at, file_id, line_no) FROM ({parsed.REJECT_REASON_VERSIONS})
    WHERE date {days}
    {sql.qualify_latest("client_code, date, reject_reason", "fetched_at", "file_id", "line_no")}
    """


def _lifetimes(days: str) -> str:
    return f"""
    SELECT DISTINCT ON (location_code) location_code, min(date) AS first_date,
           max(date) AS last_date, (max(date) - min(date))::INT AS days_active, source
    FROM (
        SELECT location_code, date, 'traffic' AS source FROM ({_traffic_counts(days)})
        UNION ALL SELECT location_code, date, 'violations' FROM ({_violations(days)})
    )
    GROUP BY location_code, source ORDER BY source
    """


_SIGHTING_ORDER = (
    "cam_type = 'SC'",
    "fetched_at",
    "file_id",
    "parameter_no",
    "entry_no",
)

UNDATED_CAMERAS = f"""
SELECT location_code, location, cam_type, effective_date, speed_limit, status,
       CASE WHEN cam_type <> 'SC' OR location <> '' THEN g.lat END AS lat,
       CASE WHEN cam_type <> 'SC' OR location <> '' THEN g.long END AS long
FROM (
    SELECT site_code AS location_code, location, cam_type, fetched_at, page_id AS file_id,
           {sql.named_date("effective_date")} AS effective_date,
           coalesce(TRY_CAST(speed_limit AS INT), 0) AS speed_limit, status = 'Active' AS status
    FROM ({parsed.CAMERA_PAGE_FIELDS}) WHERE site_code <> ''
    UNION ALL BY NAME
    SELECT *, 'SC' AS cam_type FROM ({parsed.SPEED_CAMERA_PICKLIST})
)
JOIN ({parsed.GEOCODE_CAMERA_ADDRESSES}) g USING (location)
WHERE cam_type <> 'SC' OR location = '' OR (g.lat <> 0 AND g.long <> 0)
{sql.qualify_latest("location_code", *_SIGHTING_ORDER)}
"""


def _cam_locations(days: str) -> str:
    return f"""
    SELECT location_code, location AS locationdescription, lat, long, cam_type,
           coalesce(c.effective_date, first_date) AS effective_date, last_date AS last_record,
           (last_date - coalesce(c.effective_date, first_date))::INT AS days_active,
           speed_limit, status
    FROM ({UNDATED_CAMERAS}) c LEFT JOIN ({_lifetimes(days)}) USING (location_code)
    """


TRAFFIC_COUNTS = _traffic_counts(_ANY_DAY)
VIOLATIONS = _violations(_ANY_DAY)
FINANCIAL = _financial(_ANY_DAY)
AMBER_TIME_REJECTS = _amber_time_rejects(_ANY_DAY)
REJECTIONS = _rejections(_ANY_DAY)
LIFETIMES = _lifetimes(_ANY_DAY)
CAM_LOCATIONS = _cam_locations(_ANY_DAY)


def _fact_measures(days: str) -> str:
    return f"""
    SELECT 'traffic_counts' AS table_name, date, count::DECIMAL(38,3) AS measure
    FROM ({_traffic_counts(days)})
    UNION ALL SELECT 'violations', date, count FROM ({_violations(days)})
    UNION ALL SELECT 'financial', ledger_posting_date, amount FROM ({_financial(days)})
    UNION ALL SELECT 'amber_time_rejects', violation_date::DATE, amber_time
    FROM ({_amber_time_rejects(days)})
    UNION ALL SELECT 'rejections', date, total FROM ({_rejections(days)})
    """


FACT_MEASURES = _fact_measures(_ANY_DAY)

_FACT_NAMES = (
    "'traffic_counts', 'violations', 'financial', 'amber_time_rejects', 'rejections'"
)

REFRESHED_TABLE_TOTALS = f"""
SELECT table_name, count(r.table_name) AS row_count, min(date) AS first_date,
       max(date) AS last_date, sum(measure) AS total
FROM unnest([{_FACT_NAMES}, 'cam_locations', 'violation_categories']) AS t(table_name)
LEFT JOIN (
    {_fact_measures(NIGHTLY_WINDOW)}
    UNION ALL
    SELECT 'cam_locations', last_record, days_active FROM ({_cam_locations(NIGHTLY_WINDOW)})
    UNION ALL SELECT 'violation_categories', NULL, NULL FROM range(6)
) r USING (table_name)
GROUP BY table_name
"""

REFRESHED_TOTALS_WITHOUT_SPEED = with_filtered_tables(
    REFRESHED_TABLE_TOTALS, "false", _SPEED_PORTAL
)

REFRESHED_DAILY_TOTALS = f"""
SELECT table_name, date, count(*) AS row_count, sum(measure) AS total
FROM ({_fact_measures(NIGHTLY_WINDOW)}) GROUP BY ALL
"""

DATES_TO_PROCESS = f"""
SELECT unnest([{_FACT_NAMES}]) AS table_name, DATE '2024-03-01' - age::INT AS date
FROM range(1, 91) AS t(age)
EXCEPT SELECT table_name, date FROM ({_fact_measures(_ANY_DAY)})
"""

INCREMENTAL_TRAFFIC_LOAD = f"""
SELECT location_code, date, count, run
FROM (
    SELECT *, CASE WHEN fetched_at < DATE '2024-02-01' THEN 1 ELSE 2 END AS run
    FROM ({_TRAFFIC_VERSIONS})
    QUALIFY run = min(run) OVER (PARTITION BY source, date)
)
{sql.qualify_latest("location_code, date", "source", "fetched_at", "id", "line_no")}
"""

FORCED_VIOLATIONS_RELOAD = f"""
SELECT date, location_code, violation_cat, details,
       coalesce(later.count, earlier.count) AS count, earlier.count AS previous_count,
       CASE WHEN earlier.count IS NULL THEN 'inserted'
            WHEN later.count <> earlier.count THEN 'updated' ELSE 'unchanged' END AS action
FROM ({_before_february(VIOLATIONS)}) earlier
FULL JOIN ({_violations("BETWEEN DATE '2024-01-15' AND DATE '2024-02-14'")}) later
USING (date, location_code, violation_cat, details)
"""

MERGE_AMBER_CORRECTIONS = f"""
SELECT later.*, earlier.violation_date AS previous_date,
       CASE WHEN earlier.event_number IS NULL THEN 'inserted'
            WHEN later.violation_date::DATE <> earlier.violation_date::DATE THEN 'moved'
            WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS action
FROM ({AMBER_TIME_REJECTS}) later
LEFT JOIN ({_before_february(AMBER_TIME_REJECTS)}) earlier
ON later.event_number = earlier.event_number
"""

MERGE_LEDGER_REPOSTS = f"""
SELECT day AS ledger_posting_date,
       count(*) FILTER (was = day) AS rows_before, count(*) FILTER (now = day) AS rows_after,
       count(*) FILTER (was IS NULL) AS inserted,
       count(*) FILTER (was <> day) AS moved_in, count(*) FILTER (now <> day) AS moved_out,
       coalesce(sum(old_amount) FILTER (was = day), 0)::DECIMAL(22,2) AS amount_before,
       coalesce(sum(new_amount) FILTER (now = day), 0)::DECIMAL(22,2) AS amount_after
FROM (
    SELECT earlier.ledger_posting_date AS was, later.ledger_posting_date AS now,
           earlier.amount AS old_amount, later.amount AS new_amount
    FROM ({FINANCIAL}) later
    LEFT JOIN ({_before_february(FINANCIAL)}) earlier USING (journal_entry_no, account_no)
), unnest(list_distinct([was, now])) AS d(day)
GROUP BY day
"""

_CAMERA_DIFFERENCES = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in """
        cam_type days_active effective_date last_record lat locationdescription long speed_limit
        status
    """.split()
)

REBUILD_CAMERA_LOCATIONS = f"""
SELECT location_code,
       CASE WHEN is_new THEN 'inserted' WHEN changed <> '' THEN 'updated' ELSE 'unchanged' END
           AS action,
       CASE WHEN is_new THEN '' ELSE changed END AS changed_columns, last_record, days_active
FROM (
    SELECT later.*, earlier.location_code IS NULL AS is_new,
           concat_ws(',', {_CAMERA_DIFFERENCES}) AS changed
    FROM ({CAM_LOCATIONS}) later
    LEFT JOIN ({_before_february(CAM_LOCATIONS)}) earlier
    ON later.location_code = earlier.location_code
)
"""


def _row_diff_sql(table: Table, query: str, measure: str) -> str:
    def snapshot_sql(source_query: str) -> str:
        return f"""
        SELECT {table.dated_by}::DATE AS date, {measure}::DECIMAL(38,3) AS measure, r AS whole,
               [{", ".join(f"{name}::VARCHAR" for name in table.key)}] AS key
        FROM ({source_query}) r
        """

    column_diffs = ", ".join(
        f"CASE WHEN was.whole.{name} IS DISTINCT FROM now.whole.{name} THEN '{name}' END"
        for name in table.columns
    )
    return f"""
    SELECT '{table.name}' AS table_name, date, array_to_string(key, '|') AS row_key,
           CASE WHEN was.key IS NULL THEN 'late' WHEN now.key IS NULL THEN 'moved'
                WHEN was.whole IS DISTINCT FROM now.whole THEN 'changed' ELSE 'none' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',', {column_diffs}) END AS changed_columns,
           was.measure AS stored_measure, now.measure AS current_measure
    FROM ({snapshot_sql(_before_february(query))}) was FULL JOIN ({snapshot_sql(query)}) now USING (date, key)
    """


_WAS_AND_NOW = " UNION ALL ".join(
    [
        _row_diff_sql(schema.TRAFFIC_COUNTS, TRAFFIC_COUNTS, "count"),
        _row_diff_sql(schema.VIOLATIONS, VIOLATIONS, "count"),
        _row_diff_sql(schema.FINANCIAL, FINANCIAL, "amount"),
        _row_diff_sql(schema.AMBER_TIME_REJECTS, AMBER_TIME_REJECTS, "amber_time"),
        _row_diff_sql(schema.REJECTIONS, REJECTIONS, "total"),
    ]
)

STALE_LOADED_DAYS = f"""
SELECT table_name, date, count(*) FILTER (change <> 'late') AS stored_rows,
       count(*) FILTER (change <> 'moved') AS current_rows,
       count(*) FILTER (change = 'late') AS late_rows,
       count(*) FILTER (change = 'moved') AS moved_rows,
       count(*) FILTER (change = 'changed') AS changed_rows, bool_or(change <> 'none') AS stale
FROM ({_WAS_AND_NOW}) GROUP BY table_name, date HAVING stored_rows > 0
"""

STALE_ROWS = f"""
FROM ({_WAS_AND_NOW})
QUALIFY change <> 'none' AND bool_or(change <> 'late') OVER (PARTITION BY table_name, date)
"""

MEND_STALE_DAYS = f"""
SELECT table_name, date, count(*) FILTER (change <> 'late') AS rows_before,
       sum(stored_measure) AS total_before, count(*) FILTER (change <> 'moved') AS rows_after,
       sum(current_measure) AS total_after, bool_or(change <> 'none') AS rewritten
FROM ({_WAS_AND_NOW}) GROUP BY table_name, date
"""

# All candidate rows for a nightly load. Loaded days are tracked per (table_name, part).
_OFFERED_FACTS = f"""
SELECT 'traffic_counts' AS table_name, source AS part, location_code, [date::VARCHAR] AS key, date,
       count::DECIMAL(38,3) AS measure, fetched_at, id, line_no
FROM ({_TRAFFIC_VERSIONS})
UNION ALL SELECT 'violations', 0, location_code, [date::VARCHAR, violation_cat::VARCHAR, details],
    date, count, NULL, 0, 0 FROM ({VIOLATIONS})
UNION ALL SELECT 'financial', 0, NULL, [journal_entry_no, account_no], ledger_posting_date, amount,
    fetched_at, line_id, 0 FROM ({LEDGER_VERSIONS})
UNION ALL SELECT 'amber_time_rejects', 0, NULL, [event_number::VARCHAR], vio_date::DATE, seconds,
    fetched_at, line_id, 0 FROM ({_AMBER_VERSIONS})
UNION ALL SELECT 'rejections', 0, NULL, [client_code, date::VARCHAR, reject_reason], date, total,
    NULL, 0, 0 FROM ({REJECTIONS})
"""


def _nightly_load_ctes(number: int, run_date: str) -> str:
    def as_of_run_date(query: str) -> str:
        return with_filtered_tables(
            query, f"fetched_at::DATE <= DATE '{run_date}'", _FETCHED_TABLES
        )

    return f"""
    facts_{number} AS MATERIALIZED (
        FROM (
            FROM facts_{number - 1} UNION ALL
            FROM ({as_of_run_date(_OFFERED_FACTS)})
            ANTI JOIN facts_{number - 1} USING (table_name, part, date)
            WHERE DATE '{run_date}' - date BETWEEN 1 AND 90
        )
        {sql.qualify_latest("table_name, location_code, key", "part", "fetched_at", "id", "line_no")}
    ), lives_{number} AS (
        SELECT DISTINCT ON (location_code) location_code, min(date) AS born, max(date) AS seen
        FROM facts_{number} GROUP BY location_code, table_name ORDER BY table_name
    ), totals_{number} AS (
        SELECT DATE '{run_date}' AS run_date, table_name, count(r.table_name) AS row_count,
               min(date) AS first_date, max(date) AS last_date, sum(measure) AS total
        FROM unnest([{_FACT_NAMES}, 'cam_locations', 'violation_categories']) AS t(table_name)
        LEFT JOIN (
            SELECT table_name, date, measure FROM facts_{number}
            UNION ALL SELECT 'cam_locations', seen, seen - coalesce(effective_date, born)
            FROM ({as_of_run_date(UNDATED_CAMERAS)}) LEFT JOIN lives_{number} USING (location_code)
            UNION ALL SELECT 'violation_categories', NULL, NULL FROM range(6)
        ) r USING (table_name)
        GROUP BY table_name
    )
    """


REFRESH_NIGHT_BY_NIGHT = f"""
WITH facts_0 AS (FROM ({_OFFERED_FACTS}) LIMIT 0),
{_nightly_load_ctes(1, "2024-02-15")}, {_nightly_load_ctes(2, "2024-02-29")}, {_nightly_load_ctes(3, "2024-03-01")}
FROM totals_1 UNION ALL FROM totals_2 UNION ALL FROM totals_3
"""
