"""DuckDB SQL equivalents of the reports that produce exact (non-approximate) results."""

from lanetally.functions import duckdb_sql as sql
from lanetally.plans import duckdb_sql as loaded
from lanetally.sources import duckdb_sql as parsed

_REVIEWS = f"""
SELECT DISTINCT *, {sql.twelve_hour_time("vio_date")} AS violation_time FROM review_details
"""

APPROVAL_OUTCOMES = f"""
SELECT cam_type, violation_time::DATE AS vio_date, {sql.trim("review_status")} AS review_status,
       coalesce(sum(disapproved), 0)::BIGINT AS disapproved,
       coalesce(sum(approved), 0)::BIGINT AS approved
FROM ({_REVIEWS}) WHERE violation_time IS NOT NULL AND review_status IS NOT NULL
GROUP BY 1, 2, 3
"""

EXPIRED_BY_LOCATION = """
SELECT location_code, count(DISTINCT event_number) FILTER (stage = 'Expired') AS expired,
       count(DISTINCT event_number) AS events, expired / events AS expired_share
FROM review_details WHERE cam_type = 'RL' AND location_code IS NOT NULL
GROUP BY location_code HAVING expired > 0
"""

IN_STATE_VS_OUT_OF_STATE = f"""
SELECT date_trunc('month', violation_time)::DATE AS month, count(*) AS t_count,
       count(*) FILTER (upper({sql.trim("plate_state")}) = 'ZQ') AS in_state,
       count(*) FILTER (upper({sql.trim("plate_state")}) NOT IN ('ZQ', '')) AS out_state
FROM ({_REVIEWS}) WHERE cam_type = 'RL' AND stage = 'Issued' AND violation_time IS NOT NULL
GROUP BY 1
"""

STRAIGHT_VS_RIGHT_TURN = f"""
SELECT location_code, violation_time::DATE AS violation_date,
       count(*) FILTER (way = 'straight') AS straight,
       count(*) FILTER (way = 'right turn') AS right_turn,
       count(*) FILTER (way NOT IN ('straight', 'right turn')) AS other
FROM (
    SELECT *, coalesce(lower({sql.trim("movement")}), '') AS way FROM ({_REVIEWS})
    WHERE cam_type = 'RL' AND event_number IS NOT NULL {sql.qualify_latest("event_number", "review_id")}
)
WHERE location_code IS NOT NULL AND violation_time IS NOT NULL
GROUP BY 1, 2
"""

VIOLATIONS_ISSUED_BY_LOCATION = f"""
SELECT location_code, count(*) AS issued, min(violation_time) AS first_violation,
       max(violation_time) AS last_violation, count(*) / sum(count(*)) OVER () AS share
FROM ({_REVIEWS})
WHERE cam_type = 'RL' AND stage = 'Issued' AND location_code IS NOT NULL
  AND violation_time::DATE {parsed.NIGHTLY_WINDOW}
GROUP BY location_code
"""

ISSUED_WITHOUT_PASSED_TEST = f"""
SELECT review_id, location_code, violation_time, test_time,
       CASE WHEN test_time IS NULL THEN 'untested' ELSE 'not passed' END AS finding
FROM (
    SELECT r.*, test_time, result FROM ({_REVIEWS}) r
    LEFT JOIN ({parsed.DAILY_SELF_TEST}) t ON t.location_code = r.location_code::VARCHAR
        AND test_time BETWEEN violation_time - INTERVAL 24 HOURS AND violation_time
    WHERE cam_type = 'OH' AND stage = 'Issued' AND r.location_code IS NOT NULL
      AND violation_time IS NOT NULL
    {sql.qualify_latest("review_id", "test_time", "file_id", "record_no")}
)
WHERE lower(result) IS DISTINCT FROM 'pass'
"""

_WEEKDAY_COLUMNS = ", ".join(
    f"max(count) FILTER (isodow(date) = {number}) AS {name}"
    for number, name in enumerate("mon tue wed thu fri sat sun".split(), 1)
)

TRAFFIC_CALENDAR = f"""
SELECT location_code, strftime(date_trunc('week', date), '%m/%d/%Y') AS week_of,
       {_WEEKDAY_COLUMNS}, sum(count)::BIGINT AS total
FROM ({loaded.TRAFFIC_COUNTS}) GROUP BY 1, 2
"""

CAMERA_OUTAGES = f"""
SELECT location_code, date + 1 AS first_day, resumed - 1 AS last_day,
       (resumed - date - 1)::INT AS days
FROM (
    SELECT *, lead(date) OVER (PARTITION BY location_code ORDER BY date) AS resumed
    FROM ({loaded.TRAFFIC_COUNTS}) WHERE count > 0
)
WHERE resumed - date > 1
"""

TRAFFIC_ANOMALIES = f"""
WITH traffic AS ({loaded.TRAFFIC_COUNTS})
SELECT t.location_code, t.date, t.count, median(h.count)::DOUBLE AS usual,
       CASE WHEN t.count < usual THEN 'low' ELSE 'high' END AS direction
FROM traffic t
JOIN traffic h ON h.location_code = t.location_code AND t.date - h.date IN (7, 14, 21, 28)
WHERE h.count > 0
GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND t.count NOT BETWEEN usual / 2 AND usual * 2
"""

VIOLATION_CATEGORY_TOTALS = f"""
SELECT violation_cat, description, count(v.count) AS row_count,
       coalesce(sum(v.count), 0)::BIGINT AS events, count(DISTINCT location_code) AS locations
FROM (
    VALUES (0, 'Unknown'), (1, 'In Process'), (2, 'Non Violations'), (3, 'Controllable Reject'),
           (4, 'Uncontrollable Reject'), (5, 'Violation Issued')
) AS c(violation_cat, description)
LEFT JOIN ({loaded.VIOLATIONS}) v USING (violation_cat)
GROUP BY 1, 2
"""

_CAMERA_DAYS = f"""
SELECT location_code, date, t.count AS vehicles, sum(v.count) AS events,
       coalesce(sum(v.count) FILTER (violation_cat = 5), 0) AS issued
FROM ({loaded.TRAFFIC_COUNTS}) t JOIN ({loaded.VIOLATIONS}) v USING (location_code, date)
WHERE t.count > 0 GROUP BY 1, 2, 3
"""

VIOLATION_RATE_BY_MONTH = f"""
SELECT location_code, date_trunc('month', date)::DATE AS month, count(*) AS days,
       sum(vehicles)::BIGINT AS vehicles, sum(events)::BIGINT AS events,
       sum(issued)::BIGINT AS issued, 1000 * sum(issued) / sum(vehicles) AS issued_per_1000
FROM ({_CAMERA_DAYS}) GROUP BY 1, 2
"""

VIOLATION_RATE_TREND = f"""
SELECT location_code, count(*) AS points, avg(rate) AS mean_rate,
       regr_intercept(rate, age) AS start_rate, regr_slope(rate, age) AS slope_per_day
FROM (
    SELECT location_code, 1000 * events / vehicles AS rate,
           date - min(date) OVER (PARTITION BY location_code) AS age
    FROM ({_CAMERA_DAYS})
)
GROUP BY location_code HAVING points >= 14
"""

_FUNNEL_COLUMNS = ", ".join(
    f"coalesce(sum(count) FILTER (violation_cat = {category}), 0)::BIGINT AS {name}"
    for category, name in enumerate(
        "uncategorised in_process non_violations controllable uncontrollable issued".split()
    )
)

ISSUANCE_FUNNEL = f"""
SELECT coalesce(kind, 'all') AS cam_type, coalesce(period, 'all') AS month, {_FUNNEL_COLUMNS},
       sum(count)::BIGINT AS events, issued / nullif(events - in_process, 0) AS issue_rate
FROM (
    SELECT v.*, coalesce(nullif(cam_type, ''), 'unknown') AS kind,
           strftime(date, '%Y-%m') AS period
    FROM ({loaded.VIOLATIONS}) v LEFT JOIN ({loaded.UNDATED_CAMERAS}) USING (location_code)
)
GROUP BY ROLLUP (kind, period) HAVING count(*) > 0
"""

TOP_CAMERAS_BY_MONTH = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY issued DESC, location_code)::INT
              AS place
    FROM (
        SELECT date_trunc('month', date)::DATE AS month, location_code, sum(count)::BIGINT AS issued
        FROM ({loaded.VIOLATIONS}) WHERE violation_cat = 5 GROUP BY 1, 2 HAVING issued > 0
    )
)
SELECT r.month, r.place, r.location_code, r.issued, p.place AS previous_place
FROM ranked r
LEFT JOIN ranked p ON p.location_code = r.location_code AND p.month + INTERVAL 1 MONTH = r.month
WHERE r.place <= 10
"""

_COUNT_KEY = "date, location_code, violation_cat, details"

VIOLATION_RESTATEMENTS = f"""
SELECT violation_cat, (fetched_at::DATE - date)::INT AS age_days, count(*) AS refetches,
       count(*) FILTER (change <> 0) AS changed, sum(change)::BIGINT AS net_change,
       sum(abs(change))::BIGINT AS absolute_change
FROM (
    SELECT *, count - lag(count) OVER (PARTITION BY {_COUNT_KEY} ORDER BY fetched_at) AS change
    FROM (FROM ({parsed.SUMMARY_VERSIONS}) {sql.qualify_latest(_COUNT_KEY + ", fetched_at", "line_id")})
)
WHERE change IS NOT NULL GROUP BY 1, 2
"""

PROGRAM_MONTHLY_TOTALS = f"""
SELECT program, date_trunc('month', ledger_posting_date)::DATE AS month, count(*) AS entries,
       coalesce(-sum(amount) FILTER (account_type = 'Revenue'), 0)::DECIMAL(22,2) AS revenue,
       coalesce(sum(amount) FILTER (account_type = 'Expense'), 0)::DECIMAL(22,2) AS expense,
       (-sum(amount))::DECIMAL(22,2) AS net
FROM ({loaded.FINANCIAL}), unnest(CASE
    WHEN legacy_account_no = '200738500900462' THEN ['ALL', 'RL', 'SC']
    WHEN legacy_account_no = '2007000000441058320071904' THEN ['ALL', 'OH']
    WHEN legacy_account_no IN ('B00742344100000', '200738501700418') THEN ['ALL', 'SC']
    ELSE ['ALL', 'RL'] END) AS p(program)
GROUP BY 1, 2
"""

REVENUE_PER_VIOLATION = f"""
SELECT program, month, coalesce(i.issued, 0) AS issued,
       coalesce(m.revenue, 0)::DECIMAL(22,2) AS revenue,
       coalesce(m.expense, 0)::DECIMAL(22,2) AS expense,
       coalesce(m.revenue, 0)::DOUBLE / nullif(i.issued, 0) AS revenue_per_issued,
       coalesce(m.expense, 0)::DOUBLE / nullif(i.issued, 0) AS expense_per_issued
FROM ({PROGRAM_MONTHLY_TOTALS}) m
FULL JOIN (
    SELECT cam_type AS program, date_trunc('month', date)::DATE AS month,
           sum(count)::BIGINT AS issued
    FROM ({loaded.VIOLATIONS}) JOIN ({loaded.UNDATED_CAMERAS}) USING (location_code)
    WHERE violation_cat = 5 GROUP BY 1, 2
) i USING (program, month)
WHERE program IN ('RL', 'OH', 'SC')
"""

ACCOUNT_RUNNING_BALANCE = f"""
SELECT legacy_account_no, ledger_posting_date, count(*) AS entries,
       sum(greatest(amount, 0))::DECIMAL(22,2) AS debits,
       sum(least(amount, 0))::DECIMAL(22,2) AS credits,
       (sum(sum(amount)) OVER (PARTITION BY legacy_account_no ORDER BY ledger_posting_date))
           ::DECIMAL(22,2) AS balance
FROM ({loaded.FINANCIAL}) GROUP BY 1, 2
"""

PAYEE_SPEND = f"""
SELECT legacy_account_no, payee_id,
       first(name ORDER BY uses DESC, name) FILTER (name <> '') AS payee_name,
       count(*) AS entries, sum(amount)::DECIMAL(22,2) AS spent,
       min(ledger_posting_date) AS first_date, max(ledger_posting_date) AS last_date
FROM (
    SELECT *, coalesce(vendor_id_or_customer_id, '') AS payee_id, vendor_or_customer_name AS name,
           count(*) OVER (PARTITION BY legacy_account_no, payee_id, name) AS uses
    FROM ({loaded.FINANCIAL}) WHERE account_type = 'Expense'
)
GROUP BY 1, 2
"""

OFFICER_SCORECARD = f"""
SELECT *, rejected / nullif(reviewed, 0) AS reject_rate,
       (sum(rejected) OVER district - rejected) / nullif(sum(reviewed) OVER district - reviewed, 0)
           AS peer_rate
FROM (
    SELECT client_code, upper(replace({sql.trim("officer_name")}, 'ß', 'SS')) AS officer,
           count(DISTINCT action_date) AS days, sum(reviewed)::BIGINT AS reviewed,
           sum(rejected)::BIGINT AS rejected
    FROM ({parsed.OFFICER_ACTIONS})
    WHERE officer_name IS NOT NULL AND reviewed IS NOT NULL AND rejected IS NOT NULL
    GROUP BY 1, 2
)
WINDOW district AS (PARTITION BY client_code)
"""

REJECT_REASON_RANKING = f"""
SELECT *, (row_number() OVER ranking)::INT AS place,
       rejections / sum(rejections) OVER (PARTITION BY month) AS share,
       sum(rejections) OVER ranking / sum(rejections) OVER (PARTITION BY month) AS cumulative_share
FROM (
    SELECT date_trunc('month', date)::DATE AS month, lower({sql.trim("reject_reason")}) AS reason,
           sum(total)::BIGINT AS rejections
    FROM ({loaded.REJECTIONS}) WHERE total > 0 GROUP BY 1, 2
)
WINDOW ranking AS (PARTITION BY month ORDER BY rejections DESC, reason)
"""

DEPLOYMENT_COVERAGE = f"""
WITH steps AS (
    SELECT cam_type, location, moment, sum(step) AS step, count(*) FILTER (step = 1) AS started
    FROM (
        SELECT cam_type, location, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS step
        FROM (
            SELECT DISTINCT cam_type, location, id, start_time, end_time
            FROM ({parsed.DEPLOYMENT_REPORT}) WHERE end_time > start_time
        )
    )
    GROUP BY 1, 2, 3
)
SELECT cam_type, location, sum(started)::BIGINT AS deployments,
       count(*) FILTER (active = 0) AS stretches,
       (sum(seconds) FILTER (active > 0))::BIGINT AS covered_seconds,
       sum(seconds * greatest(active - 1, 0))::BIGINT AS overlap_seconds,
       coalesce(sum(seconds) FILTER (active = 0), 0)::BIGINT AS gap_seconds
FROM (
    SELECT *, sum(step) OVER timeline AS active,
           date_diff('second', moment, lead(moment) OVER timeline) AS seconds
    FROM steps WINDOW timeline AS (PARTITION BY cam_type, location ORDER BY moment)
)
GROUP BY 1, 2
"""

AMBER_REJECTS_BY_DEPLOYMENT = f"""
SELECT id, start_time, end_time, count(event_number) AS amber_rejects,
       count(*) FILTER (violation_date NOT BETWEEN start_time AND end_time) AS outside_span,
       min(amber_time) AS min_amber_time
FROM (
    FROM ({parsed.DEPLOYMENT_REPORT}) WHERE cam_type = 'RL' AND id <> ''
    {sql.qualify_latest("id", "page_id", "row_no")}
)
LEFT JOIN ({loaded.AMBER_TIME_REJECTS}) ON deployment_no::VARCHAR = id
GROUP BY 1, 2, 3
"""

CAMERA_LIFETIMES = loaded.LIFETIMES

CAMERA_ACTIVITY_OVERVIEW = f"""
SELECT location_code, cam_type, coalesce(traffic_days, 0) AS traffic_days,
       coalesce(vehicles, 0)::BIGINT AS vehicles, coalesce(events, 0)::BIGINT AS events,
       coalesce(issued, 0)::BIGINT AS issued, coalesce(rejects, 0) AS amber_rejects
FROM ({loaded.UNDATED_CAMERAS})
LEFT JOIN (
    SELECT location_code, count(*) AS traffic_days, sum(count) AS vehicles
    FROM ({loaded.TRAFFIC_COUNTS}) GROUP BY 1
) USING (location_code)
LEFT JOIN (
    SELECT location_code, sum(count) AS events, sum(count) FILTER (violation_cat = 5) AS issued
    FROM ({loaded.VIOLATIONS}) GROUP BY 1
) USING (location_code)
LEFT JOIN (
    SELECT location_code, count(*) AS rejects FROM ({loaded.AMBER_TIME_REJECTS}) GROUP BY 1
) USING (location_code)
"""

CAMERA_STATUS_HISTORY = f"""
SELECT site_code, (row_number() OVER history)::INT AS version, location, speed_limit, status,
       valid_from, lead(valid_from) OVER history AS valid_to, captures
FROM (
    SELECT site_code, location, speed_limit, status, min(nth) AS began,
           min(fetched_at) AS valid_from, count(*) AS captures
    FROM (
        SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY fetched_at, page_id) AS nth,
               row_number() OVER (
                   PARTITION BY site_code, location, speed_limit, status
                   ORDER BY fetched_at, page_id) AS nth_alike
        FROM ({parsed.CAMERA_PAGE_FIELDS}) WHERE site_code <> ''
    )
    GROUP BY site_code, location, speed_limit, status, nth - nth_alike
)
WINDOW history AS (PARTITION BY site_code ORDER BY began)
"""

CAMERA_SITE_CLUSTERS = f"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT location_code, lat, long FROM ({loaded.UNDATED_CAMERAS}) WHERE lat <> 0 AND long <> 0
), reached AS (
    SELECT location_code AS origin, * FROM placed
    UNION
    SELECT origin, p.* FROM reached r
    JOIN placed p ON abs(p.lat - r.lat) <= 0.0001 AND abs(p.long - r.long) <= 0.0001
)
SELECT origin AS location_code, min(reached.location_code) AS site, count(*) AS site_size
FROM reached GROUP BY origin
"""

REVIEW_BACKLOG_BY_DAY = f"""
WITH events AS (
    SELECT cam_type, min(violation_time)::DATE AS opens,
           (min(reviewed_at) FILTER (stage IN ('Issued', 'Rejected')))::DATE AS decided,
           CASE WHEN decided < opens THEN opens ELSE decided END AS closes
    FROM ({_REVIEWS}) WHERE event_number IS NOT NULL GROUP BY cam_type, event_number
    HAVING opens IS NOT NULL AND (decided IS NOT NULL OR count(*) FILTER (stage = 'Expired') = 0)
)
SELECT cam_type, date, count(*) FILTER (opens = date) AS opened,
       count(*) FILTER (closes = date) AS closed,
       count(*) FILTER (opens <= date AND (closes <= date) IS NOT TRUE) AS backlog,
       count(*) FILTER (date - opens > 7 AND (closes <= date) IS NOT TRUE) AS aged
FROM (
    SELECT cam_type, DATE '2024-03-01' - unnest(range(1, 91))::INT AS date
    FROM (SELECT DISTINCT cam_type FROM review_details)
)
LEFT JOIN events USING (cam_type) GROUP BY ALL
"""
