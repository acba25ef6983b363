"""DuckDB reference implementations of the report text parsers.

Each package reimplements its queries in a ``duckdb_sql`` module. The SQL shares no logic with
the Spark code, and the tests compare the results of the two.
"""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def whole(text: str) -> str:
    return (
        _extract_full_match(f"replace({trim(text)}, ',', '')", r"-?\d{1,15}")
        + "::BIGINT"
    )


def extract_decimal_text(text: str) -> str:
    return _extract_full_match(f"replace({trim(text)}, ',', '')", r"-?\d{1,15}(\.\d+)?")


def amount(text: str) -> str:
    signed_text = f"replace(regexp_replace(coalesce({clean(text)}, '0'), '[$,)]', '', 'g'), '(', '-')"
    return f"TRY_CAST({extract_decimal_text(signed_text)} AS DECIMAL(12,2))"


def round_to_decimal(number: str, precision: int, scale: int) -> str:
    """Round a double half away from zero, based on its string form. Overflow yields null."""
    exact_decimal = f"TRY_CAST({number}::VARCHAR AS DECIMAL(38,24))"
    return f"TRY_CAST(round({exact_decimal}, {scale}) AS DECIMAL({precision},{scale}))"


def numeric_date(text: str) -> str:
    return _time(trim(text), r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y") + "::DATE"


def numeric_time(text: str) -> str:
    return _time(trim(text), r"\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d", "%m/%d/%Y %H:%M:%S")


def named_date(text: str) -> str:
    return _time(_collapse_spaces(text), r"\w{3} \d\d?, \d{4}", "%b %d, %Y") + "::DATE"


def named_time(text: str) -> str:
    return _time(
        _collapse_spaces(text),
        r"\w{3} \d\d?, \d{4} \d\d:\d\d:\d\d",
        "%b %d, %Y %H:%M:%S",
    )


def twelve_hour_time(text: str) -> str:
    return _time(
        _collapse_spaces(text), r"\w{3} \d\d? \d{4} \d\d?:\d\d\w\w", "%b %d %Y %I:%M%p"
    )


def lines(body: str) -> str:
    """Return a lateral table expression that splits ``body`` into ``(line, line_no)`` rows."""
    return rf"unnest(regexp_split_to_array({body}, '\r?\n')) WITH ORDINALITY AS l(line, line_no)"


def extract_elements(html: str, tag: str) -> str:
    return rf"regexp_extract_all({html}, '(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}>', 1)"


def html_to_text(html: str) -> str:
    text = f"regexp_replace({html}, '<[^>]*>', '', 'g')"
    for entity, code_point in (
        ("lt", 60),
        ("gt", 62),
        ("quot", 34),
        ("#39", 39),
        ("nbsp", 160),
    ):
        text = f"replace({text}, '&{entity};', chr({code_point}))"
    return f"replace({text}, '&amp;', '&')"


def qualify_latest(key: str, *version_cols: str) -> str:
    """Return a QUALIFY clause that keeps the latest row per ``key``, ordered by ``version_cols``."""
    order_by = ", ".join(f"{column} DESC" for column in version_cols)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _extract_full_match(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, '^{pattern}$'), '')"


def _collapse_spaces(text: str) -> str:
    return f"regexp_replace({trim(text)}, ' +', ' ', 'g')"


def _time(text: str, pattern: str, datetime_format: str) -> str:
    return f"try_strptime({_extract_full_match(text, pattern)}, '{datetime_format}')"
