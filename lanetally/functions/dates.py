"""Parsers and helpers for the date and time formats used by the vendors and the ledger.

Timestamps are wall-clock values (``timestamp_ntz``), independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanetally.functions.text import PADDING_PATTERN, as_column

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_NUMERIC_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}"
_MONTH_NAME_DAY_PATTERN = r"([A-Za-z]{3}) +(\d\d?)"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def numeric_date(text: Column | str) -> Column:
    """Parse a date like ``11/5/2023``."""
    return _read(text, rf"({_NUMERIC_DATE_PATTERN})", "M/d/yyyy").cast("date")


def posting_date(text: Column | str) -> Column:
    """Parse a ledger date like ``11/5/2023``, ignoring any suffix after a space."""
    return _read(text, rf"({_NUMERIC_DATE_PATTERN})(?: .*)?", "M/d/yyyy").cast("date")


def numeric_time(text: Column | str) -> Column:
    """Parse a timestamp like ``11/5/2023 14:03:09``."""
    return _read(
        text, rf"({_NUMERIC_DATE_PATTERN}) ({_TIME_PATTERN})", "M/d/yyyy", "HH:mm:ss"
    )


def named_date(text: Column | str) -> Column:
    """Parse a date like ``Nov 5, 2023``."""
    return _read(
        text, rf"{_MONTH_NAME_DAY_PATTERN}, +({_YEAR_PATTERN})", "MMM", "d", "yyyy"
    ).cast("date")


def named_time(text: Column | str) -> Column:
    """Parse a timestamp like ``Nov 5, 2023 14:03:09``."""
    return _read(
        text,
        rf"{_MONTH_NAME_DAY_PATTERN}, +({_YEAR_PATTERN}) +({_TIME_PATTERN})",
        "MMM",
        "d",
        "yyyy",
        "HH:mm:ss",
    )


def twelve_hour_time(text: Column | str) -> Column:
    """Parse a timestamp like ``Nov  5 2023  2:03PM``, with any number of spaces between fields.

    This format is common in the largest table. Nearly all values are fixed-width and take a
    substring-based fast path, which costs less than half as much as the general parser.
    """
    text = as_column(text)
    day, year, hour, minute = (
        F.substring(text, start, width).try_cast("int")
        for start, width in ((5, 2), (8, 4), (13, 2), (16, 2))
    )
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(_MONTHS))
    hour = hour % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    is_fixed_width = text.rlike(
        rf"^[A-Z][a-z][a-z] [ \d]\d {_YEAR_PATTERN} ( [1-9]|1[012]):\d\d[AP]M\z"
    )
    fixed_width_ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))

    pattern = rf"{_MONTH_NAME_DAY_PATTERN} +({_YEAR_PATTERN}) +(\d\d?:\d\d[AaPp][Mm])"
    return F.when(is_fixed_width, fixed_width_ts).otherwise(
        _read(text, pattern, "MMM", "d", "yyyy", "h:mma")
    )


def any_time(text: Column | str) -> Column:
    """Parse timestamps from a mixed-format column: any of the formats above, or ISO 8601."""
    iso_pattern = (
        r"(?:\d{4}|[-+]\d{4,6})-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
    )
    iso_text = F.regexp_extract(
        text, rf"^{PADDING_PATTERN}({iso_pattern}){PADDING_PATTERN}\z", 1
    )
    return F.coalesce(
        F.when(iso_text != "", iso_text).try_cast("timestamp_ntz"),
        _read(
            text,
            rf"({_NUMERIC_DATE_PATTERN}) (\d\d?:\d\d:\d\d [AP]M)",
            "M/d/yyyy",
            "h:mm:ss a",
        ),
        numeric_time(text),
        named_time(text),
        twelve_hour_time(text),
        F.coalesce(numeric_date(text), named_date(text)).cast("timestamp_ntz"),
    )


def format_date(day: Column | str, short_year: bool = False) -> Column:
    """Format a date as in the report forms: ``01/08/2024``, or ``01/08/24`` with ``short_year``."""
    return F.date_format(day, "MM/dd/yy" if short_year else "MM/dd/yyyy")


def truncate_to_month(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would apply the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def month_range(start: Column, end: Column) -> Column:
    """Return an array of month start dates covering ``start`` through ``end``, inclusive."""
    return F.sequence(
        truncate_to_month(start), truncate_to_month(end), F.expr("INTERVAL 1 MONTH")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, ignoring daylight saving."""
    return (end - start).cast("bigint")


def epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _read(text: Column | str, pattern: str, *group_formats: str) -> Column:
    """Parse text that fully matches ``pattern``, using one datetime format per capture group.

    A single regex pass trims, validates and normalizes spacing. Spark has no error-tolerant
    ``timestamp_ntz`` parser, so the text is parsed as UTC, which has no daylight saving gaps.
    """
    group_refs = " ".join(f"${index}" for index in range(1, len(group_formats) + 1))
    normalized = F.regexp_replace(
        text,
        rf"(?s)^(?:{PADDING_PATTERN}{pattern}{PADDING_PATTERN}|.*)\z",
        f"{group_refs} Z",
    )
    utc_ts = F.try_to_timestamp(normalized, F.lit(" ".join((*group_formats, "X"))))
    return F.timestamp_add("SECOND", F.unix_seconds(utc_ts), epoch())
