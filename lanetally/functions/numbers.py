"""Parsers for the integer, decimal and accounting formats used in the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanetally.functions.text import PADDING_PATTERN, as_column, is_not_blank

# An optional minus sign, up to 15 digits and an optional fraction. Commas may appear anywhere.
_INTEGER_PATTERN = r",*+-?(?:,*+\d){1,15}+,*+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.,*+\d[\d,]*+)?"
_EXPORT_NUMBER_PATTERN = r"[-+]?\d[\d,]*+(?:\.\d++)?"

AMOUNT_TYPE = "decimal(12,2)"
AMOUNT_SUM_TYPE = "decimal(22,2)"


def whole_number(text: Column | str) -> Column:
    """Parse text like ``' 1,234'`` as a bigint."""
    return _extract_numeric_text(text, _INTEGER_PATTERN).try_cast("bigint")


def decimal_number(text: Column | str) -> Column:
    """Parse text like ``'1,234.5'`` as a double."""
    return _extract_numeric_text(text, _DECIMAL_PATTERN).try_cast("double")


def truncated_number(text: Column | str) -> Column:
    """Parse a decimal and truncate it toward zero, avoiding the precision loss of a double."""
    return F.substring_index(
        _extract_numeric_text(text, _DECIMAL_PATTERN), ".", 1
    ).try_cast("bigint")


def any_integer(text: Column | str) -> Column:
    """Like ``truncated_number``, but for machine-exported values across the full bigint range."""
    return F.substring_index(
        _extract_numeric_text(text, _EXPORT_NUMBER_PATTERN), ".", 1
    ).try_cast("bigint")


def any_double(text: Column | str) -> Column:
    """Parse a machine-exported double, including scientific notation, infinity and NaN."""
    pattern = (
        r"[-+]?(?:(?:\d[\d,]*+(?:\.\d*+)?|\.\d++)(?:e[-+]?\d++)?|inf(?:inity)?)|nan"
    )
    numeric_text = F.regexp_extract(
        text, rf"(?i)^{PADDING_PATTERN}({pattern}){PADDING_PATTERN}\z", 1
    )
    return F.when(numeric_text != "", F.replace(numeric_text, F.lit(","))).try_cast(
        "double"
    )


def accounting_amount(text: Column | str) -> Column:
    """Parse a monetary amount, rounded to cents: ``'($1,234.56)'`` is -1234.56 and blank is 0."""
    signed_text = _extract_numeric_text(
        F.translate(text, "($,)", "-"), _DECIMAL_PATTERN
    )
    return F.when(is_not_blank(text), signed_text).otherwise("0").try_cast(AMOUNT_TYPE)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 instead of null for no values."""
    return F.zeroifnull(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _extract_numeric_text(text: Column | str, pattern: str) -> Column:
    """Strip formatting from numeric text that matches ``pattern``; return null otherwise.

    Validating first is stricter than ``try_cast`` alone and avoids an internal exception for each
    blank cell. Most cells contain only digits and take a fast path.
    """
    text = as_column(text)
    return F.when(text.rlike(r"^\d{1,15}\z"), text).when(
        text.rlike(rf"^{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z"),
        F.regexp_replace(text, r"[^-.\d]", ""),
    )
