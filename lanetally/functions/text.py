"""Helpers for whitespace handling, location label parsing and constant map lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragment that matches zero or more Unicode whitespace characters.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"
LABEL_SEPARATOR = " - "


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; SQL's ``trim`` removes only spaces."""
    text = as_column(text)
    # Most values start and end with visible ASCII; returning them as is runs three times as fast.
    is_trimmed = text.rlike(r"(?s)^[!-~].*+(?<=[!-~])")
    return F.when(is_trimmed, text).otherwise(
        F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)
    )


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return as_column(text).rlike(r"(?U)\S")


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def cleaned(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trimmed(text))


def split_label(label: Column | str) -> Column:
    """Split a ``code - address`` label. A well-formed label has exactly two parts."""
    return F.split(label, LABEL_SEPARATOR)


def leading_code(label: Column | str) -> Column:
    """Extract a label's numeric prefix as a string without leading zeros; null if missing or 0."""
    return null_if_empty(F.regexp_extract(label, "^0*+([0-9]*)", 1))


def constant_map(mapping: Mapping) -> Column:
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def lookup_in_map(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a map literal, avoiding a join. Return null if the key is missing."""
    return F.try_element_at(constant_map(mapping), key)
