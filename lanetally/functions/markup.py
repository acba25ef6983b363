"""Extract elements and text from the vendor's generated HTML pages.

Tag and attribute names are case-insensitive. Attributes may be in any order, quoted or unquoted.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities used in the pages. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}

_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"|'[^']*+')?+"""
_REST_OF_TAG_PATTERN = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE_PATTERN})*+>"


def extract_elements(
    html: Column | str, tag: str, having: Mapping[str, str] | None = None
) -> Column:
    """Return the content of each ``tag`` element with the given attributes, in document order.

    An unclosed element extends to the next tag of the same name or the end of the input. For
    elements that may contain nested tags of the same name, see ``extract_direct_content``.
    """
    content_pattern = rf"(?:[^<]++|<(?!/?{_tag_name_pattern(tag)}))*+"
    return F.regexp_extract_all(
        html, F.lit(rf"{_start_tag_pattern(tag, having)}({content_pattern})"), 1
    )


def first_element(
    html: Column | str, tag: str, having: Mapping[str, str] | None = None
) -> Column:
    """Return the content of the first matching element, or null if there is none."""
    return F.get(extract_elements(html, tag, having), 0)


def extract_direct_content(
    html: Column | str, tag: str, having: Mapping[str, str] | None = None
) -> Column:
    """Return the content of the first matching element up to its closing tag, excluding nested
    ``tag`` elements at any depth. Return null if there is no match."""
    open_pattern, close_pattern = (
        rf"^<{slash}{_tag_name_pattern(tag)}" for slash in ("", "/")
    )

    def merge_segment(acc: Column, segment: Column) -> Column:
        depth_delta = segment.rlike(open_pattern).cast("int") - segment.rlike(
            close_pattern
        ).cast("int")
        depth = F.when(acc["depth"] > 0, acc["depth"] + depth_delta).otherwise(0)
        direct_content = F.when(
            depth == 1,
            F.regexp_replace(segment, close_pattern + _REST_OF_TAG_PATTERN, ""),
        )
        return F.struct(
            depth.alias("depth"),
            F.concat_ws("", acc["own"], direct_content).alias("own"),
        )

    remaining_html = F.get(
        F.regexp_extract_all(
            html, F.lit(rf"{_start_tag_pattern(tag, having)}((?s:.*+))"), 1
        ),
        0,
    )
    initial_state = F.struct(F.lit(1).alias("depth"), F.lit("").alias("own"))
    return F.aggregate(
        F.split(remaining_html, rf"(?=</?{_tag_name_pattern(tag)})"),
        initial_state,
        merge_segment,
    )["own"]


def text_of(html: Column | str) -> Column:
    """Strip the tags from an HTML fragment and decode its entities."""
    text = F.regexp_replace(html, rf"<[A-Za-z/!]{_REST_OF_TAG_PATTERN}", "")
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def strip_html_comments(html: Column | str) -> Column:
    return F.regexp_replace(html, r"(?s)<!--.*?-->", "")


def _tag_name_pattern(tag: str) -> str:
    return rf"(?i:{tag})(?=[\s/>])"


def _start_tag_pattern(tag: str, having: Mapping[str, str] | None) -> str:
    lookaheads = "".join(
        _attribute_lookahead(*attribute) for attribute in (having or {}).items()
    )
    return rf"<{_tag_name_pattern(tag)}{lookaheads}{_REST_OF_TAG_PATTERN}"


def _attribute_lookahead(name: str, value: str) -> str:
    """Build a lookahead for ``name=value`` in a start tag. A class may be one of several listed."""
    escaped_value = re.escape(value)
    quoted_pattern = (
        rf"""(?:[^"']*\s)?{escaped_value}(?:\s[^"']*)?"""
        if name == "class"
        else escaped_value
    )
    preceding_attrs = rf"(?:[^>=]*+{_ATTRIBUTE_VALUE_PATTERN})*?[^>=]*?"
    return (
        rf"""(?={preceding_attrs}(?<=[\s"'])(?i:{name})\s*+=\s*+"""
        rf"""(?:"{quoted_pattern}"|'{quoted_pattern}'|{escaped_value}[\s>]))"""
    )
