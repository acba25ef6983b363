"""Detect and redact PII: email and IP addresses, card and phone numbers, even when obfuscated.

Each text is scanned as is, and again after transducers have normalised homoglyphs and spelled-out
digits and symbols. Matches from the second pass are mapped back to offsets in the original text.
No shuffle is required, and the worst-case running time is linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.tasks import make_text_udf, sanitize_text_column
from lanetally.llm.texts import lengths_to_offsets
from lanetally.llm.transducers import disguise_pattern, deobfuscate


class PiiDetector(NamedTuple):
    """Detects matches of ``pattern`` that pass ``is_valid``. If ``lead`` is set, a match must be
    preceded by at least one of those characters and is extended left over all of them. Putting
    this prefix in the pattern would take quadratic time on long words."""

    name: str
    pattern: str
    is_valid: Callable[[str], bool]
    lead: str = ""


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _is_valid_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card_number(match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        12 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def _is_valid_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
PII_DETECTORS = (
    PiiDetector(
        "email",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        lead=_EMAIL_LOCAL_PART_CHARS,
    ),
    PiiDetector(
        "ip", r"\.[0-9]+\.[0-9]+\.[0-9]+", _is_valid_ip_address, lead=string.digits
    ),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9]){11,}", _is_valid_card_number),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone_number),
)

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, disguised boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.bool_()))
)
_ANY_PII_PATTERN = "|".join(detector.pattern for detector in PII_DETECTORS)
_DETECTOR_ORDER = {detector.name: index for index, detector in enumerate(PII_DETECTORS)}
_TOP_LEVEL_DOMAIN_PATTERN = re.compile(r"\.[A-Za-z]{2,}\Z")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_data``, an array of PII spans: ``kind``, ``start``, ``end``, ``disguised``.

    Offsets are in code points of ``text``. Spans are sorted by start, then plain before obfuscated,
    then in ``PII_DETECTORS`` order. Plain spans are each detector's leftmost non-overlapping
    matches, excluding those that fail validation. An obfuscated span is added unless a plain span
    of the same kind covers it.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. An existing
    ``personal_data`` column is overwritten and all other columns are kept.
    """
    spans_udf = make_text_udf(documents.sparkSession, identifier_spans, _SPANS_SCHEMA)
    return documents.withColumn("personal_data", spans_udf(sanitize_text_column()))


def redact_personal_data(
    documents: DataFrame, placeholder: str = "[{kind}]"
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with ``placeholder``, keeping all rows.

    Overlapping spans merge into one placeholder with the first span's kind. Null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = _prefilter_texts(texts)
        redacted = [
            _redact_text(text, placeholder)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )

    redact_udf = make_text_udf(documents.sparkSession, redact_batch, "string")
    return documents.withColumn(
        "text", F.when(F.isnotnull("text"), redact_udf(sanitize_text_column()))
    )


def identifier_spans(texts: pa.Array) -> pa.Array:
    """Return the list of PII spans for each text, as described in ``find_personal_data``."""
    candidate_indices = np.flatnonzero(_prefilter_texts(texts))
    spans_per_text = [
        _find_spans(text) for text in texts.take(candidate_indices).to_pylist()
    ]
    counts = np.zeros(len(texts), np.int64)
    counts[candidate_indices] = [len(spans) for spans in spans_per_text]
    values = pa.array(
        [span for spans in spans_per_text for span in spans], _SPAN_ARROW_TYPE
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), values)


def _prefilter_texts(texts: pa.Array) -> pa.Array:
    """Flag texts that may contain PII with two vectorised regexes, so most skip the Python scan."""
    return pc.or_(
        *(
            pc.match_substring_regex(texts, p)
            for p in (_ANY_PII_PATTERN, disguise_pattern())
        )
    )


def _find_spans(text: str) -> list[Span]:
    normalized, spans = deobfuscate(text), []
    for detector in PII_DETECTORS:
        covered = np.zeros(len(text), bool)
        for start, end in _iter_matches(detector, text):
            spans.append(Span(detector.name, start, end, False))
            covered[start:end] = True
        for match in (
            _iter_matches(detector, normalized.text) if normalized.text != text else ()
        ):
            start, end = normalized.source_span(*match)
            if (
                _is_plausible(detector, normalized.text, *match)
                and not covered[start:end].all()
            ):
                spans.append(Span(detector.name, start, end, True))
    return sorted(
        spans, key=lambda span: (span.start, span.disguised, _DETECTOR_ORDER[span.kind])
    )


def _is_plausible(detector: PiiDetector, text: str, start: int, end: int) -> bool:
    """Reject false positives: prices like "3 @ 4.50" matched as emails, phone numbers as cards."""
    if detector.name == "email":
        return bool(_TOP_LEVEL_DOMAIN_PATTERN.search(text, start, end))
    return not (
        detector.name == "card"
        and text.endswith("+", 0, start)
        and _is_valid_phone_number(text[start:end])
    )


def _iter_matches(detector: PiiDetector, text: str) -> Iterator[tuple[int, int]]:
    search = re.compile(detector.pattern).search
    pos = 0
    while match := search(text, pos):
        start = pos + len(text[pos : match.start()].rstrip(detector.lead))
        if detector.lead and start == match.start():
            pos = start + 1
            continue
        pos = match.end()
        if detector.is_valid(text[start:pos]):
            yield start, pos


def _redact_text(text: str, placeholder: str) -> str:
    parts, pos = [], 0
    for span in _find_spans(text):
        if span.start >= pos:
            parts += [text[pos : span.start], placeholder.format(kind=span.kind)]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
