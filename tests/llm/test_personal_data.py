"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lanetally.llm import queries
from lanetally.llm.personal_data import (
    find_personal_data,
    identifier_spans,
    redact_personal_data,
)
from lanetally.llm.transducers import TracedText, disguise_pattern, deobfuscate
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    write_table,
)
from tests.llm.disguises import FORMAT_OBFUSCATIONS, inject_identifiers

CARD_NUMBER = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn_sum = sum(
            int(c) for index, d in enumerate(digits) for c in str(d * (1 + index % 2))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(*texts: str) -> list[list[tuple]]:
    spans_per_text = identifier_spans(pa.array(texts)).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in spans_per_text]


def make_random_texts(parts: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(count)]


def test_unobfuscated_spans_match_reference_regexes():
    parts = [
        *"@@..+ -(_a7🙂٣",
        "b.c",
        "1.2",
        ".0255",
        ".256",
        "4111",
        CARD_NUMBER,
        "+49 30",
        " at ",
        "one",
    ]
    texts = make_random_texts(parts, 30_000)
    seen_kinds = set()
    for text, spans in zip(texts, detect_spans(*texts)):
        assert [span[:3] for span in spans if not span[3]] == reference_spans(text)
        seen_kinds |= {span[0] for span in spans}
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    "kind, hidden",
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)mail.example(DOT)org"),
        ("email", "kim dot lee at example dot org"),
        ("email", "kim.lee at example.org"),
        ("email", "kim @ example . org"),
        ("email", "kim_at_example_dot_org"),
        ("email", "kim arroba ejemplo punto es"),
        ("email", "kim&#64;example&#x2e;org"),
        ("email", "kim%40example.org"),
        ("email", "kіm@exаmple.org"),
        ("email", "kіm@example.org"),
        ("email", "ｋｉｍ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "ki\u200bm ［аt］ example d\u00adot org"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192.0.2.seven"),
        ("ip", "١٩٢.٠.٢.٧"),
        ("card", "four" + " one" * 15),
        ("card", "4111 1111 1111 111one"),
        ("card", "4111\u20111111\u00a01111\u200b1111"),
        ("card", "𝟒𝟏𝟏𝟏 ①①①① 1111 1111"),
        ("phone", "plus one, five five five, oh one oh, nine nine eight seven"),
        ("phone", "+49 drei null 555 fünf fünf 01"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, hidden):
    prefix = "🙂\u200b a&#44; two two [dot] x: "
    (spans,) = detect_spans(f"{prefix}{hidden}\u200b; and so on")
    assert [s for s in spans if s[3]] == [
        (kind, len(prefix), len(prefix + hidden), True)
    ]


@pytest.mark.parametrize(
    "before, hidden, after",
    [
        ("Kim Lee <", "kim at example.org", ">"),
        ("Kim Fleming <", "fleming at example.org", ">"),
        ("by Kim (", "kim at mail.example.org", ")."),
        ("(", "kim.lee at example.org", ", who wrote it)"),
        ('<a href="mailto:', "kim at example.org", '">'),
        ("see people/", "kim_at_example_dot_org", ""),
        ("<email>", "kim at example.org", "</email>"),
        ("E-mail:  ", "kim+lists AT example.org", " or by post"),
    ],
)
def test_detects_delimited_email_with_spelled_out_at(before, hidden, after):
    (spans,) = detect_spans(before + hidden + after)
    assert spans == [("email", len(before), len(before + hidden), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot com years, or read more at example.org.",
        "It is free (available at example.org) [more at example.org] <b>Shop at example.org</b>.",
        "The notes (staff at example.org wrote them) are short (doors at 10.30).",
        "See patches/stop_at_end.diff and tools/Option_At_Test.java.",
        "We met at noon . Then one or two left at 10.30.",
        "They sold 3 @ 4.50 each, plus 20 more.",
        "Il a un 000000000009 sur la liste.",
        "In 2018/2019/2020/2026 some twenty-one of two hundred and ten made a dash for it.",
        "They underscore that a double six beats triple one, a b c d e f g h . S o i t g o e s",
        "See https://example.org/a%20b%2Fc?q=100%25 at ten thirty.",
        "Это просто русский текст. Совсем простой.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert detect_spans(text) == [[]]


@pytest.mark.parametrize("rewording", FORMAT_OBFUSCATIONS)
def test_detects_exact_spans_with_combined_obfuscations(rewording):
    texts, expected_spans = zip(
        *inject_identifiers([generate_text(n, 40, "aa") for n in range(300)], rewording)
    )
    for spans, expected in zip(detect_spans(*texts), expected_spans):
        assert [span[:3] for span in spans if span[3]] == [expected]


def test_source_spans_match_per_character_offset_tracking():
    rng = random.Random(1)
    for _ in range(500):
        traced, source_spans = TracedText("x" * 30), [
            (offset, offset + 1) for offset in range(30)
        ]
        for _ in range(3):
            boundaries = sorted(
                rng.sample(range(len(source_spans) + 1), min(6, len(source_spans) + 1))
            )
            edits = [
                (a, b, "y" * rng.randrange(4))
                for a, b in zip(boundaries, boundaries[1:])
                if b - a < 5
            ]
            traced = traced.edited(edits)
            for start, end, replacement in reversed(edits):
                source_spans[start:end] = [
                    (source_spans[start][0], source_spans[end - 1][1])
                ] * len(replacement)
        assert [
            traced.source_span(n, n + 1) for n in range(len(traced.text))
        ] == source_spans


def test_prefilter_matches_every_text_changed_by_deobfuscation():
    parts = [
        *" . ,-_()7xé\u200bа",
        " ",
        "at",
        " at ",
        "dot",
        "One",
        "fünf",
        "plus",
        "%40",
        "a.b",
    ]
    words = [
        *"  -.@7x",
        "ten",
        "forty",
        " hundred",
        "double ",
        "two",
        " dash ",
        "x . y ",
        "4111/",
    ]
    texts = [
        text[:14] for text in make_random_texts(parts, 60_000)
    ] + make_random_texts(words, 60_000)
    matches = pc.match_substring_regex(pa.array(texts), disguise_pattern()).to_pylist()
    assert [
        t
        for t, matched in zip(texts, matches)
        if not matched and deobfuscate(t).text != t
    ] == []


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "7 ", "@a", "a.", " at a", "one ", "+1(", " ", "1.2.", "a . ", "4111/"],
)
def test_runs_in_linear_time_on_long_repetitive_texts(unit):
    start_time = time.process_time()
    (spans,) = detect_spans(unit * 200_000 + "; kim@example.org")
    assert spans[-1][0] == "email" and time.process_time() - start_time < 20


def test_returns_counts_and_digest_for_every_row(spark, tmp_path):
    mixed_text = f"é {CARD_NUMBER}@example.org, +1 555 0100 123; 192.0.2.7 or kim [at] example.org"
    rows = [
        document(1, mixed_text),
        document(2, f"{LONG_TEXT} 192.0.2.7"),
        *EDGE_CASE_DOCUMENTS,
    ]
    write_table(
        tmp_path / "documents.parquet",
        rows,
        DOCUMENT_SCHEMA,
        ["personal_data", "spans"],
    )
    actual = queries.personal_data_spans(spark, str(tmp_path)).collect()

    assert len(actual) == len(rows)
    actual = {row.doc_id: row[1:] for row in actual}
    plain_spans = "card:2:21,email:17:33,phone:35:50,ip:52:61"
    digest = sha256(plain_spans.encode()).hexdigest()
    assert actual.pop(1) == (
        1,
        1,
        1,
        1,
        digest,
        f"{plain_spans},disguised_email:65:85",
        1,
    )
    assert actual.pop(2)[5] == f"ip:{len(LONG_TEXT) + 1}:{len(LONG_TEXT) + 10}"
    assert set(actual.values()) == {(0, 0, 0, 0, sha256(b"").hexdigest(), "", 0)}


def test_redaction_replaces_only_identifiers(table):
    text = f"é kim (at) example (dot) org paid with {CARD_NUMBER}@example.org."
    documents_df = table([document(1, text), *EDGE_CASE_DOCUMENTS[:3]])
    before, after = (
        {row.doc_id: row.asDict() for row in df.collect()}
        for df in (documents_df, redact_personal_data(documents_df))
    )
    assert after == before | {1: before[1] | {"text": "é [email] paid with [card]."}}


def test_empty_input_returns_no_rows(table):
    assert find_personal_data(table([])).collect() == []
