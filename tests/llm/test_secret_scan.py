"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa

from lanetally.llm import queries
from lanetally.llm.credentials import candidates
from lanetally.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    write_table,
)

HEX_SECRET = "3f9a0c7d51e8b246a9c0d7e1"
COPIED = "ghp_q7Lm2Xv9Rt4Zb8Kc1Wn6Yd3H"
OWNED = "ghp_Z3kP8wQ1vB6nT9xM4cJ7hF2s"
BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def test_base_spans_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret",
        "AKIA",
        "B7" * 4,
        "c0ffee" * 2,
        OWNED,
    ]
    parts += [*"=: \"'\n🙂é.z", "="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)]
    for text, candidate_spans in zip(texts, candidates(pa.array(texts)).to_pylist()):
        expected = [
            (kind, *match.span(), *match.span(match.lastindex))
            for kind, (pattern, min_length) in BASE_RULES.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        actual = [tuple(span.values())[:5] for span in candidate_spans if span["base"]]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_owner_count_distinguishes_examples_from_live_secrets(
    spark, tmp_path, many_partitions
):
    rows = [
        document(n, f"{COPIED} {HEX_SECRET}", source=f"owner{n % 6}") for n in range(12)
    ]
    rows += [document(n, f"é {OWNED}", source="one owner") for n in range(20, 40)]
    rows += [document(40, f'🙂 token = "{HEX_SECRET[::-1]}"', source=None)] * 12
    rows += [
        document(41, "Bearer YOUR_T0KEN_g0es_H3re_4b"),
        document(42, "password: hunter"),
    ]
    rows += [document(43, f"{LONG_TEXT} {OWNED}"), *EDGE_CASE_DOCUMENTS]
    write_table(tmp_path / "documents.parquet", rows, DOCUMENT_SCHEMA)
    actual = queries.secret_spans(spark, str(tmp_path)).collect()

    assert len(actual) == len(rows)
    actual = {row.doc_id: row for row in actual}
    assert {n: actual[n][-3:] for n in (0, 20, 40, 41, 42, 9001)} == {
        0: ("hex:29:53", 0, 1),
        20: ("vendor:2:30", 1, 0),
        40: ("assign:2:35,hex:11:35", 2, 0),
        41: ("", 0, 0),
        42: ("assign:0:16", 0, 0),
        9001: ("", 0, 0),
    }
    assert actual[40][1:5] == (1, 0, 1, sha256(b"assign:2:35,hex:11:35").hexdigest())
    assert actual[20].base_sha256 == sha256(b"").hexdigest()
    assert actual[43].spans == f"vendor:{len(LONG_TEXT) + 1}:{len(LONG_TEXT) + 29}"


def test_verdicts_match_brute_force_owner_counts(table):
    rng = random.Random(6)
    values = [sha256(bytes([n])).hexdigest()[:32] for n in range(12)]
    values_per_row = [
        rng.choices(values, range(1, 13), k=rng.randrange(3)) for _ in range(130)
    ]
    rows = [
        document(n // 2, " ".join(v), source=f"o{n // 2 % 8}")
        for n, v in enumerate(values_per_row)
    ]
    long_password_text = f"see db://me:{OWNED[4:] * 9}@host"
    results = find_secrets(
        table([*rows, document(99, long_password_text)]), "doc_id", "source"
    ).collect()

    verdicts = set()
    for row in results:
        assert len(row.secrets) == len(row.text.removeprefix("see").split())
        for secret in row.secrets:
            value = row.text[secret.value_start : secret.value_end]
            repo_owner_pairs = {
                (other.doc_id, other.source) for other in results if value in other.text
            }
            expected_counts = len(repo_owner_pairs), len(
                {owner for _, owner in repo_owner_pairs}
            )
            assert (secret.n_repositories, secret.n_owners) == expected_counts
            assert (secret.verdict == "example") == (
                expected_counts[0] >= 10 and expected_counts[1] >= 5
            )
            verdicts.add((secret.kind, secret.verdict))
    assert verdicts == {("hex", "example"), ("hex", "live"), ("url", "live")}


def test_redaction_replaces_only_secrets(table):
    rows = [
        document(1, f"é token={HEX_SECRET} and https://me:{OWNED[4:]}@host"),
        *EDGE_CASE_DOCUMENTS[:3],
    ]
    documents_df = table(rows)
    before, after = (
        {row.doc_id: row.asDict() for row in df.collect()}
        for df in (
            documents_df,
            redact_secrets(documents_df, "doc_id", "source", mark="#"),
        )
    )
    assert after == before | {
        1: before[1] | {"text": "é token=# and https://me:#@host"}
    }


def test_empty_input_returns_no_rows(table):
    assert find_secrets(table([]), "doc_id", "source").collect() == []
