"""Detect candidate secrets in text using regex patterns and randomness heuristics."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanetally.llm.texts import lengths_to_offsets


class SecretDetector(NamedTuple):
    """A detection rule whose last ``pattern`` group captures the secret value. ``base`` matches
    always count as secrets; other patterns match too often and need corpus-level evidence.
    """

    name: str
    pattern: str
    min_length: int
    base: bool = False


SECRET_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        base=True,
    ),
    SecretDetector("access", r"(AKIA[A-Z0-9]{16,})", 20, base=True),
    SecretDetector("hex", r"([0-9a-f]{24,})", 24, base=True),
    # Token prefixes of widely used services.
    SecretDetector(
        "vendor",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk[_-]|AIza)[\w-]{20,})",
        24,
    ),
    SecretDetector("bearer", r"\bBearer +([\w.~+/=-]{20,})", 20),
    SecretDetector("url", r"://[\w.%+-]+:([\w.%+!$*=~-]{8,})@", 8),
    SecretDetector(
        "private_key", r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]{40,})-----END", 40
    ),
    SecretDetector("opaque", r"([A-Za-z0-9+/_-]{32,}={0,2})", 32),
)
CANDIDATE_SCHEMA = (
    "kind string, start int, end int, value_start int, value_end int, "
    "base boolean, random boolean, digest binary"
)

_CANDIDATE_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("value_start", pa.int32()),
        ("value_end", pa.int32()),
        ("base", pa.bool_()),
        ("random", pa.bool_()),
        ("digest", pa.binary()),
    ]
)
_ANY_SECRET_PATTERN = "|".join(detector.pattern for detector in SECRET_DETECTORS)
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|12345678",
    re.IGNORECASE,
)


def candidates(texts: pa.Array) -> pa.Array:
    """Return a list of ``CANDIDATE_SCHEMA`` structs per text, sorted by start, then detector order.

    ``start`` and ``end`` span the whole match, such as ``token = abc123``, while ``value_start``
    and ``value_end`` span the value. All offsets are in code points. Each detector's matches are
    leftmost and non-overlapping. A value from a non-``base`` detector must look random and must
    not overlap a value found by an earlier entry of ``SECRET_DETECTORS``.
    """
    # Prefilter with one linear-time regex pass so that most texts skip the per-detector scans.
    matched_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _ANY_SECRET_PATTERN)
    )
    candidates_by_text = [
        _scan(text) for text in texts.take(matched_indices).to_pylist()
    ]
    counts = np.zeros(len(texts), np.int64)
    counts[matched_indices] = [
        len(text_candidates) for text_candidates in candidates_by_text
    ]
    values = pa.array(
        [
            candidate
            for text_candidates in candidates_by_text
            for candidate in text_candidates
        ],
        _CANDIDATE_ARROW_TYPE,
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), values)


def looks_random(value: str) -> bool:
    """Check whether a value looks randomly generated: high entropy, frequent switches between
    digits, uppercase and lowercase, at least one digit, and no placeholder words."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    char_classes = (
        (char.isdigit(), char.isupper()) for char in value if char.isalnum()
    )
    return (
        entropy >= min(3.0, 0.7 * math.log2(len(value)))
        and sum(1 for _ in groupby(char_classes)) >= len(value) / 4
        and any(map(str.isdigit, value))
        and not _PLACEHOLDER_PATTERN.search(value)
    )


def _scan(text: str) -> list[tuple]:
    findings = []
    matched_mask = np.zeros(len(text), bool)
    for detector in SECRET_DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) < detector.min_length:
                continue
            is_random = looks_random(value)
            if detector.base or (is_random and not matched_mask[start:end].any()):
                digest = sha256(value.encode()).digest()[:16]
                findings.append(
                    (
                        detector.name,
                        *match.span(),
                        start,
                        end,
                        detector.base,
                        is_random,
                        digest,
                    )
                )
                matched_mask[start:end] = True
    return sorted(findings, key=lambda candidate: candidate[1])
