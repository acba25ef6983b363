import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lanetally.llm import queries, term_counts
from lanetally.llm.divergence import audit_sources, compute_scaled_probabilities
from lanetally.llm.duckdb_sql import SOURCE_DIVERGENCES_SQL
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    write_table,
)


def reference_divergences(path: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM read_parquet('{path}')")
        return connection.execute(SOURCE_DIVERGENCES_SQL).fetchall()


def test_audit_matches_hand_computed_example(table):
    """Terms a and b are retained, with counts of 3 and 1 in source x and 1 and 3 in source y."""
    texts = {"A a,b": "x", "a rare": "x", "a7b": "y", "b_B rare": "y"}
    rows = [
        document(n, text, source=source)
        for n, (text, source) in enumerate(texts.items())
    ]
    p_high = 666_666_667
    p_low = 333_333_334
    p_overall = 500_000_001
    pair_divergence = (p_high - p_low) ** 2 // p_low + (p_high - p_low) ** 2 // p_high
    assert collect_sorted_rows(audit_sources(table(rows))) == [
        ("aa", "x", "pair", "y", pair_divergence, 1),
        ("aa", "x", "term", "a", (p_high - p_overall) ** 2 // p_overall, 1),
        ("aa", "y", "pair", "x", pair_divergence, 1),
        ("aa", "y", "term", "b", (p_high - p_overall) ** 2 // p_overall, 1),
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"counts_per_shard": 300, "pairs_per_task": 20}]
)
def test_edge_cases_match_sql_regardless_of_sharding(
    spark, tmp_path, many_partitions, limits
):
    sources = ["hot", "hot", "hot", "é", "Z", "", None, "\U0001f642", "\uffff"]
    langs, ids = ["aa", "bb", "cc", "aa"], range(300)
    rows = [
        document(n, generate_text(n, 90, langs[n % 4]), langs[n % 4], sources[n % 9])
        for n in ids
    ]
    rows += [document(400, "12 + 3", source="no terms"), *EDGE_CASE_DOCUMENTS]
    rows += [document(n, f"only{'x' * n}", "no kept terms", str(n)) for n in range(3)]
    rows += [
        document(n, "ÄÖ äö \U0001f642 \uffff ZZ\x00zz", "ties", "one") for n in range(3)
    ]
    rows += [document(n, "other", "ties", "two") for n in range(3)]
    conflicting_columns = ["term", "part", "item", "value", "rank", "shard", "n_uses"]
    table_dir = write_table(
        tmp_path / "documents", rows, DOCUMENT_SCHEMA, conflicting_columns
    )
    result = audit_sources(spark.read.parquet(table_dir), **limits)
    assert_same_rows(result.collect(), reference_divergences(f"{table_dir}/*.parquet"))


def test_generated_corpus_matches_sql(spark, season_dir):
    result = queries.source_divergences(spark, season_dir)
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        result.collect(), reference_divergences(f"{season_dir}/documents.parquet")
    )


def test_scaled_probabilities_are_exact_when_product_would_overflow():
    total = 8 * 10**15 + 7
    counts = [1, 10**10, 3 * 10**15 + 1, total - 1, total]
    assert compute_scaled_probabilities(np.array(counts), total).tolist() == [
        1 + 10**9 * n // total for n in counts
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 500])
def test_term_counts_are_independent_of_chunk_size(piece_bytes):
    rng = random.Random(piece_bytes)
    for length in (0, 1, 9, 300):
        text = "".join(rng.choices("aBä🙂 7\n\0", k=length))
        batch = pa.record_batch(
            {"lang": ["", "aa"], "source": ["", "x"], "text": ["other", text]}
        )
        counts = term_counts._count_terms_in_chunks(batch[1:], piece_bytes).to_pylist()
        actual = {row["term"]: (row["n_uses"], row["n_documents"]) for row in counts}
        assert len(actual) == len(counts) and actual.pop("")
        expected_counts = Counter(re.findall("[abä🙂]+", text.lower()))
        assert actual == {term: (n, 1) for term, n in expected_counts.items()}


def test_empty_input_returns_no_rows(table):
    assert audit_sources(table([])).collect() == []
