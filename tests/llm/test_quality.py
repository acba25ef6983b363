"""Tests for text statistics, adaptive quality rules and the quality classifier."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from lanetally.llm import queries
from lanetally.llm.factorization import FactorizationMachine, SparseRows
from lanetally.llm.quality_classifier import (
    _extract_features,
    fit_quality_model,
    score_quality,
)
from lanetally.llm.quality_rules import QUALITY_RULES, apply_quality_rules
from lanetally.llm.quantiles import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_quantile_sketch,
)
from lanetally.llm.text_statistics import measure
from lanetally.llm.texts import Words
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, generate_text, split_words

LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})
BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_by_hand(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation():
    rng, parts = random.Random(0), [
        *"ab \n\r\t\x0b\x1c#|é\u00a0🙂",
        "a b ",
        "\na\n",
        "a ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    for batch_texts in (texts, [""], ["one"], ["one two"], []):
        batch = pa.array(["skipped", *batch_texts])[1:]
        counts = measure(batch, Words.of(batch))
        assert list(zip(*(counts[name] for name in BASE_FEATURES))) == list(
            map(counted_by_hand, batch_texts)
        )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5001) * (np.arange(5001) % 5 > 0)
    values_df = spark.createDataFrame(
        pa.table({"value": values, "part": np.arange(5001) % 7})
    )
    sketches_df = build_quantile_sketch(
        values_df.withColumn("all", F.lit(1)), ["all", "part"], F.col("value")
    )
    estimates = estimate_quantiles(
        merge(sketches_df, ["all"]), ["all"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert [estimates.low, estimates.middle, estimates.high] == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(
    table, many_partitions
):
    def make_symbol_heavy_text(seed) -> str:
        return generate_text(seed).replace(" ", "* ", 30)

    rows = [document(n, generate_text(n)) for n in range(300)]
    rows += [
        document(n, make_symbol_heavy_text(n), source="forum") for n in range(300, 360)
    ]
    rows += [
        document(n, make_symbol_heavy_text(n), None, None) for n in range(360, 420)
    ]
    rows += [
        document(500, make_symbol_heavy_text(0)),
        document(501, make_symbol_heavy_text(1), source="tiny"),
    ]
    rows += [
        document(502, generate_text(2), source="tiny"),
        document(503, generate_text(3), "zz", "tiny"),
    ]
    rows += [
        document(504, generate_text(4, 49)),
        document(505, generate_text(5, 50)),
        *EDGE_CASE_DOCUMENTS,
    ]
    results = apply_quality_rules(table(rows)).collect()

    assert Counter(row.doc_id for row in results) == Counter(
        row["doc_id"] for row in rows
    )
    assert {row.doc_id for row in results if row.base_failed} == {
        504,
        9001,
        9002,
        9003,
        -5,
    }
    failed_rules_by_id = {
        row.doc_id: row.failed_rules
        for row in results
        if not (row.kept or row.base_failed)
    }
    assert failed_rules_by_id == {500: ["symbols"], 501: ["symbols"]}


def test_rules_match_exact_iqr_fences_and_adapt_to_source_spread(table):
    rng = random.Random(3)
    rows = []
    symbol_counts = {}
    sources = {"narrow": (90, 40, 2), "wide": (90, 40, 30), "few": (20, 9, 4)}
    for source, (size, center, spread) in sources.items():
        outliers = range(20, 200, 15) if size > 20 else range(50, 200, 30)
        symbol_counts[source] = [
            center + rng.randint(-spread, spread) for _ in range(size)
        ] + list(outliers)
        for count in symbol_counts[source]:
            text = generate_text(len(rows), 200).replace(" ", "* ", count)
            rows.append(document(len(rows), text, source=source))

    def compute_upper_fence(counts: list[int]) -> float:
        q1, q3 = np.quantile(counts, [0.25, 0.75], method="inverted_cdf")
        return q3 + 3 * (q3 - q1)

    weights = {
        source: min(len(counts) / 50, 1) for source, counts in symbol_counts.items()
    }
    pooled_fence = compute_upper_fence(sum(symbol_counts.values(), []))
    fences = {
        s: w * compute_upper_fence(symbol_counts[s]) + (1 - w) * pooled_fence
        for s, w in weights.items()
    }
    results = (
        apply_quality_rules(table(rows), [QUALITY_RULES[1]]).orderBy("doc_id").collect()
    )
    for row, result in zip(rows, results, strict=True):
        excess = (result.n_symbols - 2 * result.n_symbols**0.5) / fences[
            row["source"]
        ] - 1
        assert result.kept == (excess <= 0) or abs(excess) < 7 * RELATIVE_ERROR
    kept_at_110_symbols = {
        row["source"]: result.kept
        for row, result in zip(rows, results)
        if result.n_symbols == 110
    }
    assert kept_at_110_symbols == {"narrow": False, "wide": True, "few": False}


def test_rules_return_no_rows_for_empty_input(table):
    assert apply_quality_rules(table([])).collect() == []


def test_rules_and_scores_match_labels_on_generated_corpus(spark, season_dir):
    labels = dict(
        queries.read_table(spark, season_dir, "labels")[["doc_id", "quality"]].collect()
    )
    scores = queries.quality_scores(spark, season_dir).collect()
    holdout_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout_rows]) > 0.95

    rule_results = queries.quality_verdicts(spark, season_dir).collect()
    evaluated_rows = [
        row for row in rule_results if not row.base_failed and row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in evaluated_rows]) > 0.95


def test_linear_time_scoring_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    values = rng.random(5)
    features = np.array([0, 2, 3, 7, 8])
    terms = factors[features] * values[:, None]
    logit = (
        0.3 + weights[features] @ values + sum(a @ b for a, b in combinations(terms, 2))
    )
    fm = FactorizationMachine(np.array([0.3]), weights, factors)
    actual = fm.probabilities(SparseRows(np.array([0, 0, 5]), features, values))
    assert actual == pytest.approx(1 / (1 + np.exp([-0.3, -logit])))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    targets = np.array([1.0, 0.25])
    rows = SparseRows(np.array([0, 3, 5]), np.array([0, 2, 3, 2, 4]), rng.random(5))
    fm = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 5, (5, 2))))

    def compute_loss() -> float:
        probabilities = fm.probabilities(rows)
        return -np.mean(
            targets * np.log(probabilities) + (1 - targets) * np.log(1 - probabilities)
        )

    for parameter, gradient in zip(vars(fm).values(), fm.gradients(rows, targets)):
        for index in np.ndindex(parameter.shape):
            loss_before = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_training_uses_every_row_of_large_dataset():
    n_rows = 60_000
    rows = SparseRows(np.arange(n_rows + 1), np.arange(n_rows), np.ones(n_rows))
    fm = FactorizationMachine.fit(
        rows, np.arange(n_rows) % 2, n_rows, 1, 1, 1, batch_size=640
    )
    assert np.count_nonzero(fm.weights) == n_rows


def test_scores_match_pairwise_sum_and_training_data_respects_max_bytes(
    table, monkeypatch
):
    rows = [document(n, generate_text(n, 10 + n % 2 * 30)) for n in range(60)]
    labels_df = table(
        [{"doc_id": n, "quality": n % 2} for n in range(60)], LABEL_SCHEMA
    )
    training_sets = []
    original_fit = FactorizationMachine.fit
    monkeypatch.setattr(
        FactorizationMachine,
        "fit",
        lambda *args: training_sets.append(args[0]) or original_fit(*args, 8, 9, 9),
    )
    model = fit_quality_model(table(rows), labels_df, max_bytes=8000)
    assert (
        7000 < training_sets[0].features.nbytes + training_sets[0].values.nbytes <= 8000
    )

    fm = model.machine
    scores = score_quality(table(rows), model).orderBy("doc_id").collect()
    for row in scores[:6]:
        sparse_row = _extract_features(
            pa.array([row.text]), pa.array([[]], pa.list_(pa.int64()))
        )
        words = split_words(row.text)
        buckets = Counter(
            xxhash.xxh3_64_intdigest(word.encode()) >> 49 for word in words
        )
        features = dict(zip(sparse_row.features.tolist(), sparse_row.values.tolist()))
        assert {n: features[n] ** 2 * len(words) for n in buckets} == pytest.approx(
            dict(buckets)
        )
        pairs = combinations(
            (fm.factors[n] * value for n, value in features.items()), 2
        )
        linear_term = fm.bias[0] + sum(
            fm.weights[n] * value for n, value in features.items()
        )
        logit = linear_term + sum(a @ b for a, b in pairs)
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_learns_interaction_between_structure_and_metadata(table):
    """Uppercase means high quality in one source and low in the other, which no linear model can fit."""
    texts = (
        generate_text(n).upper() if n % 2 else generate_text(n) for n in range(400)
    )
    rows = [document(n, text, source=str(n // 2 % 2)) for n, text in enumerate(texts)]
    labels = [{"doc_id": n, "quality": int(n % 4 in (0, 3))} for n in range(300)]
    labels += [
        *labels[:9],
        {"doc_id": None, "quality": 0},
        {"doc_id": 301, "quality": None},
    ]
    documents_df = table([*rows, *rows[:4], document(9000, None), *EDGE_CASE_DOCUMENTS])

    model = fit_quality_model(
        documents_df, table(labels, LABEL_SCHEMA), ["source"], max_examples=250
    )
    results = score_quality(documents_df, model).select("doc_id", "score").collect()
    assert len(results) == 405 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in results
    )
    scores = dict(results)
    assert all((scores[n] >= 0.7) == (n % 4 in (0, 3)) for n in range(300, 400))
    assert scores[9000] == scores[9002]


def test_score_defaults_to_one_half_without_labels(table):
    model = fit_quality_model(table([]), table([], LABEL_SCHEMA))
    assert (
        score_quality(table([document(1, generate_text(1))]), model).first().score
        == 0.5
    )
    assert score_quality(table([]), model).collect() == []
