"""Tests for language identification: likelihoods against brute force, and held-out accuracy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lanetally.llm import queries
from lanetally.llm.encoding import TokenizerFile
from lanetally.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language_score,
    compute_log_likelihoods,
)
from lanetally.llm.lattice import Lattice, Vocabulary, vocabulary_of
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, SYLLABLES, document, generate_text

VOCABULARY = Vocabulary(
    {piece.encode() for piece in (" a", "ab", "ba", "aba", " abab", "é", "bé")}
)


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ] or [[]]


def test_lattice_sums_over_all_segmentations():
    words = [" ababa", " b", " abéba", "語", " abababab"]
    counts = np.array([2, 1, 5, 1, 3])
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    )
    likelihoods = []
    piece_counts = np.zeros(len(VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(word.encode())
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                piece_counts,
                path,
                count * probabilities[path, 0].prod() / likelihoods[-1][0],
            )

    lattice = Lattice(VOCABULARY, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(np.log(probabilities[:, 0]), counts) == pytest.approx(
        piece_counts
    )


def test_long_word_is_scored_without_truncation():
    log_probabilities = np.full((len(VOCABULARY.pieces), 1), -9.0)
    lattice = Lattice(VOCABULARY, pa.array(["z" * 5000, "z"]))
    assert lattice.log_likelihoods(log_probabilities).ravel() == pytest.approx(
        [-45000, -9]
    )


def reference_forward(word: bytes, log_probabilities: np.ndarray) -> float:
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}
    log_alpha = [0.0]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(end - 5, 0), end)
            if word[start:end] in piece_ids
        )
        path_scores = [
            log_alpha[start] + log_probabilities[piece_ids[word[start:end]]]
            for start in starts
        ]
        log_alpha.append(np.logaddexp.reduce(path_scores))
    return log_alpha[-1]


def test_pieces_are_counted_at_any_offset_in_long_words():
    words = [
        " " + "é" * 900,
        " " + "ab" * 800,
        "",
        "ab" * 320,
        "ab" * 320 + "a",
        "bé" * 384,
    ]
    log_probabilities = np.log(
        np.random.default_rng(0).uniform(0.1, 0.5, len(VOCABULARY.pieces))
    )
    lattice = Lattice(VOCABULARY, pa.array(words))
    expected = [reference_forward(word.encode(), log_probabilities) for word in words]
    assert lattice.log_likelihoods(log_probabilities[:, None]).ravel() == pytest.approx(
        expected, abs=1e-6
    )

    piece_counts = lattice.expected_uses(log_probabilities, np.ones(len(words)))
    total_bytes = sum(
        count * len(piece) for count, piece in zip(piece_counts, VOCABULARY.pieces)
    )
    assert total_bytes == pytest.approx(len("".join(words).encode()))


def test_identifies_language_of_unseen_texts_and_edge_cases(table, tokenizer_dir):
    def make_documents(start_id: int, n_words: int) -> list[dict]:
        languages = enumerate(list(SYLLABLES) * 30, start_id)
        return [
            document(n, generate_text(n, n_words, lang), lang) for n, lang in languages
        ]

    train_df = table(make_documents(0, 300) + EDGE_CASE_DOCUMENTS[:-1])
    model = fit_language_model(
        train_df, queries.LANGUAGE_VOCABULARY_FILE, texts_per_language=20
    )
    held_out = make_documents(100, 4)
    edge_cases = [
        document(1, "12 + 3 = 15 ☺"),
        document(2, "καλημέρα κόσμε " * 9),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [
        row | {"lang": "wrong", "text": row["text"].upper()} for row in held_out
    ] + edge_cases
    predictions = (
        identify_language(table(rows), model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )

    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    predictions = {
        row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions
    }
    assert all(predictions[row["doc_id"]] == (row["lang"], 1) for row in held_out)
    assert [predictions[n] for n in (1, 9001, 9002, 9003)] == [("und", 0)] * 4
    assert (
        predictions[None] == predictions[9005] == ("aa", 1) and predictions[2][1] == 0
    )


def test_duplicate_training_texts_do_not_change_model(spark, table, tokenizer_dir):
    texts = table([document(n, generate_text(n)) for n in range(30)]).select(
        "lang", "text"
    )

    def fit_with_duplicates(n_copies: int) -> np.ndarray:
        duplicates = spark.range(n_copies).selectExpr(
            "'aa' AS lang", "'kaki tota' AS text"
        )
        model = fit_language_model(
            texts.union(duplicates), queries.LANGUAGE_VOCABULARY_FILE, 50, 1
        )
        return model.log_probabilities

    baseline = fit_with_duplicates(1)
    assert np.ptp(baseline) > 5 and np.allclose(fit_with_duplicates(200_000), baseline)


def make_random_model(n_languages: int) -> LanguageModel:
    tokenizer_file = TokenizerFile.read(queries.LANGUAGE_VOCABULARY_FILE)
    shape = len(vocabulary_of(tokenizer_file).pieces), n_languages
    log_probabilities = np.random.default_rng(0).normal(-np.log(shape[0]), 0.3, shape)
    return LanguageModel(
        tokenizer_file, tuple(f"l{n:03}" for n in range(n_languages)), log_probabilities
    )


def test_predictions_match_brute_force_sum_over_segmentations(table, tokenizer_dir):
    model = make_random_model(3)
    model.log_probabilities[:, 2] = model.log_probabilities[:, 1]
    pieces = vocabulary_of(model.vocabulary).pieces
    probs_with_background = np.exp(
        np.c_[model.log_probabilities, np.full(len(pieces), -np.log(len(pieces)))]
    )
    probs_by_piece = dict(zip(pieces, probs_with_background))

    def likelihood(word: bytes):
        prefixes = (
            word[:end]
            for end in range(1, len(word) + 1)
            if word[:end] in probs_by_piece
        )
        return (
            sum(
                probs_by_piece[prefix] * likelihood(word[len(prefix) :])
                for prefix in prefixes
            )
            if word
            else 1
        )

    texts = [generate_text(n, 3, lang) for n, lang in enumerate(["aa", "bb"] * 6)]
    predictions = identify_language(
        table([document(n, t) for n, t in enumerate(texts)]), model
    )
    predictions = predictions.orderBy("doc_id").collect()
    for text, row in zip(texts, predictions, strict=True):
        likelihoods = np.prod(
            [likelihood(f" {word}".encode()) for word in text.split()], axis=0
        )
        assert row.lang_pred == model.languages[likelihoods[:3].argmax()]
        assert row.score == pytest.approx(
            likelihoods[:3].max() / likelihoods.sum(), abs=1e-4
        )
    assert {row.lang_pred for row in predictions} == {"l000", "l001"}
    assert identify_language(table([]), model).collect() == []


def test_peak_memory_does_not_grow_with_language_count(tokenizer_dir, monkeypatch):
    code_points = np.random.default_rng(0).integers(0x4E00, 0x5200, 30_000)
    texts = pa.array(["".join(map(chr, code_points)), "kaki"])
    model = make_random_model(96)

    def profile_scoring(max_cells: int) -> tuple[np.ndarray, int]:
        monkeypatch.setattr("lanetally.llm.language._FORWARD_CELLS", max_cells)
        tracemalloc.start()
        scores = compute_log_likelihoods(model, texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return scores, peak

    (unbatched, unbatched_peak), (batched, batched_peak) = profile_scoring(
        1 << 30
    ), profile_scoring(1 << 20)
    assert np.allclose(unbatched, batched) and batched_peak < unbatched_peak / 4


def test_model_without_labeled_examples_predicts_undetermined(table, tokenizer_dir):
    documents = table([document(1, generate_text(1), None), document(2, "42", None)])
    model = fit_language_model(documents, queries.LANGUAGE_VOCABULARY_FILE)
    assert {row.lang_pred for row in identify_language(documents, model).collect()} == {
        "und"
    }
    assert [
        row.doc_id for row in filter_by_language_score(documents, model).collect()
    ] == [1]


def test_held_out_accuracy_on_generated_corpus(spark, season_dir, tokenizer_dir):
    labels = dict(
        queries.read_table(spark, season_dir, "documents")[["doc_id", "lang"]].collect()
    )
    held_out = queries.languages(spark, season_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
