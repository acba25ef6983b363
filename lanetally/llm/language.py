"""Language identification using unigram models over the subword pieces of a public vocabulary.

Each language assigns a probability to every piece. A text's likelihood is summed over all possible
segmentations (Kudo, 2018), which avoids bias from any single tokenizer. Pieces never span words,
so the sum factorises over words and each distinct word is scored only once.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.encoding import TokenizerFile
from lanetally.llm.lattice import Lattice, vocabulary_of
from lanetally.llm.tasks import (
    slice_by_bytes,
    ship_package,
    make_text_udf,
    sanitize_text_column,
)
from lanetally.llm.texts import Words, get_string_buffers, strings_from_buffers
from lanetally.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
# Limits the size of the broadcast model, which uses 8 bytes per (piece, language) pair.
MAX_LANGUAGES = 500

_SMOOTHING = 0.05
_FORWARD_CELLS = 1 << 24
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models; ``log_probabilities`` has shape (n_pieces, n_languages)."""

    vocabulary: TokenizerFile
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    documents: DataFrame,
    vocabulary: str,
    texts_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities from ``text`` and ``lang`` by expectation maximisation.

    ``vocabulary`` is the path to a SentencePiece model; only its list of pieces is used. Each
    language is trained on a hash-based sample of up to about ``texts_per_language`` whole texts.
    Each iteration makes one pass over the word counts and collects a value per piece and language.

    Rows with a null or undetermined language, or without text, are ignored. Texts are deduplicated
    within each language. If no rows remain, the model has no languages.
    """
    source = TokenizerFile.read(vocabulary)
    ship_package(documents.sparkSession)
    labelled_df = documents.select(
        F.col("lang").cast("string"), sanitize_text_column().alias("text")
    )
    labelled_df = labelled_df.filter(
        (F.col("lang") != UNDETERMINED_LANGUAGE) & (F.col("text") != "")
    )
    distinct_texts = F.approx_count_distinct(F.xxhash64("text"))
    text_counts = dict(
        labelled_df.groupBy("lang").agg(distinct_texts).take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    n_pieces = len(vocabulary_of(source).pieces)
    model = _build_model(
        source, tuple(sorted(text_counts)), np.zeros((n_pieces, len(text_counts)))
    )
    if not text_counts:
        return model
    n_texts = F.map_from_arrays(
        F.lit(list(text_counts)), F.lit(list(text_counts.values()))
    )[F.col("lang")]
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64("text"), n_texts) < texts_per_language
    ).distinct()
    word_counts_df = sample_df.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    word_counts_df = materialize(
        word_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )

    for _ in range(iterations):
        broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
        expected_df = word_counts_df.mapInArrow(
            partial(_compute_expected_counts, broadcast_model),
            "piece long, lang long, n double",
        )
        totals = (
            expected_df.groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        )
        broadcast_model.unpersist()
        piece_counts = np.zeros_like(model.log_probabilities)
        piece_counts[totals["piece"].to_numpy(), totals["lang"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        model = _build_model(source, model.languages, piece_counts)
    return model


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns based only on the text, without a shuffle.

    ``score`` is the posterior of the most likely language, with ties broken alphabetically. It is
    normalised over all languages plus a uniform background model, so text in an unseen script
    scores near 0. Texts that are null or contain no letters get ``und`` with a score of 0, as do
    all texts if the model has no languages. Each row is scored independently and in full, and
    memory use does not grow with the number of languages. Empty input returns no rows.
    """
    spark = documents.sparkSession
    predict = partial(_predict, spark.sparkContext.broadcast(model))
    prediction = make_text_udf(spark, predict, "lang_pred string, score double")(
        sanitize_text_column()
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in one of the model's languages.

    If the model has no languages, it cannot classify, so every text containing a letter is kept.
    """
    if not model.languages:
        return documents.filter(sanitize_text_column().rlike(r"\p{L}"))
    scored_df = identify_language(
        documents.select("text", F.struct("*").alias("row")), model
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= min_score
    )
    return scored_df.filter(is_accepted).select("row.*")


def _build_model(
    source: TokenizerFile, languages: tuple[str, ...], piece_counts: np.ndarray
) -> LanguageModel:
    smoothed = np.maximum(piece_counts, 0) + _SMOOTHING
    return LanguageModel(source, languages, np.log(smoothed / smoothed.sum(axis=0)))


def _words(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Split on ASCII non-letters; return the words and their lowercase, space-prefixed vocabulary."""
    offsets, data = get_string_buffers(texts)
    words = Words.of(
        strings_from_buffers(offsets, data.tobytes().translate(_ASCII_LETTERS_ONLY))
    )
    return words, pc.binary_replace_slice(pc.utf8_lower(words.vocabulary), 0, 0, " ")


def _group_by_language(batches, column: str):
    """Yield ``(language, rows)`` pairs in chunks bounded by the byte size of ``column``."""
    for batch in batches:
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            yield from (
                (language.as_py(), rows[chunk])
                for chunk in slice_by_bytes(rows[column])
            )


def _count_words(batches):
    for language, rows in _group_by_language(batches, "text"):
        words, normalized_words = _words(rows["text"])
        counts = np.bincount(words.ids, minlength=len(normalized_words))
        columns = [
            pa.repeat(language, len(counts)),
            normalized_words.cast(pa.string()),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "word", "n"]).filter(counts > 0)


def _compute_expected_counts(sent: Broadcast, batches):
    model = sent.value
    piece_counts = np.zeros(model.log_probabilities.shape, order="F")
    for language, rows in _group_by_language(batches, "word"):
        lang_id = model.languages.index(language)
        word_counts = rows["n"].to_numpy()
        lattice = Lattice(vocabulary_of(model.vocabulary), rows["word"])
        piece_counts[:, lang_id] += lattice.expected_uses(
            model.log_probabilities[:, lang_id].copy(), word_counts
        )
    piece_ids, lang_ids = np.nonzero(piece_counts)
    yield pa.record_batch(
        {"piece": piece_ids, "lang": lang_ids, "n": piece_counts[piece_ids, lang_ids]}
    )


def compute_log_likelihoods(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return each text's log likelihood per language, plus a last column for the uniform model.

    The forward pass stores one value per byte and language, so languages are processed in batches.
    """
    words, normalized_words = _words(texts)
    lattice = Lattice(vocabulary_of(model.vocabulary), normalized_words)
    log_probs = model.log_probabilities
    columns = [*log_probs.T, np.full(len(log_probs), -np.log(len(log_probs)))]
    batch_size = max(
        1, _FORWARD_CELLS // (normalized_words.nbytes + len(words.ids) + 1)
    )
    log_prob_batches = (
        np.stack(batch, axis=1, dtype=np.float32)
        for batch in batched(columns, batch_size)
    )
    return np.hstack(
        [words.total(lattice.log_likelihoods(batch)) for batch in log_prob_batches]
    )


def _predict(sent: Broadcast, texts: pa.Array) -> pa.Array:
    model = sent.value
    n_languages = len(model.languages)
    predicted_ids = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    if n_languages:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        likelihoods = compute_log_likelihoods(model, texts)[has_letter]
        lang_likelihoods = likelihoods[:, :n_languages]
        predicted_ids[has_letter] = lang_likelihoods.argmax(axis=1)
        scores[has_letter] = np.exp(
            lang_likelihoods.max(axis=1) - np.logaddexp.reduce(likelihoods, axis=1)
        )
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )
