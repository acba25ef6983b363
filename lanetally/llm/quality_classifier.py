"""Quality classifier: a factorisation machine over word, structural and metadata features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.llm.factorization import FactorizationMachine, SparseRows
from lanetally.llm.tasks import make_text_udf, sanitize_text_column
from lanetally.llm.text_statistics import measure
from lanetally.llm.texts import (
    Words,
    get_list_buffers,
    lengths_to_offsets,
    is_run_start,
)
from lanetally.operators.rows import first_per_key
from lanetally.scratch import materialize

# Feature index layout: hashed words, then hashed metadata, then the knots of each statistic.
_WORD_BITS = 15
_METADATA_BUCKETS = 1 << 12
_N_KNOTS = 17
_N_STATISTICS = 10
_METADATA_OFFSET = 1 << _WORD_BITS
_KNOT_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
N_FEATURES = _KNOT_OFFSET + _N_KNOTS * _N_STATISTICS
_FEATURE_BYTES = 8


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    max_bytes: int = 128 << 20,
) -> QualityModel:
    """Train on full texts with ``labels`` ``(doc_id, quality)``, where 1 is good and 0 is bad.

    ``metadata`` lists columns to use as categorical features. The training sample is the
    ``max_examples`` labelled ids with the smallest hashes, truncated so that its features fit in
    ``max_bytes``. This bounds both the broadcast and the data collected to the driver.

    Null ids and null labels are ignored. Duplicate ids become one example with the mean of their
    labels. With no training examples, the model scores every document 0.5.
    """
    targets = (
        labels.dropna(subset=["doc_id", "quality"])
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg((F.col("quality") == 1).cast("int")).alias("target"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    inputs = documents.select(
        "doc_id",
        sanitize_text_column().alias("text"),
        _hash_metadata(metadata).alias("meta"),
    )
    sampled = inputs.join(F.broadcast(targets), "doc_id")
    sampled = first_per_key(sampled, ["doc_id"], [F.xxhash64("text", "meta")])

    return_schema = "features array<int>, values array<float>"
    features_udf = make_text_udf(
        documents.sparkSession, _extract_feature_lists, return_schema
    )
    examples = sampled.select(
        "doc_id", "target", features_udf("text", "meta").alias("row")
    )
    examples = materialize(examples.select("doc_id", "target", "row.*"))
    id_hash = F.xxhash64("doc_id")
    sizes = sorted(
        examples.select(id_hash, F.size("features") * _FEATURE_BYTES).collect()
    )
    n_within_budget = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, side="right"
    )
    if n_within_budget < len(sizes):
        examples = examples.filter(id_hash < sizes[n_within_budget][0])
    examples = examples.toArrow().sort_by("doc_id")

    offsets, features = get_list_buffers(examples["features"].combine_chunks())
    rows = SparseRows(
        offsets, features, get_list_buffers(examples["values"].combine_chunks())[1]
    )
    machine = FactorizationMachine.fit(rows, examples["target"].to_numpy(), N_FEATURES)
    return QualityModel(machine, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is good quality. Requires no shuffle.

    Null text is treated as empty, and null metadata as its own category. Duplicate rows get the
    same score, an existing ``score`` column is overwritten, and empty input gives empty output.
    """

    def predict_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(model.machine.probabilities(_extract_features(texts, metadata)))

    score_udf = make_text_udf(documents.sparkSession, predict_batch, "double")
    return documents.withColumn(
        "score", score_udf(sanitize_text_column(), _hash_metadata(model.metadata))
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata)
    buckets = (
        _METADATA_OFFSET + F.pmod(hashed, F.lit(_METADATA_BUCKETS)) for hashed in hashes
    )
    return F.array(*buckets).cast("array<long>")


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = _extract_features(texts, metadata)
    list_arrays = [
        pa.ListArray.from_arrays(rows.offsets, buffer)
        for buffer in (rows.features, rows.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    words = Words.of(texts)
    buckets = (words.hashes() >> 64 - _WORD_BITS).astype(np.int64)
    keys = np.sort(words.text_numbers << _WORD_BITS | buckets)
    run_starts = np.flatnonzero(is_run_start(keys))
    text_indices, buckets = np.divmod(keys[run_starts], 1 << _WORD_BITS)
    # Square roots of relative term frequencies give a unit L2 norm regardless of text length.
    term_weights = np.sqrt(
        np.diff(run_starts, append=len(keys)) / words.counts[text_indices]
    )
    n_buckets = np.bincount(text_indices, minlength=len(texts))

    # Interpolate each statistic between its two nearest knots, so its effect can be non-linear.
    scaled = _compute_structural_features(measure(texts, words), n_buckets) * (
        _N_KNOTS - 1
    )
    lower_knot = np.minimum(scaled.astype(np.int64), _N_KNOTS - 2)
    knots = _KNOT_OFFSET + _N_KNOTS * np.arange(_N_STATISTICS) + lower_knot
    categories = get_list_buffers(metadata)[1].reshape(len(texts), -1)
    features = np.hstack([knots, knots + 1, categories])
    values = np.hstack(
        [1 - (scaled - lower_knot), scaled - lower_knot, np.ones(categories.shape)]
    )

    insert_positions = np.repeat(np.cumsum(n_buckets), features.shape[1])
    return SparseRows(
        lengths_to_offsets(n_buckets + features.shape[1]),
        np.insert(buckets, insert_positions, features.ravel()).astype(np.int32),
        np.insert(term_weights, insert_positions, values.ravel()).astype(np.float32),
    )


def _compute_structural_features(
    counts: dict[str, np.ndarray], n_buckets: np.ndarray
) -> np.ndarray:
    """Return the structural statistics of each text, scaled and clipped to [0, 1]."""
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    columns = (
        np.log2(n_words) / 14,
        np.log2(n_words / n_lines) / 10,
        n_chars / n_words / 16,
        n_buckets / n_words,
        counts["n_symbols"] / n_words,
        counts["n_marks"] / n_chars,
        counts["n_digits"] / n_chars,
        counts["n_capitals"] / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
    )
    return np.clip(np.stack(columns, axis=1), 0, 1)
