"""Measure how each source's term distribution diverges from other sources and from its language.

The metric is Pearson's chi-square over smoothed term probabilities. Probabilities are integers in
parts per billion, so sums are exact and independent of partitioning. The aggregated counts are
hash-partitioned by term into shards of bounded size, and each shard computes its partial sums with
NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetally.llm.term_counts import count_terms
from lanetally.llm.texts import lengths_to_offsets, offsets_to_segment_ids, segment_sums
from lanetally.operators.rows import skew_join
from lanetally.scratch import materialize

_PARTIAL_RESULT_SCHEMA = (
    "lang string, source string, part string, item string, value long"
)
_TILE_KEY = ("lang", "shard", "band")
_MAX_ARRAY_CELLS = 1 << 20
_MIN_SHARD_SIZE = 10_000


def audit_sources(
    documents: DataFrame,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    counts_per_shard: int = 250_000,
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """Rank the most divergent sources and overrepresented terms for each ``lang`` and ``source``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows.
    For a source or language with N occurrences of vocabulary terms, a term that occurs c times has
    the scaled probability ``1 + floor(1e9 (c + s) / (N + s V))``, where s is ``smoothing``. The
    distance between probabilities p and q is ``floor((p - q)^2 / q)``.

    The result has ``part``, ``item``, ``value`` and ``rank`` columns. In ``pair`` rows, the item is
    another source in the same language and the value is the distance to it, summed over the
    vocabulary. ``term`` rows hold the source's ``top_terms`` most overrepresented terms relative to
    the language. Rows are ranked by descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string, and long texts are not truncated.
    Sources without terms are still compared; a language with an empty vocabulary has distances of 0.
    Rows are not deduplicated. Other columns are ignored, and empty input returns no rows.
    ``counts_per_shard`` and ``pairs_per_task`` limit task memory and do not affect the result.
    """
    if smoothing < 1:
        raise ValueError("The smoothing must be at least 1")
    counts = materialize(_count_vocabulary_terms(documents, min_documents))
    source_plan = materialize(
        _plan_source_partitions(counts, smoothing, counts_per_shard, pairs_per_task)
    )

    partition_counts = materialize(
        source_plan.select("lang", "n_shards", "n_bands").distinct()
    )
    tile_counts = skew_join(
        counts.filter(F.col("term") != ""),
        partition_counts,
        ["lang"],
        ["term"],
        "inner",
    )
    tile_counts = tile_counts.withColumn(
        "shard", F.pmod(F.xxhash64("term"), F.col("n_shards"))
    )
    tile_counts = tile_counts.withColumn("band", _explode_range("n_bands"))
    tile_counts = tile_counts.select(
        *_TILE_KEY, "source", "term", "n_uses", "lang_uses"
    )
    tile_sources = source_plan.withColumn("shard", _explode_range("n_shards"))
    tile_sources = tile_sources.withColumn("band", _explode_range("n_bands"))

    tiles = tile_counts.groupBy(*_TILE_KEY).cogroup(tile_sources.groupBy(*_TILE_KEY))
    partial_results = materialize(
        tiles.applyInArrow(
            partial(_compute_tile_partials, smoothing, top_terms),
            _PARTIAL_RESULT_SCHEMA,
        )
    )
    pairs = partial_results.filter(F.col("part") == "pair").groupBy(
        "lang", "source", "part", "item"
    )
    terms = _add_rank(partial_results.filter(F.col("part") == "term")).filter(
        F.col("rank") <= top_terms
    )
    return _add_rank(pairs.agg(F.sum("value").alias("value"))).unionByName(terms)


def compute_scaled_probabilities(
    smoothed_counts: np.ndarray, total: np.ndarray | int
) -> np.ndarray:
    """Compute ``1 + floor(1e9 counts / total)`` by long division, exact for totals up to 9e15."""
    quotient, remainder = 0, smoothed_counts
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _count_vocabulary_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return counts for the vocabulary terms and each source's empty placeholder term. A term has
    at most one row per source, and ``first`` marks the one counted towards the vocabulary size.
    """
    term_window = Window.partitionBy("lang", "term")
    counts = count_terms(documents).withColumns(
        {
            "lang_uses": F.sum("n_uses").over(term_window),
            "n_documents": F.sum("n_documents").over(term_window),
            "first": F.col("source") == F.min("source").over(term_window),
        }
    )
    should_keep = (F.col("n_documents") >= min_documents) | (F.col("term") == "")
    return counts.filter(should_keep).drop("n_documents")


def _plan_source_partitions(
    counts: DataFrame, smoothing: int, counts_per_shard: int, pairs_per_task: int
) -> DataFrame:
    """Return each source's probability denominators and its language's partition counts. Terms are
    split into enough shards to use all cores, and sources into bands if there are very many.
    """
    is_term = F.col("term") != ""
    source_stats = counts.groupBy("lang", "source").agg(
        F.sum(F.when(is_term, F.col("n_uses")).otherwise(0)).alias("n_uses"),
        F.count_if(is_term).alias("n_counts"),
        F.count_if(is_term & F.col("first")).alias("n_firsts"),
    )

    def sum_over_lang(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("lang"))

    pseudocounts = smoothing * sum_over_lang("n_firsts")
    n_counts = sum_over_lang("n_counts")
    extra_cores = F.lit(counts.sparkSession.sparkContext.defaultParallelism - 1)
    n_splits = F.greatest(
        n_counts / counts_per_shard, F.least(n_counts / _MIN_SHARD_SIZE, extra_cores)
    )
    return source_stats.select(
        "lang",
        "source",
        F.greatest(F.col("n_uses") + pseudocounts, F.lit(1)).alias("mass"),
        F.greatest(sum_over_lang("n_uses") + pseudocounts, F.lit(1)).alias("lang_mass"),
        (F.floor(n_splits) + 1).alias("n_shards"),
        F.ceil(sum_over_lang(F.lit(1)) ** 2 / pairs_per_task).alias("n_bands"),
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _add_rank(df: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.withColumn("rank", F.row_number().over(rank_window))


@dataclass(frozen=True)
class _Shard:
    """Sparse entries sorted by ``term``, each with a ``source`` index and a probability ``share``.
    ``unused`` holds each source's smoothed probability for terms it does not contain.
    """

    term: np.ndarray
    source: np.ndarray
    share: np.ndarray
    unused: np.ndarray

    def stretches(self, size: int) -> Iterator["_Shard"]:
        """Yield chunks of about ``size`` entries, split between terms and reindexed from term 0."""
        starts = np.unique(np.searchsorted(self.term, self.term[::size]))
        for start, end in zip(starts, [*starts[1:], len(self.term)]):
            term = self.term[start:end] - self.term[start]
            yield _Shard(
                term, self.source[start:end], self.share[start:end], self.unused
            )

    def distances(self, band: np.ndarray) -> np.ndarray:
        """Return the distance from each source in ``band`` to every source, summed over terms.

        Starts from an all-zero-counts baseline, then corrects one row and one column per entry.
        The cost is therefore O(entries * sources) rather than O(terms * sources^2).
        """
        n_terms = self.term[-1] + 1
        order = np.argsort(self.source, kind="stable")
        term = self.term[order]
        source = self.source[order]
        probs = self.share[order]
        n_counts = np.bincount(source, minlength=len(self.unused))
        band_defaults = self.unused[band]
        sums = (n_terms - n_counts) * _chi_square_distance(
            band_defaults[:, None], self.unused
        )
        sums += segment_sums(
            _chi_square_distance(band_defaults, probs[:, None]),
            lengths_to_offsets(n_counts),
        ).T

        prob_matrix = np.tile(self.unused, (n_terms, 1))
        prob_matrix[term, source] = probs
        in_band = np.isin(source, band)
        other_probs = prob_matrix[term[in_band]]
        default_probs = self.unused[source[in_band], None]
        corrections = _chi_square_distance(
            probs[in_band, None], other_probs
        ) - _chi_square_distance(default_probs, other_probs)
        return sums + segment_sums(corrections, lengths_to_offsets(n_counts[band]))


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_tile_partials(
    smoothing: int, top_terms: int, cells: pa.Table, roster: pa.Table
) -> pa.Table:
    """Compute partial distance sums and top terms for one term shard and one band of sources."""
    roster = roster.sort_by("source")
    (tile,) = roster.slice(0, 1).to_pylist()
    source_names = roster["source"].combine_chunks()
    totals = roster["mass"].to_numpy()
    band = np.arange(tile["band"], len(source_names), tile["n_bands"])

    cells = cells.sort_by("term")
    terms = cells["term"].combine_chunks().dictionary_encode()
    source = pc.index_in(cells["source"], source_names).to_numpy()
    probs = compute_scaled_probabilities(
        cells["n_uses"].to_numpy() + smoothing, totals[source]
    )
    shard = _Shard(
        terms.indices.to_numpy(),
        source,
        probs,
        compute_scaled_probabilities(np.int64(smoothing), totals),
    )
    sums = np.zeros((len(band), len(source_names)), np.int64)
    for chunk in shard.stretches(max(1, _MAX_ARRAY_CELLS // len(source_names))):
        sums += chunk.distances(band)

    lang_probs = compute_scaled_probabilities(
        cells["lang_uses"].to_numpy() + smoothing, tile["lang_mass"]
    )
    term_scores = _chi_square_distance(probs, lang_probs)
    top_indices = np.flatnonzero((probs > lang_probs) & np.isin(source, band))
    top_indices = top_indices[
        np.lexsort((-term_scores[top_indices], source[top_indices]))
    ]
    offsets = lengths_to_offsets(np.bincount(source[top_indices]))
    top_indices = top_indices[
        np.arange(len(top_indices)) - offsets[offsets_to_segment_ids(offsets)]
        < top_terms
    ]

    def build_result_table(
        part_name: str, sources: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        lang, part = (
            pa.repeat(text, len(values)) for text in (tile["lang"], part_name)
        )
        columns = lang, source_names.take(sources), part, items, values
        return pa.table(list(columns), ["lang", "source", "part", "item", "value"])

    row, col = np.nonzero(band[:, None] != np.arange(len(source_names)))
    pair_results = build_result_table(
        "pair", band[row], source_names.take(col), sums[row, col]
    )
    term_results = build_result_table(
        "term",
        source[top_indices],
        terms.dictionary.take(shard.term[top_indices]),
        term_scores[top_indices],
    )
    return pa.concat_tables([pair_results, term_results])
