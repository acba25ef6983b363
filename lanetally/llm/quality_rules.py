"""Quality rules with adaptive thresholds per language and source.

A symbol ratio that is high for prose is normal in a programming forum, and word length varies by
language. Each text is therefore compared with its peer group, and fails a rule if it is outside
the group's Tukey (IQR) fences. Unlike a percentile cutoff, this drops nothing from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanetally.functions.text import lookup_in_map
from lanetally.llm.quantiles import merge, estimate_quantiles, build_quantile_sketch
from lanetally.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from lanetally.operators.rows import skew_join
from lanetally.scratch import materialize


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two text statistics, upper-tailed unless ``two_sided``.

    ``least_spread`` is the minimum interquartile range, applied when the quartiles are degenerate:
    they are equal, or the lower one is 0 because the counted feature is rare.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        return F.try_divide(self.part, self.whole)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("marks", "n_marks", "word_chars", 0.03),
    QualityRule("digits", "n_digits", "word_chars", 0.06),
    QualityRule("capitals", "n_capitals", "word_chars", 0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repetition", "n_repeat_words", "n_words", 0.12),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    iqr_multiplier: float = 3.0,
    min_peers: int = 50,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    The base check requires at least ``min_words`` and at most ``max_repeat_percent`` repeated words.
    A rule fails when its ratio is more than ``iqr_multiplier`` interquartile ranges outside the
    quartiles of the row's ``lang`` and ``source``, with a tolerance of two standard errors of the
    count to avoid penalising short texts. The fences of a group of n texts get weight
    n / ``min_peers``, capped at 1; the remainder backs off to the merged sketches of the language,
    and then of the corpus. Texts are read once, in full, and are not shuffled.

    A null or wordless text fails the base check but no rule. A null language or source forms its
    own group. Duplicate rows each count as a peer, and a value exactly on a fence passes. Other
    columns are ignored, and empty input gives empty output.
    """
    peer_key = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    text_stats = documents.select(
        "doc_id",
        peer_key.alias("peers"),
        compute_text_statistics(documents.sparkSession).alias("counts"),
    )
    text_stats = materialize(text_stats.select("doc_id", "peers", "counts.*"))
    fences = materialize(
        compute_peer_fences(text_stats, rules, iqr_multiplier, min_peers)
    )

    failed_rules = F.array_compact(
        F.array(*(F.when(_is_outlier(rule), rule.name) for rule in rules))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    return skew_join(text_stats, fences, ["peers"], spread_by=["doc_id"]).select(
        "doc_id",
        *STATISTIC_NAMES,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def compute_peer_fences(
    text_stats: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_peers: int,
) -> DataFrame:
    """Return a ``fences`` map per ``peers`` group, from rule name to ``lower`` and ``upper`` bounds."""
    ratios = (
        F.struct(F.lit(rule.name).alias("rule"), rule.ratio.alias("ratio"))
        for rule in rules
    )
    rule_ratios = text_stats.select("peers.*", F.inline(F.array(*ratios)))
    sketches = materialize(
        build_quantile_sketch(rule_ratios, ["lang", "source", "rule"], F.col("ratio"))
    )
    # Struct join keys are null-safe: they compare equal even if their fields are null.
    sketches = sketches.withColumns(
        {"peers": F.struct("lang", "source"), "language": F.struct("lang")}
    )

    q1, q3 = F.col("lower"), F.col("upper")
    min_iqr = lookup_in_map(
        F.col("rule"), {rule.name: rule.least_spread for rule in rules}
    )
    margin = iqr_multiplier * F.greatest(
        q3 - q1, F.when((q1 == 0) | (q1 == q3), min_iqr)
    )

    def compute_fences(name: str, *keys: str) -> DataFrame:
        quartiles = estimate_quantiles(
            merge(sketches, keys), keys, lower=0.25, upper=0.75
        )
        weight = F.least(F.col("count") / min_peers, F.lit(1)).alias("weight")
        fences = F.struct(
            (q1 - margin).alias("lower"), (q3 + margin).alias("upper"), weight
        )
        return quartiles.select(*keys, fences.alias(name))

    def blend_bound(bound: str) -> Column:
        value = F.col("of_corpus")[bound]
        for level in map(F.col, ("of_language", "own")):
            value = level["weight"] * level[bound] + (1 - level["weight"]) * value
        return value.alias(bound)

    peer_fences = compute_fences("own", "rule", "language", "peers")
    language_fences = compute_fences("of_language", "rule", "language")
    corpus_fences = F.broadcast(compute_fences("of_corpus", "rule"))
    entry = F.struct("rule", F.struct(blend_bound("lower"), blend_bound("upper")))
    return (
        skew_join(
            peer_fences, language_fences, ["rule", "language"], spread_by=["peers"]
        )
        .join(corpus_fences, "rule")
        .groupBy("peers")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("fences"))
    )


def _is_outlier(rule: QualityRule) -> Column:
    fences = F.col("fences")[rule.name]
    tolerance = F.try_divide(2 * F.sqrt(rule.part), rule.whole)
    too_high = rule.ratio - tolerance > fences["upper"]
    return (
        too_high | (rule.ratio + tolerance < fences["lower"])
        if rule.two_sided
        else too_high
    )
