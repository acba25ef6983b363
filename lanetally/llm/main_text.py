"""Extract the main text of web pages by removing each host's template (boilerplate).

A host's pages are concatenated into one token stream, with each block's tag followed by its words.
A suffix array finds long n-grams shared by many distinct pages; these form the template. Ads, menus
and comments that vary between pages never repeat, and a single page has nothing to be compared
with, so blocks that the markup identifies as boilerplate are removed as well.

A large host is sharded across several suffix arrays. An n-gram that is frequent in the host is
frequent in at least one shard, so the shards generate candidates, which are then counted over all
of the host's pages. This identifies pages that consist mostly of frequent n-grams: revisions and
near-duplicates of an article. They are not evidence of a template, so the n-grams are recounted
without them.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lanetally.llm.page_blocks import ARTICLE, DOUBTFUL, FURNITURE, extract_page_blocks
from lanetally.llm.suffixes import max_covering_count, count_pages_sharing_ngrams
from lanetally.llm.tasks import make_text_udf, sanitize_text_column
from lanetally.llm.texts import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    is_run_start,
)
from lanetally.operators.rows import skew_join
from lanetally.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct([("tag", pa.string()), ("text", pa.string()), ("role", pa.int8())])
)
_NGRAM_COUNTS_SCHEMA = "host long, run long, n long, n_pages long"
_EMPTY_ARRAY = np.zeros(0, np.int64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAJORITY_THRESHOLD = 0.6


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for template detection.

    An n-gram of ``min_tokens`` tokens is part of the template if significantly more than ``share``
    of the pages contain it, both with and without near-duplicates. A page is a near-duplicate if
    such n-grams cover more than ``copied_article`` of its marked-up article or, if it has none,
    ``copied_page`` of its text. An n-gram must occur on ``article_pages`` pages to override the
    markup and be removed from an article. Nothing is removed from a near-duplicate's article.
    """

    min_tokens: int = 6
    share: float = 0.3
    copied_article: float = 0.5
    copied_page: float = 0.85
    article_pages: int = 5

    def pages_needed(self, n_pages: Column) -> Column:
        """Return the minimum page count: ``share`` plus about two standard deviations of margin."""
        with_margin = F.ceil(self.share * n_pages + F.sqrt(n_pages))
        return F.greatest(F.lit(2), F.least(n_pages, with_margin))


def extract_main_text(
    pages: DataFrame,
    template: TemplateConfig = TemplateConfig(),
    pages_per_array: int = 256,
    bytes_per_array: int = 32 << 20,
) -> DataFrame:
    """Return ``page_id, url, text, n_template_words`` for each ``page_id, url, html`` row.

    ``text`` has one line per block, in page order. ``n_template_words`` counts the words in
    template n-grams. A host that exceeds ``pages_per_array`` or ``bytes_per_array`` is
    hash-partitioned across several suffix arrays. This bounds memory without affecting the result,
    because n-grams are counted over the whole host.

    Null or empty HTML yields empty text. A page whose URL is null or has no host is processed on
    its own. Duplicate rows are all returned, and pages with identical content are counted once.
    Long pages are not truncated, other columns are ignored, and empty input yields no rows.
    """
    host = F.lower(F.regexp_extract(sanitize_text_column("url"), _HOST_PATTERN, 1))
    pages = pages.select(
        "page_id", "url", host.alias("host"), sanitize_text_column("html").alias("html")
    )
    n_bytes = F.sum(F.octet_length("html"))
    load_factor = F.greatest(F.count("*") / pages_per_array, n_bytes / bytes_per_array)
    large_hosts = (
        pages.groupBy("host")
        .agg(F.ceil(load_factor).alias("n_arrays"))
        .filter("n_arrays > 1")
    )

    return_type = "array<struct<tag string, text string, role byte>>"
    parse_udf = make_text_udf(pages.sparkSession, _parse_pages, return_type)
    parsed = pages.select(
        "page_id",
        "url",
        "host",
        F.xxhash64("page_id", "url", "html").alias("dealt"),
        parse_udf("html").alias("blocks"),
    )
    hostless_salt = F.when(F.col("host") == "", F.col("dealt"))
    shard_id = F.xxhash64("host", F.pmod("dealt", F.coalesce("n_arrays", F.lit(1))))
    # Every pass over the shards reads the same columns, so they all reuse one parse and shuffle.
    shards = (
        skew_join(parsed, materialize(large_hosts), ["host"], spread_by=["dealt"])
        .withColumn("host", F.xxhash64("host", hostless_salt))
        .select(
            shard_id.alias("array"),
            "host",
            "page_id",
            "url",
            "blocks",
            *_fingerprint_columns(),
        )
        .groupBy("array")
    )
    output_schema = pages.select("page_id", "url").schema
    output_schema = output_schema.add("text", "string").add("n_template_words", "long")
    return shards.cogroup(
        _find_template_ngrams(shards, template).groupBy("array")
    ).applyInArrow(
        lambda table, template_ngrams: _remove_template(
            template, table, template_ngrams
        ),
        output_schema,
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_blocks(html) for html in pages.to_pylist()], _BLOCKS_ARROW_TYPE
    )


def _fingerprint_columns() -> list[Column]:
    """Return hashes of a page's ``content`` and its ``layout``, which adds tags and boilerplate."""
    content = F.filter("blocks", lambda block: block["role"] != FURNITURE)["text"]
    return [F.xxhash64(content).alias("content"), F.xxhash64("blocks").alias("layout")]


def _find_template_ngrams(shards: GroupedData, template: TemplateConfig) -> DataFrame:
    """Return each shard's host-level template n-grams (``runs``) and their page ``counts``."""
    ngram_size = template.min_tokens
    shard_metadata = _parts(shards, template)
    local_candidates = shards.cogroup(shard_metadata.groupBy("array")).applyInArrow(
        lambda table, metadata: _find_candidate_ngrams(ngram_size, table, metadata),
        _NGRAM_COUNTS_SCHEMA,
    )
    # An n-gram's page count is at most the sum of the shard quotas plus its excess over them.
    host_thresholds = shard_metadata.groupBy("host", "needed").agg(
        F.sum("quota").alias("quotas")
    )
    candidates = (
        local_candidates.groupBy("host", "run")
        .agg(F.sum("n").alias("n"))
        .join(host_thresholds, "host")
        .filter(F.col("quotas") + F.col("n") >= F.col("needed"))
        .groupBy("host")
        .agg(F.collect_list("run").alias("runs"))
    )

    def filter_frequent(ngrams: DataFrame, originals_only: bool) -> DataFrame:
        shard_counts = shards.cogroup(
            shard_metadata.join(ngrams, "host").groupBy("array")
        ).applyInArrow(
            lambda table, metadata: _count_ngrams(
                template, originals_only, table, metadata
            ),
            _NGRAM_COUNTS_SCHEMA,
        )
        min_pages = template.pages_needed(F.sum("n_pages"))
        ngram_counts = F.collect_list(F.struct("run", "n"))
        return (
            shard_counts.groupBy("host", "run")
            .agg(F.sum("n").alias("n"), min_pages.alias("needed"))
            .filter(F.col("n") >= F.col("needed"))
            .groupBy("host")
            .agg(ngram_counts["run"].alias("runs"), ngram_counts["n"].alias("counts"))
        )

    template_ngrams = filter_frequent(
        filter_frequent(candidates, originals_only=False), originals_only=True
    )
    return template_ngrams.join(shard_metadata, "host").select(
        "array", "runs", "counts"
    )


def _parts(shards: GroupedData, template: TemplateConfig) -> DataFrame:
    """Return per-shard metadata: ``host``, ``layouts`` to count and the page threshold ``needed``.

    Each host's pages are deduplicated by content. An n-gram that stays within the ``quota`` of
    every shard occurs on too few pages to be part of the template.
    """
    columns = ["host", "array", "content", "layout"]
    fingerprints = shards.applyInArrow(
        lambda table: table.select(columns),
        ", ".join(f"{name} long" for name in columns),
    )
    # Add a null-content entry so that a shard containing only duplicates still gets a row.
    entries = F.array(F.struct("content", "layout"), F.lit(None))
    shard_layouts = (
        fingerprints.select("host", "array", F.inline(entries))
        .groupBy("host", "content", F.when(F.col("content").isNull(), F.col("array")))
        .agg(F.min(F.struct("layout", "array")).alias("first"))
        .groupBy("host", F.col("first.array").alias("array"))
        .agg(F.collect_list("first.layout").alias("layouts"))
    )
    min_pages = template.pages_needed(F.sum(F.size("layouts"))).alias("needed")
    host_stats = shard_layouts.groupBy("host").agg(
        F.sum(F.size("layouts")).alias("n_pages"), min_pages
    )
    quota = F.expr("(needed - 1) * size(layouts) div n_pages")
    return shard_layouts.join(host_stats, "host").withColumn("quota", quota)


class _TokenStream:
    """The concatenated tokens of a batch of parsed pages, for matching n-grams of a given size.

    The tag of a ``DOUBTFUL`` block is repeated so that even a single word forms a full n-gram.
    """

    def __init__(self, pages: pa.Array, ngram_size: int):
        self.length = ngram_size
        self.of_page = lengths_to_offsets(pc.list_value_length(pages).to_numpy())
        tags, texts, roles = pages.flatten().flatten()
        roles = roles.to_numpy()
        n_tags = np.where(roles == DOUBTFUL, max(ngram_size - 1, 1), 1)
        separator, tag_suffix = (pa.scalar(text, texts.type) for text in ("", "> "))
        tags = pc.binary_repeat(
            pc.binary_join_element_wise(tags, tag_suffix, separator), n_tags
        )
        self.tokens = Words.of(pc.binary_join_element_wise(tags, texts, separator))
        block_ids = self.tokens.text_numbers
        self.page = offsets_to_segment_ids(self.of_page)[block_ids]
        self.role = roles[block_ids]
        self.is_word = (
            np.arange(len(block_ids)) >= (self.tokens.offsets[:-1] + n_tags)[block_ids]
        )

    @cached_property
    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The start position and 64-bit hash of every n-gram that lies within one page."""
        token_hashes = self.tokens.hashes()
        hashes = np.zeros(max(len(token_hashes) - self.length + 1, 0), np.uint64)
        for offset in range(self.length):
            hashes *= _HASH_MULTIPLIER
            hashes += token_hashes[offset : offset + len(hashes)]
        starts = np.flatnonzero(
            self.page[: len(hashes)] == self.page[self.length - 1 :]
        )
        return starts, hashes[starts].view(np.int64)

    def sharing(self, frequent_ngrams: pa.Table) -> np.ndarray:
        """Return, for each word, the highest page count of any frequent n-gram covering it."""
        counts_by_start = np.zeros(len(self.page), np.int64)
        if len(frequent_ngrams):
            starts, hashes = self.runs
            ngrams, counts = (
                pc.list_flatten(frequent_ngrams[name]) for name in ("runs", "counts")
            )
            counts_by_start[starts] = (
                counts.take(pc.index_in(hashes, ngrams)).fill_null(0).to_numpy()
            )
        return max_covering_count(counts_by_start, self.length) * self.is_word

    def per_page(self, mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask & self.is_word, self.tokens.offsets[self.of_page])

    def near_copies(
        self, template: TemplateConfig, is_repeated: np.ndarray
    ) -> np.ndarray:
        """Return a mask of near-duplicate pages, given a mask of repeated words."""

        def exceeds_threshold(threshold: float, mask: np.ndarray) -> np.ndarray:
            return self.per_page(is_repeated & mask) > threshold * self.per_page(mask)

        is_duplicate_article = exceeds_threshold(
            template.copied_article, self.role == ARTICLE
        )
        is_duplicate_page = exceeds_threshold(
            template.copied_page, self.role != FURNITURE
        )
        return np.where(
            self.per_page(self.role == ARTICLE) > 0,
            is_duplicate_article,
            is_duplicate_page,
        )


def _tokenize_counted_pages(
    ngram_size: int, pages: pa.Table, metadata: pa.Table
) -> _TokenStream:
    row_indices = pc.index_in(pc.list_flatten(metadata["layouts"]), pages["layout"])
    return _TokenStream(pages["blocks"].take(row_indices).combine_chunks(), ngram_size)


def _find_candidate_ngrams(
    ngram_size: int, pages: pa.Table, metadata: pa.Table
) -> pa.Table:
    """Return the n-grams that may exceed the shard's quota, with an upper bound on the excess."""
    stream = _tokenize_counted_pages(ngram_size, pages, metadata)
    excess = (
        count_pages_sharing_ngrams(stream.tokens.ids, stream.page, ngram_size)
        - metadata["quota"][0].as_py()
    )
    frequent_cumsum = lengths_to_offsets(excess > 0)
    if not frequent_cumsum[-1]:
        return _build_ngram_counts_table(pages, _EMPTY_ARRAY, _EMPTY_ARRAY)
    starts, hashes = stream.runs
    is_candidate = (
        frequent_cumsum[starts + ngram_size] - frequent_cumsum[starts] == ngram_size
    )
    ngrams, first_indices = np.unique(hashes[is_candidate], return_index=True)
    return _build_ngram_counts_table(
        pages, ngrams, excess[starts[is_candidate][first_indices]]
    )


def _count_ngrams(
    template: TemplateConfig, originals_only: bool, pages: pa.Table, metadata: pa.Table
) -> pa.Table:
    """Count the shard's deduplicated pages, in total and per candidate n-gram in ``runs``."""
    if not len(metadata):
        return _build_ngram_counts_table(pages, _EMPTY_ARRAY, _EMPTY_ARRAY)
    stream = _tokenize_counted_pages(template.min_tokens, pages, metadata)
    page_mask = np.ones(len(stream.of_page) - 1, bool)
    if originals_only:
        page_mask = ~stream.near_copies(template, stream.sharing(metadata) > 0)

    (starts, hashes), ngrams = stream.runs, pc.list_flatten(metadata["runs"])
    ngram_ids = pc.index_in(hashes, ngrams).fill_null(-1).to_numpy()
    page_ids = stream.page[starts]
    pairs = np.unique(
        (page_ids * len(ngrams) + ngram_ids)[(ngram_ids >= 0) & page_mask[page_ids]]
    )
    counts = np.bincount(pairs % len(ngrams), minlength=len(ngrams))
    return _build_ngram_counts_table(pages, ngrams.to_numpy(), counts, page_mask.sum())


def _build_ngram_counts_table(
    pages: pa.Table, ngrams: np.ndarray, counts: np.ndarray, n_pages=0
) -> pa.Table:
    host = pa.repeat(pages["host"][0], len(ngrams))
    n_pages = np.full(len(ngrams), n_pages)
    return pa.table({"host": host, "run": ngrams, "n": counts, "n_pages": n_pages})


def _remove_template(
    template: TemplateConfig, pages: pa.Table, template_ngrams: pa.Table
) -> pa.Table:
    layouts = pages["layout"].to_numpy()
    _, first_indices, inverse = np.unique(
        layouts, return_index=True, return_inverse=True
    )
    stream = _TokenStream(
        pages["blocks"].combine_chunks().take(first_indices), template.min_tokens
    )
    texts, n_repeated = _extract_non_template_text(
        template, stream, stream.sharing(template_ngrams)
    )
    text_columns = {
        "text": texts.take(inverse),
        "n_template_words": n_repeated[inverse],
    }
    return pa.table({"page_id": pages["page_id"], "url": pages["url"], **text_columns})


def _extract_non_template_text(
    template: TemplateConfig, stream: _TokenStream, page_counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each page's main text and its number of template words.

    ``page_counts`` holds, for each word, the highest host-level page count of any template n-gram
    covering it.
    """
    tokens, is_repeated = stream.tokens, page_counts > 0
    is_original = ~stream.near_copies(template, is_repeated)[stream.page]
    is_repeated &= (stream.role != ARTICLE) | (
        is_original & (page_counts >= template.article_pages)
    )

    # Drop mostly-template blocks entirely, including variable text such as dates and names.
    # From other blocks, remove only long runs of repeated words.
    n_repeated, n_words = (
        segment_sums(mask, tokens.offsets) for mask in (is_repeated, stream.is_word)
    )
    in_template_block = (n_repeated >= _MAJORITY_THRESHOLD * n_words)[
        tokens.text_numbers
    ]
    run_lengths = np.diff(
        np.flatnonzero(is_run_start(is_repeated)), append=len(is_repeated)
    )
    in_long_run = is_repeated & np.repeat(
        run_lengths >= template.min_tokens, run_lengths
    )
    keep_mask = (
        stream.is_word & (stream.role != FURNITURE) & ~in_template_block & ~in_long_run
    )

    lines = _join_selected_parts(
        tokens.vocabulary.take(tokens.ids), tokens.offsets, keep_mask, " "
    )
    texts = _join_selected_parts(
        lines, stream.of_page, segment_sums(keep_mask, tokens.offsets) > 0, "\n"
    )
    return texts, stream.per_page(is_repeated)


def _join_selected_parts(
    parts: pa.Array, offsets: np.ndarray, mask: np.ndarray, separator: str
) -> pa.Array:
    """Join the parts selected by ``mask`` into one string per segment."""
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(mask)[offsets], parts.filter(mask)
    )
    return pc.binary_join(lists, pa.scalar(separator, parts.type))
