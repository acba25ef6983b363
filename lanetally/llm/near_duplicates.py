"""Near-duplicate detection using a MinHash LSH forest, verified with exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The forest generates regions of candidate neighbors, whose members are compared exactly. Under
   oversized roots a document is compared only within its deepest regions, which is enough to
   connect a large group of duplicates without an all-pairs comparison.
3. If a root still contains several components, they are compared with each other in blocks, so
   similar documents that share a root always end up in the same component. A bucket that would
   need many blocks is first split by its rare shingles, which never separates a similar pair.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetally.llm.clusters import find_connected_components, find_component_roots
from lanetally.llm.forest import Forest
from lanetally.llm.membership import flag_bloom_matches, filter_bloom_matches
from lanetally.llm.prefixes import DOCUMENT_WEIGHT, split_oversized_buckets
from lanetally.llm.shingles import (
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from lanetally.llm.tasks import slice_by_size, make_text_udf, sanitize_text_column
from lanetally.llm.texts import get_list_buffers, is_run_start
from lanetally.operators.rows import first_per_key, skew_join
from lanetally.scratch import materialize

_MAX_REGION_DEPTH = 2
_SHINGLES_PER_COUNT_BATCH = 1 << 20


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    forest: Forest | None = None,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every input row.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``similarity``. ``component_id`` is the smallest id in the connected component, and
    that document is ``kept``. Each task compares two blocks of about ``block_shingles`` shingles
    at a time. Cost is roughly linear, except for large buckets of unlinked documents that cannot
    be split even by their rarest shingles.

    Text that is null or has no words is never linked. Duplicate rows get the same result. A row
    with a null id joins a document with an identical shingle set if one exists, and is otherwise
    kept with a null component. Different texts that share an id may have their links merged. Long
    texts are not truncated, other columns are ignored, and empty input yields no rows.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be in (0, 1] and a shingle must have words"
        )
    spark = documents.sparkSession
    forest = forest or Forest.for_similarity(similarity)
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text_column().alias("text")
    )

    signature_fn = partial(_compute_signatures, shingle_words, forest.digits)
    signature_fn = make_text_udf(
        spark, signature_fn, "n_shingles long, fingerprint binary, signature binary"
    )
    signatures = materialize(
        texts.select("doc_id", signature_fn("text").alias("s")).select("doc_id", "s.*")
    )
    valid_signatures = signatures.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    regions = materialize(
        forest.regions(first_per_key(valid_signatures, ["fingerprint"], ["doc_id"]))
    )

    shingle_udf = make_text_udf(
        spark, partial(_compute_shingle_arrays, shingle_words), "array<long>"
    )
    candidate_texts = filter_bloom_matches(texts, "doc_id", regions).distinct()
    shingle_sets = materialize(
        candidate_texts.select("doc_id", shingle_udf("text").alias("shingles"))
    )

    find_edges = partial(_find_verified_edges, shingle_sets, threshold, block_shingles)
    components = find_connected_components(
        find_edges(materialize(_build_initial_buckets(regions)))
    )
    unresolved = _prune_unmatchable_members(
        materialize(_build_unresolved_buckets(regions, components)),
        shingle_sets,
        threshold,
    )
    unresolved = split_oversized_buckets(
        unresolved, shingle_sets, threshold, block_shingles
    )
    components = find_connected_components(
        find_edges(unresolved).union(components.select("node", "component"))
    )
    return _select_representatives(signatures, components)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, deduplicated by id and text.

    Only rows that might be dropped are shuffled.
    """
    doc_status = find_near_duplicate_groups(documents, **options).groupBy("doc_id")
    doc_status = doc_status.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected = materialize(doc_status.filter(~F.col("kept") | (F.col("n_rows") > 1)))

    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    rows = flag_bloom_matches(rows, "doc_id", affected, "affected")
    retained = rows.filter("affected").join(
        affected.filter(~F.col("kept")), "doc_id", "left_anti"
    )
    deduplicated = retained.withColumn("text", F.xxhash64("row.text")).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        rows.filter(~F.col("affected"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_signatures(width: int, digits: int, texts: pa.Array) -> pa.Array:
    offsets, shingles = compute_shingle_sets(texts, width)
    fingerprints = (
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    )
    columns = {
        "n_shingles": np.diff(offsets),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "signature": pa.array(
            map(bytes, compute_minhash_signatures(offsets, shingles, digits)),
            pa.binary(),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _compute_shingle_arrays(width: int, texts: pa.Array) -> pa.Array:
    offsets, shingles = compute_shingle_sets(texts, width)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def _build_initial_buckets(regions: DataFrame) -> DataFrame:
    """Assign candidates to buckets (``pool``), with each document as its own ``component``.

    Regions with the same anchor share a bucket, so that a pair is not compared once per tree.
    """
    candidates = regions.filter(F.col("anchor").isNotNull())
    # A single-region root is compared in full, and an anchor always stays in its own bucket.
    is_required = F.col("depth").isNull() | (F.col("doc_id") == F.col("anchor"))
    memberships = candidates.groupBy(
        "doc_id", "n_shingles", F.col("anchor").alias("pool")
    ).agg(F.bool_or(is_required).alias("needed"), F.max("depth").alias("depth"))
    depth_window = Window.partitionBy("doc_id").orderBy(
        "needed", F.desc("depth"), "pool"
    )
    return (
        memberships.withColumn("place", F.dense_rank().over(depth_window))
        .filter(F.col("needed") | (F.col("place") <= _MAX_REGION_DEPTH))
        .select("pool", "doc_id", "n_shingles", F.col("doc_id").alias("component"))
        .withColumn("inside", F.col("component") == F.col("pool"))
    )


def _build_unresolved_buckets(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket the members of split roots that contain several components, keyed by the largest."""
    members = (
        regions.filter(F.col("root").isNotNull())
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    largest_component = F.max_by(
        "component", F.struct("count", F.bitwise_not("component"))
    )
    buckets = (
        members.groupBy("root", "component")
        .count()
        .groupBy("root")
        .agg(F.when(F.count("*") > 1, largest_component).alias("pool"))
        .filter(F.col("pool").isNotNull())
    )
    members = skew_join(
        members, materialize(buckets), ["root"], spread_by=["doc_id"], how="inner"
    )
    is_inside = (F.col("component") == F.col("pool")).alias("inside")
    return members.select(
        "pool", "doc_id", "n_shingles", "component", is_inside
    ).distinct()


def _prune_unmatchable_members(
    members: DataFrame, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Drop members whose component shares too few shingles with all others to allow a match.

    This prunes a large bucket of documents that share only a passage in linear time. Shingles are
    only aggregated, so one that occurs in a third of the documents does not become a hot key.
    """
    member_shingles = (
        members.select("doc_id", "component").distinct().join(sets, "doc_id")
    )
    member_shingles = member_shingles.select("component", "shingles")
    partial_counts = materialize(
        member_shingles.mapInArrow(
            _count_shingle_owners, "shingle long, component long, n long"
        )
    )

    owner = F.min("component")
    is_exclusive = (F.count("component") == F.count("*")) & (
        owner == F.max("component")
    )
    exclusive_counts = partial_counts.filter(F.col("shingle").isNotNull()).groupBy(
        "shingle"
    )
    exclusive_counts = exclusive_counts.agg(
        F.when(is_exclusive, owner).alias("component"), (-F.sum("n")).alias("n")
    )
    shared_counts = partial_counts.filter(F.col("shingle").isNull()).unionByName(
        exclusive_counts
    )
    shared_counts = shared_counts.groupBy("component").agg(F.sum("n").alias("n_shared"))

    can_match = (
        F.col("n_shared") * least.denominator >= F.col("n_shingles") * least.numerator
    )
    members_with_counts = skew_join(
        members, materialize(shared_counts), ["component"], spread_by=["doc_id"]
    )
    return members_with_counts.filter(can_match).drop("n_shared")


def _count_shingle_owners(batches):
    """Yield partial shingle counts for each slice of the input.

    Each distinct shingle gets one row with its owning component, or null if it has several. Rows
    with a null shingle hold the number of distinct shingles per component."""
    for batch in batches:
        for row_slice in slice_by_size(
            get_list_buffers(batch["shingles"])[0], _SHINGLES_PER_COUNT_BATCH
        ):
            offsets, shingles = get_list_buffers(batch["shingles"][row_slice])
            owners = np.repeat(
                batch["component"][row_slice].to_numpy(), np.diff(offsets)
            )
            order = np.lexsort((owners, shingles))
            order = order[is_run_start(shingles[order]) | is_run_start(owners[order])]
            shingles, owners = shingles[order], owners[order]

            run_starts = np.flatnonzero(is_run_start(shingles))
            exclusive_owners = pa.array(
                owners[run_starts], mask=np.diff(run_starts, append=len(shingles)) > 1
            )
            components, counts = np.unique(owners, return_counts=True)
            column_names = ["shingle", "component", "n"]
            yield pa.record_batch(
                [shingles[run_starts], exclusive_owners, np.ones_like(run_starts)],
                column_names,
            )
            yield pa.record_batch(
                [pa.nulls(len(counts), pa.int64()), components, counts], column_names
            )


def _find_verified_edges(
    sets: DataFrame, least: Fraction, block_shingles: int, members: DataFrame
) -> DataFrame:
    """Return edges ``(a, b)`` connecting components that have similar members in the same bucket.

    Each bucket is split into blocks, and every pair of blocks is compared in a task unless both
    belong to the ``inside`` component. This avoids comparing a large component with itself.
    """
    is_inside = F.col("inside")

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("n_shingles") + DOCUMENT_WEIGHT))
        return F.ceil(weight / block_shingles)

    block_counts = members.groupBy("pool").agg(
        count_blocks(~is_inside).alias("outer"),
        F.coalesce(count_blocks(is_inside), F.lit(1)).alias("inner"),
    )
    n_outer, n_inner, block, other_block = map(
        F.col, ("outer", "inner", "block", "other")
    )
    doc_hash = F.xxhash64("doc_id")
    block_pairs = (
        skew_join(
            members,
            block_counts.filter(n_outer > 0),
            ["pool"],
            spread_by=["doc_id"],
            how="inner",
        )
        .join(sets, "doc_id")
        .withColumn("block", F.when(is_inside, n_outer + F.pmod(doc_hash, n_inner)))
        .withColumn("block", F.coalesce(block, F.pmod(doc_hash, n_outer)))
        .withColumn("others", F.when(is_inside, n_outer).otherwise(n_outer + n_inner))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .filter(block != other_block)
        .select(
            F.xxhash64(
                "pool", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("meeting"),
            "component",
            "shingles",
        )
    )
    return block_pairs.groupBy("meeting").applyInArrow(
        lambda table: _find_spanning_edges(least, table), "a long, b long"
    )


def _find_spanning_edges(least: Fraction, block_pair: pa.Table) -> pa.Table:
    """Return one edge per component merged into another, however many similar pairs there are."""
    offsets, shingles = get_list_buffers(block_pair["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    intersections = compute_intersection_sizes(offsets, shingles)
    is_similar = (
        intersections * least.denominator
        >= (sizes[:, None] + sizes - intersections) * least.numerator
    )

    components, labels = np.unique(
        block_pair["component"].to_numpy(), return_inverse=True
    )
    a, b = np.nonzero(is_similar & (labels[:, None] < labels))
    roots = components[find_component_roots(len(components), labels[a], labels[b])]
    return pa.table({"a": roots, "b": components}).filter(roots != components)


def _select_representatives(signatures: DataFrame, components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labeled_nodes = skew_join(
        components, materialize(min_ids), ["component"], spread_by=["node"]
    )
    # Look up only fingerprints with duplicates or edges; any other document is its own component.
    component_lookup = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("count"))
        .join(labeled_nodes, "node", "left")
        .filter((F.col("count") > 1) | F.col("smallest").isNotNull())
        .select("fingerprint", F.coalesce("smallest", "node").alias("component_id"))
    )
    joined = skew_join(
        signatures, materialize(component_lookup), ["fingerprint"], spread_by=["doc_id"]
    )
    component_id = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )
