"""Prefix filtering to split oversized buckets of similar documents, such as form letters.

Shingles are sorted by ascending document frequency. Two similar documents differ in few shingles,
so their first shared shingle is in a short prefix of both (Bayardo, Ma and Srikant, 2007). A bucket
can therefore be replaced by one smaller bucket per prefix shingle without losing any similar pair.
Buckets that are still oversized are split again on the second shared shingle, and so on.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanetally.operators.rows import skew_join, union_all
from lanetally.scratch import materialize

# Per-document overhead added to the shingle count, which bounds the number of documents per block.
DOCUMENT_WEIGHT = 512

_MEMBER_COLUMNS = ("doc_id", "n_shingles", "component")
# A bucket is oversized above this replication factor, and is split if that cuts its cost by 25%.
_OVERSIZED_COST_FACTOR = 4
_MAX_SPLIT_COST_RATIO = 0.75
_MAX_TOKEN_ORDER = 2**63 - 1


def split_oversized_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_similarity: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Split the buckets of ``members`` to reduce comparison cost while keeping all similar pairs.

    Input and output have ``pool`` (the bucket id), ``doc_id``, ``n_shingles``, ``component`` and
    ``inside``, which flags the bucket's largest component. Each iteration estimates the cost before
    and after splitting and leaves buckets that would not benefit unchanged. No bucket is truncated.
    """
    current = materialize(members)
    oversized = materialize(_find_oversized_buckets(current, block_shingles))
    if oversized.isEmpty():
        return current
    oversized_members = skew_join(current, oversized, ["pool"], ["doc_id"], "inner")
    tokens = materialize(
        _build_weighted_tokens(
            shingle_sets.join(oversized_members, "doc_id", "left_semi").distinct()
        )
    )

    zero, finalized = F.lit(0).cast("long"), []
    initial_order = F.struct(zero.alias("rarity"), zero.alias("holders"))
    current = current.withColumns(
        {"path": zero, "shared": zero, "after": initial_order}
    )
    while not oversized.isEmpty():
        oversized_members = skew_join(current, oversized, ["pool"], ["doc_id"], "inner")
        children = materialize(
            _explode_prefix_tokens(oversized_members, tokens, min_similarity)
        )
        to_split = materialize(
            _select_buckets_to_split(oversized, children, block_shingles)
        )
        finalized.append(
            skew_join(current, to_split.toDF("pool"), ["pool"], ["doc_id"], "left_anti")
        )
        children = skew_join(children, to_split, ["parent"], ["doc_id"], "inner").drop(
            "parent"
        )
        current = materialize(
            _filter_multi_group_members(
                materialize(children.distinct()), block_shingles
            )
        )
        oversized = materialize(_find_oversized_buckets(current, block_shingles))
    return union_all(
        df.select("pool", *_MEMBER_COLUMNS, "inside") for df in (*finalized, current)
    )


def _build_weighted_tokens(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``tokens`` with their ``order``, ``weight`` and total weight ``before``.

    Shingles that occur in exactly the same sets, such as those around one template field, collapse
    into one token. Every set ends with a zero-weight sentinel token meaning no further overlap.
    """
    doc_shingles = shingle_sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.xxhash64("doc_id", "shingles").alias("holder"),
        "shingles",
    )
    set_keys = doc_shingles.drop("shingles")
    doc_shingles = doc_shingles.select(
        *set_keys.columns, F.explode("shingles").alias("shingle")
    )
    order = F.struct(F.count("*").alias("rarity"), F.bit_xor("holder").alias("holders"))
    shingle_orders = materialize(
        doc_shingles.groupBy("shingle").agg(order.alias("order"))
    )
    by_token = skew_join(doc_shingles, shingle_orders, ["shingle"], ["holder"]).groupBy(
        *set_keys.columns, "order"
    )
    sentinel_order = F.struct(
        F.lit(_MAX_TOKEN_ORDER).alias("rarity"), F.lit(0).cast("long").alias("holders")
    )
    tokens = by_token.agg(F.count("*").alias("weight")).unionByName(
        set_keys.withColumns({"order": sentinel_order, "weight": F.lit(0)})
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("holder").orderBy("order")
    )
    tokens = tokens.withColumn("before", cumulative_weight - F.col("weight")).filter(
        "order.rarity > 1"
    )
    token_list = F.collect_list(F.struct("order", "weight", "before"))
    return (
        tokens.groupBy(*set_keys.columns).agg(token_list.alias("tokens")).drop("holder")
    )


def _explode_prefix_tokens(
    members: DataFrame, tokens: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Emit one row per member and token that could be the next it shares with a similar document."""
    size = F.col("n_shingles")
    shared = F.col("shared")
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator

    def is_prefix_token(token):
        # Shingles before this token that are not already shared are missing from the other document.
        max_overlap = size - (token["before"] - shared)
        is_later = (token["order"] > F.col("after")) | (token["weight"] == 0)
        meets_size_bound = (
            max_overlap * (numerator + denominator)
            >= (size + F.col("shortest")) * numerator
        )
        return (
            is_later
            & (max_overlap * denominator >= size * numerator)
            & meets_size_bound
        )

    member_tokens = members.join(tokens, ["doc_id", "n_shingles"])
    member_tokens = member_tokens.withColumn(
        "token", F.explode(F.filter("tokens", is_prefix_token))
    )
    path_hash = F.xxhash64("path", "token.order")
    return member_tokens.select(
        F.col("pool").alias("parent"),
        path_hash.alias("pool"),
        *_MEMBER_COLUMNS,
        path_hash.alias("path"),
        (shared + F.col("token.weight")).alias("shared"),
        F.col("token.order").alias("after"),
    )


def _compute_bucket_stats(
    members: DataFrame, block_shingles: int, *extra_keys: str
) -> DataFrame:
    """For each multi-component bucket, return the ``largest`` component, ``shortest`` set size,
    total ``weight``, and ``cost``: the estimated weight shuffled to compare its blocks pairwise.
    """
    component_stats = members.groupBy(*extra_keys, "pool", "component").agg(
        F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("of_group"),
        F.min("n_shingles").alias("shortest"),
    )
    total_weight = F.sum("of_group")
    max_weight = F.max("of_group")
    bucket_stats = component_stats.groupBy(*extra_keys, "pool").agg(
        F.max_by("component", F.struct("of_group", "component")).alias("largest"),
        F.min("shortest").alias("shortest"),
        total_weight.alias("weight"),
        F.when(
            total_weight > max_weight,
            total_weight + (total_weight**2 - max_weight**2) / block_shingles,
        ).alias("cost"),
    )
    return bucket_stats.filter(F.isnotnull("cost"))


def _find_oversized_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    return _compute_bucket_stats(members, block_shingles).filter(
        F.col("cost") > _OVERSIZED_COST_FACTOR * F.col("weight")
    )


def _select_buckets_to_split(
    oversized: DataFrame, children: DataFrame, block_shingles: int
) -> DataFrame:
    children_by_parent = _compute_bucket_stats(
        children, block_shingles, "parent"
    ).groupBy("parent")
    costs = oversized.withColumnRenamed("pool", "parent").join(
        children_by_parent.agg(F.sum("cost").alias("of_parts")), "parent", "left"
    )
    return costs.filter(
        F.zeroifnull("of_parts") < _MAX_SPLIT_COST_RATIO * F.col("cost")
    ).select("parent")


def _filter_multi_group_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Keep members of multi-component buckets and flag the largest component as ``inside``."""
    largest_components = materialize(
        _compute_bucket_stats(members, block_shingles).select("pool", "largest")
    )
    members = skew_join(members, largest_components, ["pool"], ["doc_id"], "inner")
    return members.withColumn("inside", F.col("component") == F.col("largest")).drop(
        "largest"
    )
