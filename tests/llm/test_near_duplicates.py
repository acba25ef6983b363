"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa

from lanetally.llm import queries
from lanetally.llm.clusters import find_connected_components
from lanetally.llm.duckdb_sql import NEAR_DUPLICATE_GROUPS_SQL
from lanetally.llm.forest import Forest
from lanetally.llm.near_duplicates import find_near_duplicate_groups
from lanetally.llm.prefixes import split_oversized_buckets
from lanetally.llm.shingles import (
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    split_words,
    words,
)


def shingles_of(text: str | None) -> set:
    tokens = split_words((text or "").encode().lower().decode())
    return {tuple(tokens[n : n + 3]) for n in range(max(len(tokens) - 2, bool(tokens)))}


def brute_force_clusters(rows: list[dict]) -> Counter:
    shingle_sets = {row["doc_id"]: shingles_of(row["text"]) for row in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 85 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    ids = (row["doc_id"] for row in rows)
    return Counter(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n])) for n in ids
    )


def edited(base_words: list[str], n_edits: int, seed) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base_words)), n_edits))
    return " ".join(
        f"{word}{seed}" if n in edit_positions else word
        for n, word in enumerate(base_words)
    )


def test_groups_match_brute_force_on_large_buckets_chains_and_edge_cases(
    table, many_partitions
):
    base = words("base", 150)
    chain = words("chain", 400)
    boundary = words("tie", 42)
    texts = [edited(base, n % 7, n) for n in range(140)]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(n, 5 + n % 20)}"
        for n in range(60)
    ]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 250, 10)]
    # Sharing 34 of 40 shingles is exactly the 85% Jaccard threshold; 33 of 40 is below it.
    texts += [" ".join(boundary), " ".join(boundary[:36]), " ".join(boundary[7:])]
    texts += [
        "one",
        "ONE",
        "one two",
        "two one",
        "one  two\n",
        "É",
        "é",
        "a a a a",
        "a a a",
        "a a",
    ]
    random.Random(1).shuffle(texts)
    rows = [document(n, text) for n, text in enumerate(texts)] + EDGE_CASE_DOCUMENTS

    forest = Forest(trees=30, depth=7, region_size=4)
    result_df = find_near_duplicate_groups(
        table(rows), 3, 0.85, forest, block_shingles=10_000
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_clusters(rows)


def make_templated_texts(count: int, n_values: int, n_slots: int = 10) -> list[str]:
    """Generate texts from one template, with 20 words per slot and a random value in each slot."""
    rng = random.Random(2)
    template = [generate_text(f"form {slot}", 19) for slot in range(n_slots)]
    bodies = (
        (f"v{rng.randrange(n_values)} {part}" for part in template)
        for _ in range(count)
    )
    return [" ".join(["Dear reader,", *parts]) for parts in bodies]


def collect_candidate_pools(
    spark, texts: list[str], block_shingles: int
) -> list[set[int]]:
    offsets, shingles = compute_shingle_sets(pa.array(texts), 3)
    ids = np.arange(len(texts))
    shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
    bucket = {
        "pool": ids * 0,
        "doc_id": ids,
        "n_shingles": np.diff(offsets),
        "component": ids,
    }
    members_df = spark.createDataFrame(pa.table(bucket | {"inside": ids == 0}))
    shingles_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "shingles": shingle_lists})
    )
    pools = split_oversized_buckets(
        members_df, shingles_df, Fraction(85, 100), block_shingles
    ).groupBy("pool")
    return [set(ids) for _, ids in pools.agg({"doc_id": "collect_list"}).collect()]


def test_bucket_splitting_preserves_all_similar_pairs(spark, many_partitions):
    texts = [
        f"{generate_text(n, n % 3)} {text}"
        for n, text in enumerate(make_templated_texts(500, 9))
    ]
    shingle_sets = [*map(shingles_of, texts)]
    pools = collect_candidate_pools(spark, texts, block_shingles=1500)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        {m, n} for (m, a), (n, b) in pairs if 100 * len(a & b) >= 85 * len(a | b)
    ]
    assert len(similar_pairs) > 50 and max(map(len, pools)) < len(texts) / 9
    assert all(any(pair <= pool for pool in pools) for pair in similar_pairs)


def test_shuffle_volume_scales_linearly_on_templated_texts(spark):
    def count_shuffled_sets(n_texts: int) -> int:
        pools = collect_candidate_pools(
            spark, make_templated_texts(n_texts, 40), block_shingles=200_000
        )
        return sum(len(pool) * math.ceil(len(pool) * 710 / 200_000) for pool in pools)

    small_volume = count_shuffled_sets(3000)
    large_volume = count_shuffled_sets(6000)
    assert large_volume < 2.1 * small_volume and large_volume < 8 * 6000


def test_groups_match_brute_force_on_templated_texts(table):
    rows = [document(n, text) for n, text in enumerate(make_templated_texts(400, 10))]
    result_df = find_near_duplicate_groups(table(rows), 3, 0.85, block_shingles=7000)
    assert Counter(map(tuple, result_df.collect())) == brute_force_clusters(rows)


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicate_groups(table([])).collect() == []


def test_groups_match_duckdb_on_generated_corpus(spark, season_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{season_dir}/documents.parquet").create_view("documents")
    actual = sorted(map(tuple, queries.near_duplicates(spark, season_dir).collect()))
    assert actual == sorted(connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert not all(is_kept for *_, is_kept in actual)


def test_lsh_collision_rate_at_threshold_matches_expected_probability():
    forest = Forest.for_similarity(0.85)
    assert (1 - 0.85**forest.depth) ** forest.trees <= 1e-5
    paired_texts = [
        " ".join(words(n, 42)[:length]) for n in range(2000) for length in (42, 36)
    ]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(pa.array(paired_texts), 3), forest.digits
    )
    matches = (signatures[::2] == signatures[1::2]).reshape(
        -1, forest.trees, forest.depth
    )
    assert abs(matches.mean() - 0.85) < 0.005
    assert abs(matches.all(axis=2).mean() - 0.85**forest.depth) < 0.01
    assert matches.all(axis=2).any(axis=1).all()


def test_intersection_sizes_are_exact():
    texts = [" ".join(words("one", 300)[n : 2 * n]) for n in range(0, 150, 7)]
    counts = compute_intersection_sizes(*compute_shingle_sets(pa.array(texts), 3))
    for (a, left), (b, right) in combinations(enumerate(map(shingles_of, texts)), 2):
        assert counts[a, b] == len(left & right)


def test_connected_components_merge_edges_across_tasks(spark):
    chain = np.arange(150)
    star = np.arange(1001, 1150)
    edges = pa.table({"a": [*chain, *star], "b": [*chain + 1, *[1000] * len(star)]})
    components = dict(
        find_connected_components(
            spark.createDataFrame(edges), links_per_task=100
        ).collect()
    )
    assert sorted(Counter(components.values()).values()) == [150, 151]
    assert components[0] == components[150] != components[1000] == components[1149]
