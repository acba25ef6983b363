"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei, 2011).
A document is split only if it exceeds the maximum sequence length.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.tasks import ship_package
from lanetally.llm.texts import segment_positions
from lanetally.scratch import materialize

_COPIES_PER_ROW = 256
_PLACEMENT_SCHEMA = (
    "doc_id long, copy long, token_start long, n_tokens long, "
    "sequence_id long, sequence_length long, position long"
)


def compute_training_costs(
    lengths: Iterable[int], overhead: int = 64, attention_span: int = 32768
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: a fixed overhead, the tokens themselves,
    and a quadratic attention term that doubles the per-token cost at ``attention_span``.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float],
    end_tokens: int = 1,
    pieces_per_task: int = 50_000,
) -> DataFrame:
    """Pack each document's ``n_tokens`` tokens, followed by ``end_tokens``, into sequences.

    ``costs`` maps each allowed sequence length to its cost. The result has one row per chunk:
    tokens ``token_start`` to ``token_start + n_tokens`` of ``doc_id`` are placed at ``position``
    in sequence ``sequence_id``, whose length is ``sequence_length``. Chunks are hash-partitioned
    into groups of about ``pieces_per_task`` that are packed independently, so the result does not
    depend on the input partitioning.

    A null count is treated as 0, and a document with no tokens at all yields no chunks. Null ids
    are packed like any other. Rows with the same id and count are each packed, numbered by
    ``copy`` from 0. Other columns are ignored, and empty input yields no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one sequence length, and only positive ones")
    size = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)) + end_tokens
    doc_sizes = token_counts.groupBy(
        F.col("doc_id").cast("long"), size.alias("size")
    ).count()
    chunks = _split_into_chunks(materialize(doc_sizes), max(costs))

    n_chunks = chunks.agg(F.sum("copies")).first()[0] or 1
    n_groups = math.ceil(n_chunks / pieces_per_task)
    group_id = F.pmod(
        F.xxhash64("doc_id", "size", "token_start", "copy"), F.lit(n_groups)
    )
    ship_package(token_counts.sparkSession)
    pack_fn = partial(_pack_group, dict(costs), n_groups)
    grouped = chunks.withColumn("group", group_id).groupBy("group")
    return grouped.applyInArrow(lambda table: pack_fn(table), _PLACEMENT_SCHEMA)


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` (sorted descending); return each item's bin and position, and the bin lengths.

    Each item goes into the open bin that it leaves with the least free capacity. If it fits in
    none, a new bin is opened with the length that has the lowest cost per usable token. Finally,
    each bin is shrunk to the cheapest length that fits its contents.
    """
    bin_ids, positions, bin_loads = [], [], []
    free_capacities = []
    bins_by_capacity = defaultdict(list)
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(free_capacities, size)
        if best_fit_index < len(free_capacities):
            capacity = free_capacities[best_fit_index]
            bin_id = bins_by_capacity[capacity].pop()
            if not bins_by_capacity[capacity]:
                del free_capacities[best_fit_index]
        else:
            capacity = _choose_new_bin_length(costs, size, sizes[-1], remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_capacity[capacity - size]:
            insort(free_capacities, capacity - size)
        bins_by_capacity[capacity - size].append(bin_id)

    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bin_lengths = [
        next(length for length in lengths_by_cost if length >= load)
        for load in bin_loads
    ]
    return bin_ids, positions, bin_lengths


def _choose_new_bin_length(
    costs: Mapping[int, float], size: int, min_size: int, remaining_tokens: int
) -> int:
    def cost_per_token(length: int) -> tuple[float, int]:
        usable_tokens = (
            min(length, remaining_tokens) if length - size >= min_size else size
        )
        return costs[length] / usable_tokens, length

    return min((length for length in costs if length >= size), key=cost_per_token)


def _split_into_chunks(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks; a row represents ``copies`` repeats numbered from ``copy``."""

    def explode_range(end_col: str, step: int):
        return F.explode(F.sequence(F.lit(0), F.col(end_col) - 1, F.lit(step)))

    return (
        doc_sizes.filter(F.col("size") > 0)
        .withColumn("token_start", explode_range("size", max_length))
        .withColumn("copy", explode_range("count", _COPIES_PER_ROW))
        .withColumn(
            "n_tokens", F.least(F.col("size") - F.col("token_start"), F.lit(max_length))
        )
        .withColumn(
            "copies", F.least(F.col("count") - F.col("copy"), F.lit(_COPIES_PER_ROW))
        )
        .drop("count")
    )


def _pack_group(costs: dict[int, float], n_groups: int, pieces: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "size", "token_start", "copy")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    copy_counts = pieces["copies"].to_numpy()
    copy_indices = segment_positions(pieces["copy"].to_numpy(), copy_counts)
    pieces = pieces.take(np.repeat(np.arange(len(pieces)), copy_counts))

    bin_ids, positions, bin_lengths = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    return pa.table(
        {
            "doc_id": pieces["doc_id"],
            "copy": copy_indices,
            "token_start": pieces["token_start"],
            "n_tokens": pieces["n_tokens"],
            "sequence_id": bin_ids * n_groups + pieces["group"][0].as_py(),
            "sequence_length": bin_lengths[bin_ids],
            "position": positions,
        }
    )
