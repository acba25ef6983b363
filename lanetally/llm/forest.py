"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting MinHash signatures.

Each tree labels a document with its signature, read from a different starting digit. Sorting by
label flattens the tree, so labels with the longest common prefixes are adjacent. Documents that
share the first ``depth`` digits belong to the same *root* (LSH bucket). A small root is a single
*region*; an oversized root is split recursively on longer prefixes until every region fits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetally.llm.tasks import ship_package
from lanetally.llm.texts import is_run_start, get_string_buffers

_BRANCH_DIGITS = 8
_DIGIT_BYTES = 2


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters: number of trees, root prefix length and max documents per region."""

    trees: int
    depth: int
    region_size: int = 64

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-5) -> "Forest":
        """Size a forest so that two documents at exactly ``similarity`` share no root with
        probability at most ``miss_rate``. The miss rate drops steeply for more similar pairs.
        """
        similarity = min(similarity, 0.95)
        depth = max(1, round(math.log(0.3, similarity)))
        return cls(math.ceil(math.log(miss_rate, 1 - similarity**depth)), depth)

    @property
    def digits(self) -> int:
        return self.trees * self.depth

    def regions(self, signatures_df: DataFrame) -> DataFrame:
        """Assign ``doc_id, n_shingles, signature`` rows to a region in each tree.

        Only documents that may have neighbours are returned. ``anchor`` is the smallest id in the
        region, or null for a singleton. ``depth`` is the region's common prefix length beyond an
        oversized root, or null for other roots. ``root`` is set when the region may be only part
        of its root, because the root is oversized or may continue in another batch. Range
        partitioning spreads an oversized root across many tasks.
        """
        tree = F.col("tree")
        start_pos = F.col("tree") * self.depth * _DIGIT_BYTES + 1
        prefix_bytes = self.depth * _DIGIT_BYTES
        branch_bytes = _BRANCH_DIGITS * _DIGIT_BYTES
        n_repeats = 1 + math.ceil(_BRANCH_DIGITS / self.digits)
        labels_df = (
            signatures_df.withColumn("signature", F.concat(*["signature"] * n_repeats))
            .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))))
            .select(
                F.xxhash64(
                    tree, F.substring("signature", start_pos, prefix_bytes)
                ).alias("root"),
                F.substring("signature", start_pos + prefix_bytes, branch_bytes).alias(
                    "branch"
                ),
                "doc_id",
                "n_shingles",
            )
        )
        # Break ties between equal labels by hash, so that each tree yields different neighbours.
        sort_keys = "root", "branch", F.xxhash64("root", "doc_id")
        ship_package(signatures_df.sparkSession)
        return (
            labels_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: map(self._batch_regions, batches),
                "doc_id long, n_shingles long, anchor long, depth long, root long",
            )
        )

    def _batch_regions(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        roots = batch["root"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        digits = (
            get_string_buffers(batch["branch"])[1]
            .view("<u2")
            .reshape(-1, _BRANCH_DIGITS)
        )

        is_region_start = is_run_start(roots)
        starts = np.flatnonzero(is_region_start)
        sizes = np.diff(starts, append=len(roots))
        is_oversized = sizes > self.region_size
        depths = np.zeros(len(roots), np.int64)
        for start, size in zip(starts[is_oversized], sizes[is_oversized]):
            for region_start, region_end, depth in self._descend(
                digits[start : start + size]
            ):
                is_region_start[start + region_start] = True
                depths[start + region_start : start + region_end] = depth
        is_oversized = np.repeat(is_oversized, sizes)
        is_partial = is_oversized | (roots == roots[0]) | (roots == roots[-1])

        starts = np.flatnonzero(is_region_start)
        sizes = np.diff(starts, append=len(roots))
        anchors = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
        is_singleton = np.repeat(sizes == 1, sizes)
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": batch["n_shingles"],
            "anchor": pa.array(anchors, mask=is_singleton),
            "depth": pa.array(depths, mask=~is_oversized),
            "root": pa.array(roots, mask=~is_partial),
        }
        return pa.record_batch(columns).filter(is_partial | ~is_singleton)

    def _descend(self, digits: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, depth)`` for each region of the sorted labels. An oversized range is
        split where adjacent labels have the shortest common prefix, closest to its midpoint.
        """
        prefix_lengths = np.logical_and.accumulate(
            digits[1:] == digits[:-1], axis=1
        ).sum(axis=1)
        stack = [(0, len(digits))]
        while stack:
            start, end = stack.pop()
            depth = prefix_lengths[start : end - 1].min(initial=_BRANCH_DIGITS)
            if end - start <= self.region_size:
                yield start, end, depth
                continue
            split_points = (
                start + 1 + np.flatnonzero(prefix_lengths[start : end - 1] == depth)
            )
            split = split_points[np.abs(2 * split_points - start - end).argmin()]
            stack += [(start, split), (split, end)]
