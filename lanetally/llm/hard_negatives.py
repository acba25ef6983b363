"""Hard negative mining: (anchor, positive, negative) triplets for training retrieval models.

Vectors are quantized and stored once, with their norms and their angles to a few reference
vectors; the nearest reference defines a vector's cell. Anchors are scored against candidate rows
in tiles of bounded size, starting with same-label rows to find the positives. For the negatives,
score bounds derived from the angles prune the search twice: an anchor is routed only to cells
whose bounds overlap one of its score windows, and within a tile only rows with overlapping bounds
are scored. The result is exact for any choice of references.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanetally.functions.text import lookup_in_map
from lanetally.llm.angles import (
    HIGHEST,
    MAX_NORM,
    LOWEST,
    ROWS_PER_STRIP,
    NormsAndAngles,
    IndexedVectors,
    ScoreWindowTopK,
    compute_reference_angles,
    fit_reference_vectors,
    within_reach,
)
from lanetally.llm.tasks import ship_package
from lanetally.llm.texts import get_list_buffers, lengths_to_offsets, get_string_buffers
from lanetally.operators.rows import (
    first_per_key,
    empty_dataframe,
    with_column_evaluated_once,
)
from lanetally.operators.selection import all_not_null
from lanetally.scratch import materialize

log = logging.getLogger(__name__)

_FOUND = "anchor_id long, window int, window_id long, window_score long, found_id long, score long"
_INDEXED = "vector binary, norm double, angles binary, cell int"
_TILE = ("pool", "row_part", "anchor_part")
_LABEL_POOLS = 256
_ANCHORS_AT_ONCE = 2048


@dataclass(frozen=True)
class _VectorCodec:
    """Binary vector layout: ``width`` integers of the narrowest dtype that fits the values."""

    width: int
    kind: np.dtype

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _pad_lists(vectors, self.width, 0).astype(self.kind)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    n_references: int = 16,
    sample_rows: int = 4096,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """For each (anchor, positive) pair, find the negatives that score just below the positive.

    ``embeddings`` has a bigint ``vec_id``, an ``embedding`` and a ``label``. Each component x is
    quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor. An
    anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    is paired with the top ``n_negatives`` rows with a different label whose score is within
    ``percent_range`` (inclusive) of the positive's. The output columns are ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Ties
    are broken by the smaller id.

    Rows are dropped if the id, label or vector is null, or if a component is null or non-finite.
    Rows whose score with themselves would overflow a bigint are dropped with a warning. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the first
    by label and vector. Other columns are used only by ``is_anchor``. Empty input returns no rows.

    The references are fitted on at most ``sample_rows`` vectors. They and ``tile_bytes``, the size
    of each side of a tile, affect only performance, never the result.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = _quantize_embeddings(embeddings, is_anchor, scale)
    index_df, packing = _build_angle_index(rows, n_references, sample_rows)
    tile_rows = max(
        1, tile_bytes // (packing.width * packing.kind.itemsize + 4 * n_references)
    )

    def find_top_k(
        anchors: DataFrame, pool: Column, count: int, ranges, admits
    ) -> DataFrame:
        search = partial(_search_tile, packing, count, ranges, admits)
        matches_df = _in_tiles(
            index_df.withColumn("pool", pool), anchors, tile_rows, search
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            F.desc("score"), "found_id"
        )
        return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )

    anchors = index_df.filter("is_anchor")
    label_bucket = F.pmod(F.hash("label"), F.lit(_LABEL_POOLS))
    queries_df = anchors.withColumn("pool", label_bucket)
    positives_df = find_top_k(
        queries_df, label_bucket, n_positives, _unbounded_score_windows, _is_positive
    )
    positive_list = F.sort_array(F.collect_list(F.struct("found_id", "score")))
    positives_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        positive_list["found_id"].alias("positive_ids"),
        positive_list["score"].alias("positive_scores"),
    )
    negative_windows = partial(_positive_relative_windows, n_positives, percent_range)
    queries_df = _route_anchors_to_cells(
        anchors.join(positives_df, "vec_id"),
        _collect_cell_bounds(index_df),
        negative_windows,
    )
    return find_top_k(
        queries_df, F.col("cell"), n_negatives, negative_windows, _is_negative
    ).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("window_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Keep rows with a finite ``norm`` and add a quantized ``vector``, null if it could overflow."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = embeddings.filter(all_not_null("vec_id", "label", "embedding")).select(
        F.col("vec_id").cast("long"),
        "label",
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        scaled.alias("scaled"),
    )
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    # Spark sorts NaN above infinity, and a null component makes the norm null.
    finite_df = with_column_evaluated_once(rows, "norm", F.sqrt(squared_norm)).filter(
        F.col("norm") < math.inf
    )
    vector = F.when(
        F.col("norm") < MAX_NORM, F.transform("scaled", lambda x: F.floor(x))
    )
    return finite_df.withColumn("vector", vector).drop("scaled")


def _build_angle_index(
    rows: DataFrame, n_references: int, sample_rows: int
) -> tuple[DataFrame, _VectorCodec]:
    """Materialize the deduplicated, packed vectors with their norms and reference angles."""
    is_in_range = F.col("norm") < MAX_NORM
    n_rows, n_overflowing, width, max_norm = rows.agg(
        F.count_if(is_in_range),
        F.count_if(~is_in_range),
        F.max(F.array_size("vector")),
        F.max(F.when(is_in_range, F.col("norm"))),
    ).first()
    if n_overflowing:
        log.warning(
            "Leaving out %d vectors whose scores would not fit a bigint", n_overflowing
        )
    packing = _VectorCodec(
        max(width or 0, 1), np.min_scalar_type(-math.ceil(max_norm or 0) - 2)
    )

    rows = rows.filter(is_in_range).drop("norm")
    id_hash = F.xxhash64("vec_id")
    sample_df = (
        rows.filter(F.pmod(id_hash, F.lit(n_rows // sample_rows + 1)) == 0)
        .orderBy(id_hash)
        .limit(sample_rows)
    )
    sample = packing.matrix(
        sample_df.select("vector").toArrow()["vector"].combine_chunks()
    )
    packed_df = rows.mapInArrow(
        partial(_append_angles, packing, fit_reference_vectors(sample, n_references)),
        f"{rows.drop('vector').schema.toDDL()}, {_INDEXED}",
    )
    return (
        materialize(
            first_per_key(packed_df, ["vec_id"], ["label", "vector", "is_anchor"])
        ),
        packing,
    )


def _append_angles(
    packing: _VectorCodec, references: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components = packing.matrix(batch["vector"])
        angles = compute_reference_angles(references, components)
        yield (
            batch.drop_columns("vector")
            .append_column("vector", _matrix_to_binary(components))
            .append_column(
                "norm", pa.array(np.linalg.norm(components.astype(np.float64), axis=1))
            )
            .append_column("angles", _matrix_to_binary(angles))
            .append_column("cell", pa.array(angles.argmin(axis=1), pa.int32()))
        )


def _collect_cell_bounds(index_df: DataFrame) -> dict[int, NormsAndAngles]:
    """Collect each cell's min and max norm and angles: only O(n_references^2) values in total."""
    angles_df = index_df.select("cell", "norm", "angles")
    bounds_df = angles_df.mapInArrow(
        _compute_partial_cell_bounds, "cell int, place int, least double, most double"
    )
    cell_bounds = {}
    for cell, _, *min_max in sorted(
        bounds_df.groupBy("cell", "place").agg(F.min("least"), F.max("most")).collect()
    ):
        cell_bounds.setdefault(cell, []).append(min_max)
    return {
        cell: NormsAndAngles(np.array(norms), np.array(angles, np.float32).T)
        for cell, (norms, *angles) in cell_bounds.items()
    }


def _compute_partial_cell_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        values = np.column_stack(_read_norms_and_angles(batch))
        positions = np.arange(values.shape[1], dtype=np.int32)
        for cell in np.unique(cells):
            cell_values = values[cells == cell]
            columns = [
                np.full_like(positions, cell),
                positions,
                cell_values.min(axis=0),
                cell_values.max(axis=0),
            ]
            yield pa.record_batch(columns, ["cell", "place", "least", "most"])


def _route_anchors_to_cells(
    anchors: DataFrame, cell_bounds: dict[int, NormsAndAngles], ranges: Callable
) -> DataFrame:
    """Explode each anchor into one row per cell (``pool``) that may score in one of its windows."""

    def append_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.array(list(cell_bounds), np.int32)
        for batch in batches:
            overlaps = partial(
                within_reach,
                _read_norms_and_angles(batch),
                *ranges(pa.table(batch))[-2:],
            )
            is_candidate = np.column_stack(
                [overlaps(bounds).any(axis=1) for bounds in cell_bounds.values()]
            )
            cell_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)),
                cells[is_candidate.nonzero()[1]],
            )
            yield batch.append_column("cells", cell_lists)

    routed_df = anchors.mapInArrow(
        append_candidate_cells, f"{anchors.schema.toDDL()}, cells array<int>"
    )
    return materialize(routed_df).withColumn("pool", F.explode("cells")).drop("cells")


def _read_norms_and_angles(batch: pa.RecordBatch) -> NormsAndAngles:
    return NormsAndAngles(
        batch["norm"].to_numpy(), _binary_to_matrix(batch["angles"], np.float32)
    )


def _in_tiles(
    rows: DataFrame, anchors: DataFrame, tile_rows: int, search: Callable
) -> DataFrame:
    """Run ``search`` on tiles that cover each (anchor, row) pair within a ``pool`` exactly once.

    Both sides are hash-partitioned by id according to pool size, so a skewed label or vector
    produces more tiles rather than larger ones. Small inputs are split further to use all cores.
    """
    spark = rows.sparkSession
    pool_sizes = (
        rows.groupBy("pool")
        .count()
        .join(anchors.groupBy("pool").count(), "pool")
        .collect()
    )
    if not pool_sizes:
        return empty_dataframe(spark, _FOUND)
    rows_per_core = (
        sum(n_rows for _, n_rows, _ in pool_sizes)
        / spark.sparkContext.defaultParallelism
    )
    rows_per_part = min(tile_rows, max(ROWS_PER_STRIP, rows_per_core / 2))
    n_parts = {
        "row_part": {
            pool: math.ceil(n_rows / rows_per_part) for pool, n_rows, _ in pool_sizes
        },
        "anchor_part": {
            pool: math.ceil(n_anchors / tile_rows) for pool, _, n_anchors in pool_sizes
        },
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        n_buckets, n_replicas = (
            lookup_in_map(F.col("pool"), n_parts[name])
            for name in (hash_col, replica_col)
        )
        df = df.withColumn(
            hash_col, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        ).groupBy(*_TILE)

    # Both sides derive from the index, so assign fresh column ids to avoid self-join ambiguity.
    grouped_anchors = group_by_tile(
        anchors.toDF(*anchors.columns), "anchor_part", "row_part"
    )
    return grouped_anchors.cogroup(
        group_by_tile(rows, "row_part", "anchor_part")
    ).applyInArrow(search, _FOUND)


def _search_tile(
    packing: _VectorCodec, count: int, ranges, admits, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    """Return the top ``count`` rows in a tile for each score window of each anchor."""
    column_names = ["vec_id", "label", "vector", "norm", "angles"]
    combined = pa.concat_tables(
        [anchors.select(column_names), rows.select(column_names)],
        promote_options="default",
    )
    ids, labels, vectors, norms, angles = (
        column.combine_chunks() for column in combined.columns
    )
    combined = IndexedVectors(
        ids.to_numpy(),
        labels.dictionary_encode().indices.to_numpy(),
        _binary_to_matrix(vectors, packing.kind),
        norms.to_numpy(),
        _binary_to_matrix(angles, np.float32),
    )
    strips = list(combined[len(anchors) :].strips())
    results = []
    for start in range(0, max(len(anchors), 1), _ANCHORS_AT_ONCE):
        anchor_batch = anchors.slice(start, _ANCHORS_AT_ONCE)
        window_ids, window_scores, low, high = ranges(anchor_batch)
        top_k = ScoreWindowTopK(
            combined[start : start + len(anchor_batch)], low, high, count
        )
        top_k.fill(strips, admits)
        anchor_idx, window_idx, _ = match_indices = np.nonzero(top_k.scores > LOWEST)
        columns = {
            "anchor_id": top_k.anchors.ids[anchor_idx],
            "window": window_idx.astype(np.int32),
            "window_id": window_ids[anchor_idx, window_idx],
            "window_score": window_scores[anchor_idx, window_idx],
            "found_id": top_k.ids[match_indices],
            "score": top_k.scores[match_indices],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _unbounded_score_windows(anchors: pa.Table) -> tuple[np.ndarray, ...]:
    """Return one unbounded window per anchor, as ``(window_ids, window_scores, low, high)``."""
    return tuple(np.full((len(anchors), 1), value) for value in (0, 0, LOWEST, HIGHEST))


def _positive_relative_windows(
    n_positives: int, percent_range: tuple[int, int], anchors: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return one score window per positive, padded to ``n_positives`` with empty windows."""
    ids, scores = (
        _pad_lists(anchors[name].combine_chunks(), n_positives, LOWEST)
        for name in ("positive_ids", "positive_scores")
    )
    min_pct, max_pct = percent_range
    quotient, remainder = np.divmod(scores, 100)
    low = min_pct * quotient - (-min_pct * remainder) // 100
    high = max_pct * quotient + max_pct * remainder // 100
    return ids, scores, np.where(scores > LOWEST, low, HIGHEST), high


def _is_positive(anchors: IndexedVectors, rows: IndexedVectors) -> np.ndarray:
    return (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)


def _is_negative(anchors: IndexedVectors, rows: IndexedVectors) -> np.ndarray:
    return anchors.labels[:, None] != rows.labels


def _pad_lists(lists: pa.Array, width: int, fill_value: int) -> np.ndarray:
    offsets, values = get_list_buffers(lists)
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _binary_to_matrix(rows: pa.Array, kind: np.dtype) -> np.ndarray:
    return get_string_buffers(rows)[1].view(kind).reshape(len(rows), -1)
