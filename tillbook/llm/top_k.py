"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

The inner product is not a metric, so distances are computed on *lifted* vectors: an extra dimension gives every data
vector the maximum norm, and queries are scaled to that norm. The nearest lifted vector is then the one with the
highest inner product. Scores are computed on the original integer vectors.

1. Sample pivots from the data, and assign every query and vector to the cell of its nearest pivot.
2. Compute each cell's size, radius and smallest pivot distances. From these statistics alone, the triangle
   inequality gives an upper bound on the distance to the k-th neighbour of any query in a cell.
3. Group neighbouring query cells, and replicate each vector only to the groups whose bound it can satisfy.
4. Split groups into tiles of bounded size, regardless of cell skew. Each tile is one matrix multiplication.

Only pivots and cell statistics are collected to the driver, and ``max_pivots`` bounds their size. On unclustered
data the bounds prune little, and the join degrades to a full scan of the vectors for each block of queries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from tillbook.llm.staging import stage

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score long"
_ROW_BATCH_SIZE = 256

# Lifted vectors have unit norm. This tolerance absorbs floating-point error so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each ``embedding`` with only finite values."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def _clean_vectors(df: DataFrame) -> DataFrame:
    valid = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


class _VectorBounds(NamedTuple):
    """The maximum dimension (``width``) and maximum L2 norm (``longest``) across all vectors."""

    width: int
    longest: float

    def lift(self, vectors: pa.ListArray, are_queries: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.width).astype(float)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        return (
            np.hstack([points, np.sqrt(np.maximum(self.longest**2 - norms**2, 0))])
            / self.longest
        )


def _compute_vector_bounds(df: DataFrame) -> _VectorBounds:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    width, max_squared_norm = df.agg(
        F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    if max_squared_norm >= 2.0**63:
        raise OverflowError(
            "Inner products of these vectors may not fit in 64 bits. Quantize with a smaller scale."
        )
    return _VectorBounds(width, max(math.sqrt(max_squared_norm), 1.0))


def _assign_cells(
    df: DataFrame, bounds: _VectorBounds, pivots: np.ndarray, are_queries: bool
) -> DataFrame:
    """Add each row's ``cell`` and its ``distance`` from that cell's pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4 * _ROW_BATCH_SIZE):
                chunk = batch.slice(start, 4 * _ROW_BATCH_SIZE)
                distances = _pairwise_distances(
                    bounds.lift(chunk["vector"], are_queries), pivots
                )
                assigned = chunk.append_column(
                    "cell", pa.array(distances.argmin(axis=1))
                )
                yield assigned.append_column(
                    "distance", pa.array(distances.min(axis=1))
                )

    return stage(
        df.mapInArrow(
            assign_batches,
            "vec_id long, vector array<long>, cell long, distance double",
        )
    )


def _compute_cell_stats(df: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, size, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return sizes, radii


def _min_pivot_distances(
    data: DataFrame, pivot_distances: np.ndarray, query_radii: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on a neighbour's distance from its own pivot, for each (query cell, data cell) pair."""
    # Take k + 1 rows per cell, since one of them may be the query itself.
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance", rank.alias("rank"))
        .filter(F.col("rank") <= k + 1)
        .toArrow()
    )
    if len(nearest) <= k:
        return np.full(pivot_distances.shape, -np.inf)
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    upper_bounds = query_radii + [
        np.partition(row[cells] + distances, k)[k] for row in pivot_distances
    ]
    return pivot_distances - (query_radii + upper_bounds)[:, None] - _DISTANCE_TOLERANCE


def _nearest_neighbour_order(
    pivot_distances: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Order cells greedily so that each is followed by its nearest unvisited neighbour."""
    order, remaining = [cells[0]], cells[1:]
    while len(remaining):
        nearest = pivot_distances[order[-1], remaining].argmin()
        order.append(remaining[nearest])
        remaining = np.delete(remaining, nearest)
    return np.array(order)


class _CellGroups(NamedTuple):
    """The group id of each query cell, plus each group's per-data-cell distance bounds and query/data block counts."""

    of_cell: np.ndarray
    needed_from: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray


def _group_cells(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int, block_rows: int
) -> _CellGroups:
    pivot_distances = _pairwise_distances(pivots, pivots)
    n_queries, query_radii = _compute_cell_stats(queries, len(pivots))
    n_vectors, data_radii = _compute_cell_stats(data, len(pivots))

    order = _nearest_neighbour_order(pivot_distances, np.flatnonzero(n_queries))
    starts = run_starts(lengths_to_offsets(n_queries[order])[:-1] // block_rows)
    cell_to_group = np.zeros(len(pivots), np.int64)
    cell_to_group[order] = segment_ids(np.diff(starts, append=len(order)))
    lower_bounds = np.minimum.reduceat(
        _min_pivot_distances(data, pivot_distances, query_radii, k)[order], starts
    )

    def count_blocks(n_rows: np.ndarray) -> np.ndarray:
        return np.maximum(np.rint(n_rows / block_rows), 1).astype(np.int64)

    group_sizes = (
        np.add.reduceat(n_queries[order], starts),
        (lower_bounds <= data_radii) @ n_vectors,
    )
    return _CellGroups(cell_to_group, lower_bounds, *map(count_blocks, group_sizes))


def _replicate_to_tiles(
    df: DataFrame, groups: _CellGroups, are_queries: bool
) -> DataFrame:
    """Replicate each row to its tiles: in each of its groups, pair its block with every block of the other side."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4 * _ROW_BATCH_SIZE):
                chunk = batch.slice(start, 4 * _ROW_BATCH_SIZE)
                cells = chunk["cell"].to_numpy()
                if are_queries:
                    group_mask = groups.of_cell[cells, None] == np.arange(
                        len(groups.needed_from)
                    )
                else:
                    group_mask = (
                        groups.needed_from.T[cells]
                        <= chunk["distance"].to_numpy()[:, None]
                    )
                group_ids = np.nonzero(group_mask)[1]
                fields = [
                    group_ids,
                    groups.query_blocks[group_ids],
                    groups.data_blocks[group_ids],
                ]
                targets = pa.StructArray.from_arrays(
                    fields, ["group", "query_block", "data_block"]
                )
                targets_per_row = pa.ListArray.from_arrays(
                    lengths_to_offsets(group_mask.sum(axis=1)), targets
                )
                yield chunk.select(["vec_id", "vector"]).append_column(
                    "targets", targets_per_row
                )

    schema = "vec_id long, vector array<long>, targets array<struct<group long, query_block long, data_block long>>"
    block_col, other_block_col = (
        ("query_block", "data_block") if are_queries else ("data_block", "query_block")
    )
    return (
        df.mapInArrow(route_batches, schema)
        .select("vec_id", "vector", F.inline("targets"))
        .withColumn(block_col, F.pmod(F.xxhash64("vec_id"), block_col))
        .withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )
    )


def _top_k_per_tile(
    queries: DataFrame, data: DataFrame, bounds: _VectorBounds, k: int
) -> DataFrame:
    # Use float64 when it represents the sums exactly, since it multiplies much faster than int64.
    dtype = np.float64 if bounds.longest**2 < 2.0**52 else np.int64

    def score_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        data_table = data_table.sort_by("vec_id")
        data_ids = data_table["vec_id"].to_numpy()
        query_ids = query_table["vec_id"].to_numpy()
        data_matrix, query_matrix = (
            _to_matrix(side["vector"].combine_chunks(), bounds.width).astype(dtype)
            for side in (data_table, query_table)
        )
        n_candidates = min(k + 1, len(data_ids))
        results = [np.zeros((3, 0), np.int64)]
        for start in range(
            0, len(query_matrix) if n_candidates else 0, _ROW_BATCH_SIZE
        ):
            scores = query_matrix[start : start + _ROW_BATCH_SIZE] @ data_matrix.T
            cutoff = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates, None]
            above_cutoff = scores > cutoff
            tied = scores == cutoff
            max_ties = n_candidates - above_cutoff.sum(axis=1, keepdims=True)
            row, column = np.nonzero(
                above_cutoff | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
            )
            results.append(
                np.stack(
                    [
                        query_ids[start + row],
                        data_ids[column],
                        scores[row, column].astype(np.int64),
                    ]
                )
            )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    tile_keys = ["group", "query_block", "data_block"]
    tiles = queries.groupBy(*tile_keys).cogroup(data.groupBy(*tile_keys))
    return tiles.applyInArrow(score_tile, "query_id long, vec_id long, score long")


def tile_join_inputs(
    queries: DataFrame, data: DataFrame, k: int, max_pivots: int, block_rows: int
) -> tuple[DataFrame, DataFrame, _VectorBounds]:
    """Return both inputs with each row replicated to its tiles, plus the vector bounds. Inputs must be non-empty."""
    bounds = _compute_vector_bounds(data.unionByName(queries))
    n_pivots = min(math.isqrt(data.count()), max_pivots)
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toArrow()
    pivots = np.unique(
        bounds.lift(sample["vector"].combine_chunks(), are_queries=False), axis=0
    )

    queries = _assign_cells(queries, bounds, pivots, True)
    data = _assign_cells(data, bounds, pivots, False)
    groups = _group_cells(queries, data, pivots, k, block_rows)
    return (
        _replicate_to_tiles(queries, groups, True),
        _replicate_to_tiles(data, groups, False),
        bounds,
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    max_pivots: int = 1024,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A vector with the same id as the query is excluded. Ranks
    start at 1, and ties are broken by ascending id. A tile has about ``block_rows`` rows from each side.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Rows are deduplicated by id, keeping the maximum vector. Other columns are ignored, and the result is empty if
    either input is empty. Raises ``OverflowError`` if vector norms are too large for 64-bit scores.
    """
    queries = stage(_clean_vectors(queries))
    data = stage(_clean_vectors(vectors))
    if queries.isEmpty() or data.isEmpty():
        return queries.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
    candidates = _top_k_per_tile(
        *tile_join_inputs(queries, data, k, max_pivots, block_rows), k
    ).filter("query_id != vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
