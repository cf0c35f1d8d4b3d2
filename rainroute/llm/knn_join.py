"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate lifts the vectors onto the unit sphere, where a higher inner product means a shorter distance.
Queries and data are partitioned into cells by nearest pivot. Per-cell statistics bound the search radius around each
pivot, and a data row is replicated only to the query groups whose search radius covers it. Each group is then processed
in tiles of bounded size, and the per-tile top-k results are merged.

Pruning is effective for clustered vectors, but saves nothing for uniformly distributed high-dimensional ones. The
results are exact either way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rainroute.functions.columns import column
from rainroute.llm.batches import list_array, map_batches
from rainroute.llm.tables import (
    literal_table,
    materialise,
    replicate_to_tiles,
    workspace,
)
from rainroute.operators.relational import top_n_per_group

# Distances are square roots of rounded values. Bounds are widened by far more than the resulting floating-point error.
_ROUNDING_TOLERANCE = 1e-5
_SCORES_PER_BATCH = 2**21


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to the integer ``floor(scale * x)``. Null or non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    pivots: int = 256,
    tile_queries: int = 4096,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return the ``k`` data rows with the highest inner product for each query, or all rows if there are fewer.

    The output has ``query_id``, a one-based ``rank``, the data row's id and ``score``. Ties go to the smaller id. The
    score is an exact long if both tables hold integer vectors, and a double otherwise. ``pivots`` is the number of data
    rows sampled as pivots; it and the tile sizes affect performance only.

    Shorter vectors are zero-padded. A row is dropped if its id or vector is null, if a component is null or non-finite,
    or if its squared norm overflows the score type. Each table is deduplicated by id, keeping the lexicographically
    greatest vector. Other columns are ignored. The result is empty if either table is empty.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and the number of pivots must be at least 1")
    spark = data.sparkSession
    inputs = [
        df.select(column(id_column), column(vector_column)).toDF("id", "vector")
        for df in (queries, data)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    numeric_type = "long" if is_integral else "double"
    result_schema = f"query_id {inputs[0].dtypes[0][1]}, id {inputs[1].dtypes[0][1]}, score {numeric_type}"
    with workspace(spark, "knn") as store:
        queries, data = (store(_prepare_vectors(df, numeric_type)) for df in inputs)
        candidates = literal_table(spark, [], result_schema)
        if not queries.isEmpty() and not data.isEmpty():
            space = _Space.around(queries, data, pivots)
            schema = f"id {inputs[0].dtypes[0][1]}, vector array<{numeric_type}>, cell int, distance double"
            assigned = store(
                map_batches(
                    queries.select("id", "vector"), space.locate_queries, schema
                )
            )
            groups = _Groups.of(space, assigned, data, k + skip_own_id, tile_queries)
            schema = f"id {inputs[1].dtypes[0][1]}, vector array<{numeric_type}>, groups array<int>"
            routed = store(
                map_batches(data.select("id", "vector"), groups.route, schema)
            )
            top_k = partial(
                _compute_tile_top_k, k=k, width=space.width, skip_own_id=skip_own_id
            )
            candidates = groups.tiles(assigned, routed, tile_rows).applyInArrow(
                lambda q, d: top_k(q, d), result_schema
            )
        ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
        result = materialise(
            ranked.select("query_id", "position", "id", "score"), "top-k"
        )
    return result.toDF("query_id", "rank", id_column, "score")


@dataclass(frozen=True)
class _Space:
    """The parameters for lifting vectors onto the unit sphere, and the pivots that partition it into cells."""

    width: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def around(cls, queries: DataFrame, data: DataFrame, pivots: int) -> "_Space":
        width = (
            queries.select("vector")
            .union(data.select("vector"))
            .agg(F.max(F.size("vector")))
            .first()[0]
        )
        max_norm = math.sqrt(data.agg(F.max("square")).first()[0]) or 1.0
        sample = (
            data.orderBy(F.xxhash64("id"), "id")
            .limit(pivots)
            .select("vector")
            .toArrow()["vector"]
        )
        return cls(
            width,
            max_norm,
            np.unique(
                _lift_to_unit_sphere(_to_matrix(sample, width) / max_norm), axis=0
            ),
        )

    def locate_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign each query to its nearest pivot.

        A query's norm does not affect its ranking, so it is normalised to unit length, with 0 as the extra coordinate.
        """
        for batch in self.portions(batches):
            vectors = _to_matrix(batch["vector"], self.width + 1).astype(float)
            for norm_order in (np.inf, 2):
                norms = np.linalg.norm(vectors, norm_order, axis=1, keepdims=True)
                vectors /= np.where(norms > 0, norms, 1)
            assignments = _assign_nearest_pivot(_pivot_distances(vectors, self.pivots))
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"], **assignments}
            )

    def locate_data(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in self.portions(batches):
            yield pa.record_batch(_assign_nearest_pivot(self.data_distances(batch)))

    def data_distances(self, batch: pa.RecordBatch) -> np.ndarray:
        return _pivot_distances(
            _lift_to_unit_sphere(
                _to_matrix(batch["vector"], self.width) / self.longest
            ),
            self.pivots,
        )

    def portions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_SCORES_PER_BATCH // len(self.pivots), 1)
        return (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_size)
        )


@dataclass(frozen=True)
class _Groups:
    """Groups of neighbouring query cells. An oversized cell forms its own group, split into several ``parts``."""

    space: _Space
    reach: np.ndarray
    cells: list[list[int]]
    parts: list[int]

    @classmethod
    def of(
        cls,
        space: _Space,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        tile_queries: int,
    ) -> "_Groups":
        """Build the groups on the driver, collecting one summary row per query cell and ``k`` rows per data cell."""
        cell_stats = (
            queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        )
        data_cells = map_batches(
            data.select("vector"), space.locate_data, "cell int, distance double"
        )
        nearest = top_n_per_group(data_cells, ["cell"], ["distance"], k).toArrow()
        pivot_distances = _pivot_distances(space.pivots, space.pivots)
        search_radii = np.full(len(pivot_distances), -np.inf)
        for cell, _, radius in cell_stats:
            # At least k rows lie within ``kth_bound`` of the pivot, so within ``kth_bound + radius`` of its queries.
            bounds = np.sort(
                pivot_distances[cell, nearest["cell"].to_numpy()]
                + nearest["distance"].to_numpy()
            )
            kth_bound = bounds[k - 1] if len(bounds) >= k else np.inf
            search_radii[cell] = kth_bound + 2 * radius + _ROUNDING_TOLERANCE
        unassigned = {cell: size for cell, size, _ in sorted(cell_stats)}
        cells, parts = [], []
        while unassigned:
            members, size = [], 0
            for cell in sorted(
                unassigned, key=pivot_distances[next(iter(unassigned))].__getitem__
            ):
                if members and size + unassigned[cell] > tile_queries:
                    break
                members.append(cell)
                size += unassigned.pop(cell)
            cells.append(members)
            parts.append(math.ceil(size / tile_queries))
        return cls(space, search_radii, cells, parts)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tag each data row with the ids of the groups whose search radius covers it, dropping unmatched rows."""
        for batch in self.space.portions(batches):
            in_radius = self.space.data_distances(batch) <= self.reach
            group_mask = np.column_stack(
                [in_radius[:, members].any(axis=1) for members in self.cells]
            )
            group_ids = list_array(
                np.nonzero(group_mask)[1].astype(np.int32), group_mask.sum(axis=1)
            )
            yield batch.append_column("groups", group_ids).filter(
                group_mask.any(axis=1)
            )

    def tiles(self, queries: DataFrame, routed: DataFrame, tile_rows: int):
        """Cogroup each part of a group's queries with each block of that group's data."""
        spark = queries.sparkSession
        data_rows = routed.select("id", "vector", F.explode("groups").alias("group"))
        records = [
            {
                "group": group,
                "cells": self.cells[group],
                "parts": self.parts[group],
                "blocks": -(-count // tile_rows),
            }
            for group, count in data_rows.groupBy("group").count().collect()
        ]
        layout = literal_table(
            spark, records, "group int, cells array<int>, parts long, blocks long"
        )
        query_rows = queries.join(
            F.broadcast(layout.withColumn("cell", F.explode("cells"))), "cell"
        )

        def group_by_tile(df: DataFrame, split_axis: str, replicate_axis: str):
            replicated = replicate_to_tiles(df, "id", split_axis, replicate_axis)
            return replicated.select("group", "part", "block", "id", "vector").groupBy(
                "group", "part", "block"
            )

        return group_by_tile(query_rows, "part", "block").cogroup(
            group_by_tile(data_rows.join(F.broadcast(layout), "group"), "block", "part")
        )


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    typed = df.select("id", F.col("vector").cast(f"array<{numeric_type}>"))
    valid = typed.filter(
        F.col("id").isNotNull()
        & (squared_norm < (2.0**63 if numeric_type == "long" else math.inf))
    )
    return (
        valid.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("square", squared_norm)
    )


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, width: int, skip_own_id: bool
) -> pa.Table:
    data = data.sort_by("id")
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(data["vector"], width)
    score_dtype = left.dtype
    # Doubles multiply much faster than longs, and are exact as long as all sums stay below 2 ** 53.
    if (
        float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    query_idx = [np.empty(0, int)]
    data_idx = [np.empty(0, int)]
    scores = [np.empty(0, score_dtype)]
    batch_size = max(_SCORES_PER_BATCH // max(len(right), 1), 1)
    for start in range(0, len(left) if len(right) else 0, batch_size):
        products = left[start : start + batch_size] @ right.T
        rows, cols = np.nonzero(_top_k_mask(products, min(k + skip_own_id, len(right))))
        query_idx.append(rows + start)
        data_idx.append(cols)
        scores.append(products[rows, cols].astype(score_dtype))
    query_ids = queries["id"].take(np.concatenate(query_idx))
    data_ids = data["id"].take(np.concatenate(data_idx))
    candidates = pa.table(
        {"query_id": query_ids, "id": data_ids, "score": np.concatenate(scores)}
    )
    return (
        candidates.filter(pc.not_equal(query_ids, data_ids))
        if skip_own_id
        else candidates
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_nearest_pivot(distances: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "cell": distances.argmin(axis=1).astype(np.int32),
        "distance": distances.min(axis=1),
    }
