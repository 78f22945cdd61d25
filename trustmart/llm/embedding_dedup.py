"""Find near-duplicate vectors with an exact range join on angular distance.

Sampled pivots partition each label's vectors into cells, which are joined independently. By the triangle inequality,
a vector can match in another cell only if that cell's pivot is at most twice the radius farther away than its own, so
it probes only those cells. Vectors within half the radius of a pivot form its core. They are guaranteed to match each
other and need no comparison, so a dense cluster of any size takes linear time.

Cells are grouped into buckets (the ``district`` column) for the shuffle. A vector is sent once to each bucket it
probes, with a bitmask of the cells to probe there. Exact duplicates are collapsed before the join, and large buckets
are joined in tiles. Tasks return match counts and spanning edges instead of all matching pairs.

Pruning efficiency depends on the data: uniformly distributed high-dimensional vectors probe most cells.

A vector has no matches if it is null, empty or zero, has a null or non-finite element, or has a null label. Vectors of
different dimensions are not compared. Duplicate rows are separate vectors that match each other, and null ids are
ignored when choosing a component id. Empty input gives empty output. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import from_lists, lengths_to_offsets, to_list_array
from trustmart.llm.components import components, component_labels
from trustmart.llm.tasks import group_by_shard, distribute_library, stored
from trustmart.llm.tiles import compare_in_tiles
from trustmart.operators.joins import lookup_join

MAX_PIVOT_ELEMENTS = 4_000_000
MAX_TILE_ELEMENTS = 2_000_000
CELLS_PER_BUCKET = 32

# Every bound allows this much slack, which is well above the floating-point error of a computed angle.
_TOLERANCE = 1e-6
_ANGLE_BATCH_SIZE = 1 << 21


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_space(points: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    spaces = points["space"].dictionary_encode()
    for code, rows in group_by_shard(spaces.indices.to_numpy()):
        yield spaces.dictionary[code].as_py(), points.take(rows)


def _choose_pivots(
    points: DataFrame, threshold: float, cell_size: int
) -> dict[str, np.ndarray]:
    """Sample one pivot per ``cell_size`` points, capped at ``MAX_PIVOT_ELEMENTS`` vector elements in total.

    Candidates within the radius of an earlier candidate are dropped.
    """
    count, max_dim = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample_size = min(
        math.ceil(count / cell_size), MAX_PIVOT_ELEMENTS // (max_dim or 1)
    )
    sample_hash = F.xxhash64("space", "vector")
    sample = (
        points.filter(F.pmod(sample_hash, F.lit(max(count, 1))) < 2 * sample_size)
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
    )
    pivots = {}
    for batch in sample.combine_chunks().to_batches():
        for space, candidates in _group_by_space(batch):
            unit_vectors = _normalize_vectors(candidates["vector"])
            keep_mask = [
                not (unit_vectors[:row] @ vector >= threshold).any()
                for row, vector in enumerate(unit_vectors)
            ]
            pivots[space] = unit_vectors[keep_mask]
    return pivots


def _bucket_cell_masks(probe_mask: np.ndarray) -> list[pa.Array]:
    """Convert a vector-by-cell boolean mask to the buckets each vector probes and a cell bitmask for each bucket."""
    cells = np.arange(probe_mask.shape[1])
    bitmasks = np.add.reduceat(
        probe_mask << cells % CELLS_PER_BUCKET, cells[::CELLS_PER_BUCKET], axis=1
    )
    offsets = lengths_to_offsets(np.count_nonzero(bitmasks, axis=1))
    return [
        to_list_array(np.nonzero(bitmasks)[1], offsets),
        to_list_array(bitmasks[bitmasks != 0], offsets),
    ]


def _assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray | None, radius: float
) -> list[pa.Array]:
    """Return each vector's home cell, whether that is a core cell, and the buckets and cells to probe.

    Each pivot has an outer cell and a core cell, and all outer cells are numbered first. In a matching pair, only the
    vector with the lower home cell needs to probe the other's cell, so core vectors never probe outer cells. A space
    without pivots is a single outer cell.
    """
    count = len(unit_vectors)
    angles = (
        np.full((count, 1), 2 * math.pi)
        if pivots is None
        else np.arccos(np.clip(unit_vectors @ pivots.T, -1, 1))
    )
    min_angle = angles.min(axis=1)
    is_core = min_angle <= radius / 2 - _TOLERANCE
    home_cell = angles.argmin(axis=1) + is_core * angles.shape[1]
    in_range = np.hstack(
        [
            angles <= min_angle[:, None] + 2 * radius + _TOLERANCE,
            angles <= 1.5 * radius + _TOLERANCE,
        ]
    )
    probe_mask = in_range & (
        np.arange(in_range.shape[1]) >= (home_cell + is_core)[:, None]
    )
    return [pa.array(home_cell), pa.array(is_core), *_bucket_cell_masks(probe_mask)]


def _place(points: DataFrame, threshold: float, cell_size: int) -> DataFrame:
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(
        _choose_pivots(points, threshold, cell_size)
    )
    cell_fields = {
        "home": "long",
        "is_core": "boolean",
        "districts": "array<long>",
        "cells": "array<long>",
    }

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, members in _group_by_space(batch):
                pivots = broadcast_pivots.value.get(space)
                chunk_size = (
                    len(members)
                    if pivots is None
                    else max(1, _ANGLE_BATCH_SIZE // len(pivots))
                )
                for chunk in (
                    members[start : start + chunk_size]
                    for start in range(0, len(members), chunk_size)
                ):
                    cells = _assign_cells(
                        _normalize_vectors(chunk["vector"]),
                        pivots,
                        math.acos(threshold),
                    )
                    yield pa.record_batch(
                        [*chunk.columns, *cells], [*chunk.schema.names, *cell_fields]
                    )

    return points.mapInArrow(
        add_cell_columns,
        ", ".join(
            f"{name} {dtype}" for name, dtype in [*points.dtypes, *cell_fields.items()]
        ),
    )


def _join_cells(
    threshold: float, visitors: pa.Table, natives: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching pairs, cell by cell and in bounded chunks.

    ``visitors`` is the probe side of the join, and ``natives`` is the build side, grouped by home cell.
    """
    if not (len(visitors) and len(natives)):
        return
    left = _normalize_vectors(visitors["vector"])
    right = _normalize_vectors(natives["vector"])
    left_points, home_cells, cell_masks = (
        visitors[name].to_numpy() for name in ("point", "home", "cells")
    )
    right_points = natives["point"].to_numpy()
    for cell, columns in group_by_shard(natives["home"].to_numpy()):
        probe_rows = np.flatnonzero(cell_masks >> cell % CELLS_PER_BUCKET & 1)
        cell_vectors = right[columns].T
        chunk_size = max(1, _ANGLE_BATCH_SIZE // len(columns))
        for rows in np.split(
            probe_rows, range(chunk_size, len(probe_rows), chunk_size)
        ):
            match_rows, match_columns = np.nonzero(
                left[rows] @ cell_vectors >= threshold
            )
            left_idx = rows[match_rows]
            right_idx = columns[match_columns]
            # Drop self-matches and mirrored pairs among vectors with the same home cell.
            keep_mask = (home_cells[left_idx] != cell) | (
                left_points[left_idx] < right_points[right_idx]
            )
            yield left_idx[keep_mask], right_idx[keep_mask]


def _join_tile(threshold: float, visitors: pa.Table, natives: pa.Table) -> pa.Table:
    """For each point with matches in the tile, return its local component root and the number of input rows matched."""
    combined = pa.concat_tables([visitors, natives], promote_options="default")
    points, first_rows, node_ids = np.unique(
        combined["point"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_rows]
    roots = np.arange(len(points))
    match_counts = np.zeros_like(points)
    for left_idx, right_idx in _join_cells(threshold, visitors, natives):
        src = node_ids[left_idx]
        dst = node_ids[len(visitors) + right_idx]
        np.add.at(match_counts, src, copies[dst])
        np.add.at(match_counts, dst, copies[src])
        roots = component_labels(len(points), roots[src], roots[dst])[roots]
    return pa.table(
        {"point": points, "root": points[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _similarity_join(
    assigned: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return rows of ``point``, a ``root`` it is connected to, and a partial match count in ``links``."""
    columns = ["space", "point", "copies", "vector", "home"]
    probe_side = assigned.select(
        *columns,
        F.inline(F.arrays_zip("districts", "cells")).alias("district", "cells"),
    )
    build_side = assigned.select(
        *columns, F.expr(f"home div {CELLS_PER_BUCKET}").alias("district")
    )
    row_weight = F.greatest(F.size("vector") / MAX_TILE_ELEMENTS, F.lit(1 / tile_size))
    join_func = partial(_join_tile, threshold)
    schema = "point long, root long, links long"
    matches = compare_in_tiles(
        probe_side,
        build_side,
        ["space", "district"],
        "point",
        row_weight,
        join_func,
        schema,
    )
    core_points = assigned.filter("is_core")
    cores = core_points.groupBy("space", "home").agg(
        F.min("point").alias("root"), F.sum("copies").alias("size")
    )
    return matches.union(
        lookup_join(core_points, cores, ["space", "home"]).selectExpr(
            "point", "root", "size - copies"
        )
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cell_size: int = 500,
    tile_size: int = 20_000,
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least ``threshold``.

    Return one row per vector: its id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.
    """
    distribute_library(vectors.sparkSession)
    vector = F.col(vector_column)
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    space = F.when(
        is_valid,
        F.concat(
            F.size(vector).cast("string"),
            F.lit(":"),
            F.col(label_column).cast("string"),
        ),
    )
    with_row_ids = vectors.select(
        F.col(id_column), space, vector, F.monotonically_increasing_id()
    )
    rows = stored(with_row_ids.toDF("id", "space", "vector", "row"))
    by_vector = rows.filter(F.isnotnull("space")).groupBy("space", "vector")
    points = stored(
        by_vector.agg(F.min("row").alias("point"), F.count("*").alias("copies"))
    )
    matches = stored(
        _similarity_join(
            stored(_place(points, threshold, cell_size)), threshold, tile_size
        )
    )

    match_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    roots = components(matches.select("point", "root")).withColumnRenamed(
        "node", "point"
    )
    clustered = stored(
        lookup_join(
            rows,
            points.join(match_counts, "point", "left").join(roots, "point", "left"),
            ["space", "vector"],
        ).selectExpr(
            "id",
            "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
            "coalesce(component, point, row) AS group",
        )
    )
    component_ids = clustered.groupBy("group").agg(F.min("id").alias("component_id"))
    is_survivor = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return lookup_join(clustered, component_ids, ["group"]).select(
        F.col("id").alias(id_column), "n_links", "component_id", is_survivor
    )
