"""Compute exact distances between the ground-truth and predicted surfaces of each export.

Nearly every surface voxel is close to the opposite surface, so its nearest neighbour is resolved within its
own block plus a margin. The remaining voxels are resolved by traversing a bounding-box tree, which prunes
all but the few blocks that could contain their nearest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    sqrt,
    struct,
)

from voxelmill.cluster import materialize, salted_join
from voxelmill.functions.geometry import (
    AXES,
    BOX,
    axis_columns,
    explode_axes,
    format_per_axis,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.volumes import bounding_shape, box_slices
from voxelmill.operators.evaluation import EXPORT_KEY
from voxelmill.operators.groups import percentile, with_offsets

SEARCH_BLOCK = (32, 64, 64)
MARGIN = 8
BRANCHING_FACTOR = 4

_CELL_KEY = ("cz", "cy", "cx")
_SURFACE_KEY = (*EXPORT_KEY, "is_true")
_BBOX_COLUMNS = [f"{end}_{axis}" for end in ("min", "max") for axis in AXES]
_MAX_BRUTE_FORCE_PAIRS = 1 << 18


def nearest_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to its nearest target.

    Both inputs are integer arrays of shape (n, 3), each spanning at most one block.
    """
    if len(points) * len(targets) <= _MAX_BRUTE_FORCE_PAIRS:
        p = (points - points[0]).astype(np.float64)
        t = (targets - points[0]).astype(np.float64)
        return (p * p).sum(axis=1) + ((t * t).sum(axis=1) - 2 * p @ t.T).min(axis=1)
    # Separable distance transform: squared distance is a sum over axes, so minimize one axis at a time.
    target_coords, target_indices = zip(
        *(np.unique(axis, return_inverse=True) for axis in targets.T)
    )
    point_coords, point_indices = zip(
        *(np.unique(axis, return_inverse=True) for axis in points.T)
    )
    field = np.full([len(axis) for axis in target_coords], np.inf)
    field[target_indices] = 0
    for target_axis, point_axis in zip(target_coords, point_coords):
        next_field = np.full((*field.shape[1:], len(point_axis)), np.inf)
        for position, layer in zip(target_axis, field):
            np.minimum(
                next_field,
                layer[..., None] + (point_axis - position).astype(np.float64) ** 2,
                out=next_field,
            )
        field = next_field
    return field[point_indices]


def _surface_points(mask: np.ndarray) -> np.ndarray:
    """Return the coordinates of mask voxels with a face neighbour outside the mask, excluding the array border."""
    core = slice(1, -1)
    enclosed = mask[:-2, core, core] & mask[2:, core, core]
    enclosed &= mask[core, :-2, core] & mask[core, 2:, core]
    enclosed &= mask[core, core, :-2] & mask[core, core, 2:]
    return np.argwhere(mask[core, core, core] & ~enclosed) + 1


def _search_block(block, size: np.ndarray) -> Iterator[tuple]:
    low = np.array([block.cz, block.cy, block.cx]) * size
    # Exclude the margin's outermost layer: classifying its voxels as surface requires tiles this block lacks.
    known_low = low - MARGIN + 1
    known_high = low + size + MARGIN - 1
    origin = (np.maximum(known_low, 0) - 1).tolist()
    masks = np.zeros(
        (
            2,
            *np.minimum(
                np.add(bounding_shape(block.tiles, origin), 1), known_high + 1 - origin
            ),
        ),
        bool,
    )
    for tile in block.tiles:
        tile_masks = (tile.seg > 0, (tile.pred > 0) & (tile.seg >= 0))
        masks[box_slices(tile, origin)] = np.reshape(
            tile_masks, (2, tile.dz, tile.dy, tile.dx)
        )
    true_surface, pred_surface = (_surface_points(mask) + origin for mask in masks)

    for is_true, surface, targets in (
        (True, true_surface, pred_surface),
        (False, pred_surface, true_surface),
    ):
        points = surface[((surface >= low) & (surface < low + size)).all(axis=1)]
        if len(points):
            sq_distances = (
                nearest_squared_distances(points, targets)
                if len(targets)
                else np.full(len(points), np.inf)
            )
            boundary_dist = np.minimum(
                known_high - points,
                np.where(known_low > 0, points - known_low + 1, np.inf),
            )
            resolved = sq_distances <= boundary_dist.min(axis=1) ** 2
            histogram = tuple(np.unique(sq_distances[resolved], return_counts=True))
            yield is_true, *points.min(axis=0).tolist(), *points.max(
                axis=0
            ).tolist(), points, points[~resolved], histogram


def _search_blocks(compared_tiles: DataFrame, size: Sequence[int]) -> DataFrame:
    """Run the nearest-neighbour search locally within each block.

    Returns one row per block and surface with its bounding box, its `points`, the unresolved points (`open`)
    and a histogram of the resolved squared distances (`settled`).
    """
    cells_sql = "sequence(int(greatest({a}0 - {margin}, 0) div {size}), int(({a}0 + {margin}) div {size}))"
    foreground_tiles = compared_tiles.filter(
        "array_max(seg) > 0 OR array_max(pred) > 0"
    )
    blocks = (
        explode_axes(
            foreground_tiles, cells_sql, "c{a}", size=size, margin=[MARGIN] * 3
        )
        .groupBy(*EXPORT_KEY, *_CELL_KEY)
        .agg(collect_list(struct(*BOX, "seg", "pred")).alias("tiles"))
    )
    schema = f"""is_true boolean, {", ".join(f"{name} int" for name in _BBOX_COLUMNS)}, points array<int>, open array<int>,
                 settled array<struct<squared: double, voxels: bigint>>"""
    return map_rows(
        blocks,
        lambda block: _search_block(block, np.array(size)),
        schema,
        (*EXPORT_KEY, *_CELL_KEY),
    )


def _search_unresolved_points(blocks: DataFrame, max_cell_index: int) -> DataFrame:
    """Return the `squared` distance from each unresolved point to the opposite surface."""
    queries = blocks.filter("size(open) > 0").withColumn("seeker", struct(*_CELL_KEY))
    opposite = blocks.withColumn("is_true", ~col("is_true"))
    targets = salted_join(
        opposite,
        queries.select(*_SURFACE_KEY).distinct(),
        _SURFACE_KEY,
        _CELL_KEY,
        "left_semi",
    )
    lower_bound = " + ".join(
        format_per_axis(
            "pow(greatest(min_{a} - box.max_{a}, box.min_{a} - max_{a}, 0), 2)"
        )
    )
    upper_bound = " + ".join(
        format_per_axis(
            "pow(greatest(max_{a} - box.min_{a}, box.max_{a} - min_{a}), 2)"
        )
    )

    scale = BRANCHING_FACTOR
    while scale <= max_cell_index:
        scale *= BRANCHING_FACTOR
    root = axis_columns("0 AS c{a}")
    candidates = queries.select(
        *_SURFACE_KEY, "seeker", struct(*_BBOX_COLUMNS).alias("box"), *root
    )
    while scale > 1:
        scale //= BRANCHING_FACTOR
        child = struct(*axis_columns("int(c{a} div {n}) AS c{a}", n=[scale] * 3))
        children = (
            targets.groupBy(*_SURFACE_KEY, child.alias("child"))
            .agg(
                *axis_columns("min(min_{a}) AS min_{a}"),
                *axis_columns("max(max_{a}) AS max_{a}"),
            )
            .select(
                "*",
                *axis_columns(
                    "int(child.c{a} div {n}) AS c{a}", n=[BRANCHING_FACTOR] * 3
                ),
            )
        )
        candidates = (
            candidates.join(children, [*_SURFACE_KEY, *_CELL_KEY])
            .withColumn(
                "bound",
                F.min(expr(upper_bound)).over(
                    Window.partitionBy(*_SURFACE_KEY, "seeker")
                ),
            )
            .filter(f"{lower_bound} <= bound")
            .select(*_SURFACE_KEY, "seeker", "box", "child.*")
        )

    def compute_distances(pair) -> Iterator[tuple]:
        yield (
            nearest_squared_distances(
                pair.open.reshape(-1, 3), pair.points.reshape(-1, 3)
            ),
        )

    pairs = (
        candidates.drop("box")
        .join(
            targets.select(*_SURFACE_KEY, *_CELL_KEY, "points").hint("merge"),
            [*_SURFACE_KEY, *_CELL_KEY],
        )
        .join(
            queries.select(*_SURFACE_KEY, "seeker", "open").hint("merge"),
            [*_SURFACE_KEY, "seeker"],
        )
    )
    return (
        map_rows(
            pairs,
            compute_distances,
            "distances array<double>",
            [*_SURFACE_KEY, "seeker"],
        )
        .selectExpr("*", "posexplode(distances) AS (point, squared)")
        .groupBy(*_SURFACE_KEY, "seeker", "point")
        .agg(F.min("squared").alias("squared"))
        .select(*_SURFACE_KEY, "squared", lit(1).alias("voxels"))
    )


def surface_distances(
    compared_tiles: DataFrame, block_size: Sequence[int] = SEARCH_BLOCK
) -> DataFrame:
    """Compute surface sizes and the mean, maximum and 95th percentile distance, pooled over both directions.

    `compared_tiles` must hold deduplicated tiles with aligned `seg` and `pred`. Only labelled voxels count, and
    an export needs both true and predicted foreground. `block_size` must be a multiple of the tile size.
    """
    blocks = materialize(_search_blocks(compared_tiles, block_size), "surface_blocks")
    distances = blocks.select(*_SURFACE_KEY, inline("settled"))

    has_both_surfaces = "bool_or(is_true) AND bool_or(NOT is_true)"
    search_bounds = blocks.groupBy(*EXPORT_KEY).agg(
        expr(
            f"IF({has_both_surfaces} AND bool_or(size(open) > 0), max(greatest(cz, cy, cx)), NULL)"
        ).alias("last_cell")
    )
    max_cell_index = search_bounds.select(F.max("last_cell")).first()[0]
    if max_cell_index is not None:
        distances = distances.union(_search_unresolved_points(blocks, max_cell_index))

    histogram = distances.groupBy(*EXPORT_KEY, sqrt("squared").alias("distance")).agg(
        F.sum("voxels").alias("voxels"),
        expr("sum(IF(is_true, voxels, 0))").alias("true_voxels"),
    )
    return (
        with_offsets(
            histogram,
            EXPORT_KEY,
            floor(col("distance") / 16),
            ["distance"],
            col("voxels"),
        )
        .groupBy(*EXPORT_KEY)
        .agg(
            F.sum("true_voxels").alias("true_surface"),
            expr("sum(voxels - true_voxels)").alias("pred_surface"),
            expr("sum(distance * voxels) / sum(voxels)").alias("mean_distance"),
            F.max("distance").alias("hausdorff"),
            percentile("distance", 95).alias("hausdorff_95"),
        )
    )
