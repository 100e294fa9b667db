"""Connected-component labelling of exported segmentations, across tile borders and with no limit on path length.

Each block is first split into local components, called *parts*. Parts are the nodes of a graph, with edges between
those that touch across a block face. Only this graph, which is far smaller than the image, is solved globally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    struct,
)

from voxelmill.cluster import materialize, salted_join
from voxelmill.functions.geometry import (
    AXES,
    BLOCK,
    BLOCK_ORIGIN,
    BOX,
    BOX_SCHEMA,
    axis_columns,
    block_origin,
    format_per_axis,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.scalars import dice
from voxelmill.functions.volumes import paste_tiles, bounding_shape, box_slices
from voxelmill.operators.evaluation import (
    EXPORT_KEY,
    filter_valid_predictions,
    with_masks,
)
from voxelmill.operators.graphs import (
    MAX_EDGES_PER_TASK,
    find_connected_components,
    min_node_per_component,
)

_BLOCK_KEY = (*EXPORT_KEY, *BLOCK_ORIGIN)
_BLOCK_VOXELS = BLOCK[0] * BLOCK[1] * BLOCK[2]
_FACES = [f"{side}_{axis}" for axis in AXES for side in ("low", "high")]
_PART_FIELDS = (
    "part",
    "label",
    "voxels",
    *(f"{bound}_{axis}" for bound in ("min", "max") for axis in AXES),
)


def _label_block_parts(block, by_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's labels and per-voxel part IDs. A part's ID is its first voxel's flat index in a full block."""
    origin = block.bz, block.by, block.bx
    labels = paste_tiles(
        np.zeros(bounding_shape(block.tiles, origin), np.int64),
        origin,
        block.tiles,
        "pred",
    )
    if not by_label:
        labels = np.minimum(labels, 1)
    index = np.arange(labels.size).reshape(labels.shape)
    sources, targets = [], []
    for axis in range(3):
        lower = (slice(None),) * axis + (slice(None, -1),)
        upper = (slice(None),) * axis + (slice(1, None),)
        is_connected = (labels[lower] == labels[upper]) & (labels[lower] > 0)
        sources.append(index[lower][is_connected])
        targets.append(index[upper][is_connected])
    first_voxel = min_node_per_component(
        labels.size, np.concatenate(sources), np.concatenate(targets)
    )
    return labels, np.ravel_multi_index(
        np.unravel_index(first_voxel, labels.shape), BLOCK
    ).reshape(labels.shape)


def _compute_part_stats(labels: np.ndarray, part_ids: np.ndarray) -> tuple:
    foreground = labels.nonzero()
    order = np.argsort(part_ids[foreground], kind="stable")
    sorted_ids = part_ids[foreground][order]
    coords = np.array(foreground)[:, order]
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    box_min = np.minimum.reduceat(coords, starts, axis=1)
    box_max = np.maximum.reduceat(coords, starts, axis=1)
    return (
        sorted_ids[starts],
        labels[foreground][order][starts],
        np.diff(starts, append=len(sorted_ids)),
        *box_min,
        *box_max,
    )


def _encode_faces(
    block, labels: np.ndarray, part_ids: np.ndarray
) -> Iterator[np.ndarray | None]:
    """Yield each face's labels and part IDs, packed into one integer per voxel, or None if it cannot have edges."""
    for axis, start in enumerate((block.bz, block.by, block.bx)):
        for layer, has_neighbour in (
            (0, start > 0),
            (BLOCK[axis] - 1, labels.shape[axis] == BLOCK[axis]),
        ):
            if has_neighbour and (face := labels.take(layer, axis)).any():
                codes = np.zeros(BLOCK[:axis] + BLOCK[axis + 1 :], np.int64)
                codes[: face.shape[0], : face.shape[1]] = (
                    face * _BLOCK_VOXELS + part_ids.take(layer, axis)
                )
                yield codes
            else:
                yield None


def _first_voxel(part_col: str, origin: list[str]) -> Column:
    """Return a part's first voxel in image coordinates, which uniquely identifies the part within its export."""
    offsets = (
        f"{part_col} div {BLOCK[1] * BLOCK[2]}",
        f"{part_col} div {BLOCK[2]} % {BLOCK[1]}",
        f"{part_col} % {BLOCK[2]}",
    )
    return struct(
        *axis_columns("int({origin} + {offset}) AS {a}", origin=origin, offset=offsets)
    )


def _build_adjacency_edges(blocks: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) between parts with the same label that touch across a block face."""

    def unpivot_faces(side: str) -> DataFrame:
        stack_args = ", ".join(f"{i}, {side}_{axis}" for i, axis in enumerate(AXES))
        return blocks.select(
            *_BLOCK_KEY, expr(f"stack(3, {stack_args}) AS (axis, {side})")
        ).dropna(subset=side)

    step = format_per_axis("IF(axis = {i}, {size}, 0)", size=BLOCK)
    upper_origin = format_per_axis("`b{a}`")
    lower_origin = format_per_axis("`b{a}` - {step}", step=step)
    shifted_faces = unpivot_faces("high").withColumns(
        dict(zip(BLOCK_ORIGIN, axis_columns("`b{a}` + {step}", step=step)))
    )
    return (
        shifted_faces.join(unpivot_faces("low").hint("merge"), [*_BLOCK_KEY, "axis"])
        .selectExpr("*", "posexplode(high) AS (i, code)")
        .filter(
            f"code >= {_BLOCK_VOXELS} AND code div {_BLOCK_VOXELS} = low[i] div {_BLOCK_VOXELS}"
        )
        .select(
            *_BLOCK_KEY,
            "axis",
            expr(f"code % {_BLOCK_VOXELS} AS a"),
            expr(f"low[i] % {_BLOCK_VOXELS} AS b"),
        )
        .distinct()
        .select(
            *EXPORT_KEY,
            _first_voxel("a", lower_origin).alias("a"),
            _first_voxel("b", upper_origin).alias("b"),
        )
    )


class ConnectedComponents:
    """Connected components of each export's valid, deduplicated tiles, using 6-connectivity (shared faces).

    With `by_label`, only voxels with the same foreground label are connected; otherwise all foreground is one class.
    """

    def __init__(
        self,
        predictions: DataFrame,
        by_label: bool = True,
        max_edges_per_task: int = MAX_EDGES_PER_TASK,
    ):
        self._by_label = by_label
        self._tiles = (
            filter_valid_predictions(predictions)
            .groupBy(*EXPORT_KEY, *block_origin())
            .agg(collect_set(struct(*BOX, "pred")).alias("tiles"))
        )

        def extract_parts(block) -> Iterator[tuple]:
            labels, part_ids = _label_block_parts(block, by_label)
            yield _compute_part_stats(labels, part_ids), *_encode_faces(
                block, labels, part_ids
            )

        part_schema = ", ".join(f"{name}: int" for name in _PART_FIELDS)
        schema = ", ".join(
            [
                f"parts array<struct<{part_schema}>>",
                *(f"{face} array<bigint>" for face in _FACES),
            ]
        )
        self._blocks = materialize(
            map_rows(self._tiles, extract_parts, schema, _BLOCK_KEY), "block_parts"
        )
        roots = find_connected_components(
            _build_adjacency_edges(self._blocks), EXPORT_KEY, max_edges_per_task
        )
        self._parts = (
            self._blocks.select(*_BLOCK_KEY, inline("parts"))
            .withColumn("node", _first_voxel("part", format_per_axis("`b{a}`")))
            .join(roots, [*EXPORT_KEY, "node"], "left")
            .withColumn("root", coalesce("root", "node"))
        )

    def _components(self) -> DataFrame:
        return self._parts.groupBy(*EXPORT_KEY, "root", "label").agg(
            F.min("node").alias("first"),
            F.sum("voxels").alias("voxels"),
            array(*axis_columns("min(`b{a}` + min_{a})")).alias("box_min"),
            array(*axis_columns("max(`b{a}` + max_{a})")).alias("box_max"),
        )

    def describe(self) -> DataFrame:
        """Return one row per component with its first voxel (z, y, x), label, voxel count and bounding box."""
        return self._components().select(
            *EXPORT_KEY, "first.*", "label", "voxels", "box_min", "box_max"
        )

    def keep_largest(self) -> tuple[DataFrame, DataFrame]:
        """Set all but each export's largest component to background, breaking ties by the lowest first voxel.

        Returns the cleaned tiles, with the original pred in `earlier` if it changed, and per-export statistics:
        components, kept_voxels and removed_voxels.
        """
        per_export = self._components().groupBy(*EXPORT_KEY)
        export_stats = per_export.agg(
            count("*").alias("components"),
            F.max("voxels").alias("kept_voxels"),
            expr("sum(voxels) - max(voxels)").alias("removed_voxels"),
            expr("min_by(root, struct(-voxels, first))").alias("largest"),
        )
        export_stats = materialize(export_stats, "largest_components")
        parts_to_remove = (
            salted_join(
                self._parts,
                export_stats.filter("components > 1"),
                EXPORT_KEY,
                BLOCK_ORIGIN,
            )
            .filter("root != largest")
            .groupBy(*_BLOCK_KEY)
            .agg(collect_list("part").alias("doomed"))
        )
        blocks = self._tiles.join(parts_to_remove, list(_BLOCK_KEY), "left")
        by_label = self._by_label
        schema = f"{BOX_SCHEMA}, pred array<int>, earlier array<int>"
        cleaned_tiles = map_rows(
            blocks, lambda block: _clean_block(block, by_label), schema, EXPORT_KEY
        )
        exports = self._blocks.select(*EXPORT_KEY).distinct()
        return cleaned_tiles, exports.join(
            export_stats.drop("largest"), list(EXPORT_KEY), "left"
        ).fillna(0)


def _clean_block(block, by_label: bool) -> Iterator[tuple]:
    if block.doomed is None:
        yield from ((*tile, None) for tile in block.tiles)
        return
    removal_mask = np.isin(_label_block_parts(block, by_label)[1], block.doomed)
    for tile in block.tiles:
        tile_mask = removal_mask[
            box_slices(tile, (block.bz, block.by, block.bx))
        ].ravel()
        yield (
            (*tile._replace(pred=np.where(tile_mask, 0, tile.pred)), tile.pred)
            if tile_mask.any()
            else (*tile, None)
        )


def foreground_dice_change(cleaned_tiles: DataFrame, masks: DataFrame) -> DataFrame:
    """Compute each export's foreground-vs-background Dice before and after cleaning (dice_before, dice_after)."""

    def foreground_dice(pred_col: str) -> Column:
        conditions = (
            f"is_true AND {pred_col}",
            f"NOT is_true AND {pred_col}",
            f"is_true AND NOT {pred_col}",
        )
        return dice(*(count_if(expr(condition)) for condition in conditions))

    return (
        with_masks(cleaned_tiles, masks)
        .selectExpr(
            *EXPORT_KEY,
            "pred",
            "coalesce(earlier, pred) AS earlier",
            "posexplode(seg) AS (i, label)",
        )
        .filter("label > 0 OR (label = 0 AND earlier[i] > 0)")
        .selectExpr(
            *EXPORT_KEY,
            "label > 0 AS is_true",
            "earlier[i] > 0 AS was_predicted",
            "pred[i] > 0 AS is_predicted",
        )
        .groupBy(*EXPORT_KEY)
        .agg(
            foreground_dice("was_predicted").alias("dice_before"),
            foreground_dice("is_predicted").alias("dice_after"),
        )
    )
