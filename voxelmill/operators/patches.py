"""Extract fixed-size patches around random voxels of tiled images.

A case's voxels are indexed consecutively across its tiles, so a random index selects a tile with an equi-join
and no draw has to scan the whole case. Draws whose centres fall in the same block form an *area*. They share
one copy of the tiles their patches can overlap, and only those tiles are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    struct,
)

from voxelmill.cluster import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
    sifted,
    count_task_slots,
)
from voxelmill.functions.geometry import (
    BLOCK,
    BLOCK_ORIGIN,
    BOX,
    TILE,
    axis_columns,
    block_origin,
    explode_axes,
    image_size,
    format_per_axis,
    volume,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.scalars import deterministic_randint
from voxelmill.functions.volumes import UNLABELLED, paste_tiles, box_slices
from voxelmill.operators.groups import hash_bucket, with_offsets
from voxelmill.operators.tiles import (
    prefilter_by_cases,
    count_labels_at_least,
    filter_valid_tiles,
)

# Oversample foreground so that small structures are seen: a third of each batch, and at least one patch, is centred on it.
FOREGROUND_EVERY = 3

_VOXELS_PER_PAGE = math.prod(TILE)
_AREA_KEY = ("case_id", "patch_size", "anchor", "shard")
_LOCATION_SCHEMA = "forced boolean, centre array<int>, origin array<int>"


def compute_tile_stats(tiles: DataFrame) -> DataFrame:
    """Materialize the bounding box and the `voxels`, `labelled` and `foreground` counts of each distinct valid tile."""
    counts = {
        "voxels": volume(),
        "labelled": count_labels_at_least(0),
        "foreground": count_labels_at_least(1),
    }
    return materialize(
        tiles.withColumns(counts)
        .select("dataset_name", "case_id", *BOX, *counts)
        .distinct(),
        "census",
    )


def compute_case_stats(tile_stats: DataFrame) -> DataFrame:
    """Sum the per-tile voxel counts for each case, and add the image `size`."""
    sums = (F.sum(name).alias(name) for name in ("voxels", "labelled", "foreground"))
    return tile_stats.groupBy("dataset_name", "case_id").agg(
        image_size().alias("size"), *sums
    )


class PatchExtractor:
    """Extracts patches from valid tiles, using a reusable voxel index built once from the tile statistics."""

    def __init__(self, tiles: DataFrame, tile_stats: DataFrame):
        self._tiles = tiles.select(
            "case_id", "channels", *BOX, "intensity", "seg", *block_origin()
        )
        # Each tile has two index ranges: one over all of the case's voxels, and one over its foreground voxels.
        unpivot_counts = (
            "stack(2, false, int(voxels), true, foreground) AS (forced, candidates)"
        )
        counts = tile_stats.selectExpr("case_id", *BOX, unpivot_counts).filter(
            "candidates > 0"
        )
        ranges = with_offsets(
            counts,
            ["case_id", "forced"],
            hash_bucket(*block_origin()),
            BOX,
            col("candidates"),
        )
        pages = expr(
            f"explode(sequence(offset div {_VOXELS_PER_PAGE}, (offset + candidates - 1) div {_VOXELS_PER_PAGE}))"
        )
        self._ranges = broadcast_if_small(
            materialize(ranges.withColumn("page", pages).drop("total"), "voxel_ranges")
        )

    def cut(
        self,
        draws: DataFrame,
        keys: Sequence[str],
        carry: Sequence[str] = (),
        shards: int = 1,
        as_bytes: bool = False,
    ) -> DataFrame:
        """Return one patch per draw: case_id, the `keys` and `carry` columns, forced, centre, origin, intensity and seg.

        `draws` has the columns of `compute_case_stats` plus patch_size, seed, slot and the batch size `slots`; `keys`
        uniquely identify a draw within a case. Patches are shifted to lie inside the image, and missing voxels are
        padded with zeros and label -1. If many draws may hit the same area, increase `shards` to spread the skew over
        that many tasks. With `as_bytes`, intensity and seg are raw float32 and int32 bytes instead of arrays.
        """
        areas = materialize(
            _group_draws_by_area(
                self._centre_tiles(draws, keys), [*keys, *carry], shards
            ),
            "patch_areas",
        )
        areas_with_tiles = self._tiles_in_reach(areas).join(
            areas.hint("merge"), list(_AREA_KEY)
        )
        if shards > 1:
            areas_with_tiles = areas_with_tiles.repartition(
                max(shards, count_task_slots(draws.sparkSession)), *_AREA_KEY
            )
        passthrough_schema = draws.select(*keys, *carry).schema.toNullable().toDDL()
        content_schema = (
            "intensity binary, seg binary"
            if as_bytes
            else "intensity array<float>, seg array<int>"
        )
        return map_rows(
            areas_with_tiles,
            _extract_area_patches,
            f"{passthrough_schema}, {_LOCATION_SCHEMA}, {content_schema}",
            ["case_id"],
        )

    def _centre_tiles(self, draws: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the box of the tile containing each draw's centre, and the centre's `rank` among its candidate voxels."""
        forced_slots = f"greatest(1, round(slots / {FOREGROUND_EVERY}))"
        return (
            draws.withColumn(
                "forced", expr(f"slot < {forced_slots} AND foreground > 0")
            )
            .withColumn(
                "number",
                deterministic_randint(
                    expr("IF(forced, foreground, voxels)"), "seed", "case_id", *keys
                ),
            )
            .withColumn("page", expr(f"number div {_VOXELS_PER_PAGE}"))
            .join(self._ranges, ["case_id", "forced", "page"])
            .withColumn("rank", expr("int(number - offset)"))
            .filter("rank BETWEEN 0 AND candidates - 1")
        )

    def _tiles_in_reach(self, areas: DataFrame) -> DataFrame:
        block_starts = "sequence(low[{i}] - low[{i}] % {size}, high[{i}] - 1, {size})"
        area_blocks = explode_axes(
            areas.select(*_AREA_KEY, "low", "high"), block_starts, "b{a}", size=BLOCK
        )
        tiles = prefilter_by_cases(self._tiles, areas)
        join_keys = ["case_id", *BLOCK_ORIGIN]
        if is_broadcastable(area_blocks, list_entries=lit(12)):
            area_blocks = broadcast(area_blocks)
        else:
            tiles = sifted(tiles, area_blocks, join_keys)
            area_blocks = area_blocks.hint("merge")
        return (
            tiles.join(area_blocks, join_keys)
            .filter(
                " AND ".join(format_per_axis("{a}0 >= low[{i}] AND {a}0 < high[{i}]"))
            )
            .groupBy(*_AREA_KEY)
            .agg(
                F.max("channels").alias("channels"),
                collect_set(struct(*BOX, "intensity", "seg")).alias("tiles"),
            )
        )


def _group_draws_by_area(
    draws: DataFrame, passthrough_cols: Sequence[str], shards: int
) -> DataFrame:
    """Group draws by area into `picks`, with tile-aligned bounds `low` and `high` that cover all their possible patches."""
    origin = "greatest(least({centre} - patch_size[{i}] div 2, size[{i}] - patch_size[{i}]), 0)"
    min_origin, max_origin = (
        format_per_axis(origin, centre=format_per_axis(centre))
        for centre in ("{a}0", "{a}0 + d{a} - 1")
    )
    low = axis_columns(
        "int(min({first}) div {tile} * {tile})", first=min_origin, tile=TILE
    )
    high = axis_columns(
        "int(max({last} + patch_size[{i}] + {tile} - 1) div {tile} * {tile})",
        last=max_origin,
        tile=TILE,
    )
    area_cols = {
        "anchor": array(*block_origin()),
        "shard": deterministic_randint(lit(shards), *passthrough_cols),
    }
    draw_struct = struct(
        struct(*passthrough_cols).alias("kept"), "forced", "rank", *BOX
    )
    return (
        draws.withColumns(area_cols)
        .groupBy(*_AREA_KEY, "size")
        .agg(
            array(*low).alias("low"),
            array(*high).alias("high"),
            collect_list(draw_struct).alias("picks"),
        )
    )


def _extract_area_patches(area) -> Iterator[tuple]:
    low = area.low.tolist()
    shape = area.high - area.low
    patch_size = area.patch_size.tolist()
    image = paste_tiles(
        np.zeros((area.channels, *shape), np.float32), low, area.tiles, "intensity"
    )
    seg = np.maximum(
        paste_tiles(np.full(shape, UNLABELLED, np.int32), low, area.tiles, "seg"),
        UNLABELLED,
    )
    max_origin = (area.size - area.patch_size).tolist()
    for draw in area.picks:
        index = (
            int(np.flatnonzero(seg[box_slices(draw, low)] > 0)[draw.rank])
            if draw.forced
            else draw.rank
        )
        row, x = divmod(index, draw.dx)
        centre = [draw.z0 + row // draw.dy, draw.y0 + row % draw.dy, draw.x0 + x]
        origin = [
            max(min(coord - length // 2, limit), 0)
            for coord, length, limit in zip(centre, patch_size, max_origin)
        ]
        crop = ..., *(
            slice(start - base, start - base + length)
            for start, base, length in zip(origin, low, patch_size)
        )
        yield *draw.kept, draw.forced, centre, origin, image[crop], seg[crop]


def extract_patches(
    tiles: DataFrame, plans: DataFrame, slots: int = FOREGROUND_EVERY, seed: int = 42
) -> DataFrame:
    """Extract `slots` patches from every case whose dataset is in `plans`, which must have one row per dataset."""
    tiles = filter_valid_tiles(tiles)
    tile_stats = compute_tile_stats(tiles)
    draws = (
        compute_case_stats(tile_stats)
        .join(plans.select("dataset_name", "patch_size"), "dataset_name")
        .selectExpr(
            "*",
            f"{seed} AS seed",
            f"{slots} AS slots",
            f"explode(sequence(0, {slots - 1})) AS slot",
        )
    )
    return PatchExtractor(tiles, tile_stats).cut(
        draws, ["slot"], carry=["dataset_name"]
    )
