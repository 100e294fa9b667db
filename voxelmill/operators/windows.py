"""Generate sliding windows with 50% overlap over tiled images, as input for whole-case inference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, inline, lit, struct

from voxelmill.cluster import broadcast_if_small, materialize
from voxelmill.functions.geometry import (
    BLOCK,
    BLOCK_ORIGIN,
    BOX,
    EXTENT,
    axis_columns,
    explode_axes,
    image_size,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.volumes import paste_tiles, bounding_shape, box_slices


def group_tiles_by_area(tiles: DataFrame) -> DataFrame:
    """Group valid tiles with a patch_size column into one row per area, as input for `AreaWindows`.

    An area spans a whole number of blocks and is at least one patch long. It owns the windows that start in
    it and holds every tile they can overlap, so a tile is replicated to at most two areas per axis.
    """
    case_sizes = materialize(
        tiles.groupBy("case_id").agg(image_size().alias("size")), "case_sizes"
    )
    area_size = array(
        *axis_columns("int(ceil(patch_size[{i}] / {block}) * {block})", block=BLOCK)
    )
    first_area_start = (
        "int(greatest({a}0 - patch_size[{i}] + 1, 0) div edge[{i}] * edge[{i}])"
    )
    return (
        explode_axes(
            tiles.withColumn("edge", area_size),
            "sequence(" + first_area_start + ", {a}0, edge[{i}])",
            "b{a}",
        )
        .groupBy(
            "dataset_name", "case_id", "channels", "patch_size", "edge", *BLOCK_ORIGIN
        )
        .agg(collect_set(struct(*BOX, "intensity")).alias("tiles"))
        .join(broadcast_if_small(case_sizes, lit(3)), "case_id")
    )


def window_starts(size: int, patch: int, low: int, high: int) -> list[int]:
    """Return the window starts in [low, high) along one axis. The axis's last window aligns with the image edge."""
    stride = max(patch // 2, 1)
    last_start = max(size - patch, 0)
    strided_starts = range(-(-low // stride) * stride, min(last_start, high), stride)
    return (
        [*strided_starts, last_start]
        if low <= last_start < high
        else list(strided_starts)
    )


class AreaWindows:
    """The non-empty windows of a single row from `group_tiles_by_area`."""

    def __init__(self, area):
        self.origin = np.array([area.bz, area.by, area.bx])
        self.extent = tuple(np.minimum(area.patch_size, area.size).tolist())
        axes = zip(
            area.size.tolist(),
            area.patch_size.tolist(),
            self.origin.tolist(),
            area.edge.tolist(),
        )
        starts = [
            np.array(window_starts(size, patch, low, low + edge), int) - low
            for size, patch, low, edge in axes
        ]
        ends = [
            axis.max(initial=0) + length for axis, length in zip(starts, self.extent)
        ]
        shape = tuple(map(max, ends, bounding_shape(area.tiles, self.origin)))

        self.image = paste_tiles(
            np.zeros((area.channels, *shape)), self.origin, area.tiles, "intensity"
        )
        self.present = np.zeros(shape, bool)
        for tile in area.tiles:
            self.present[box_slices(tile, self.origin)] = True

        counts = sliding_window_view(self.present, self.extent)[np.ix_(*starts)].sum(
            axis=(3, 4, 5)
        )
        non_empty = counts.nonzero()
        self.voxels = counts[non_empty]
        self.offsets = np.stack(
            [axis[indices] for axis, indices in zip(starts, non_empty)], axis=1
        )

    def regions(self) -> Iterator[tuple]:
        """Yield the slices that select each window from an array covering the area."""
        for start, end in zip(
            self.offsets.tolist(), (self.offsets + self.extent).tolist()
        ):
            yield ..., *map(slice, start, end)

    def stack(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Stack the windows at `offsets` of an array covering the area, along a new axis before the last three."""
        all_windows = sliding_window_view(values, self.extent, axis=(-3, -2, -1))
        return all_windows[..., *offsets.T, :, :, :]


def sliding_windows(tiles: DataFrame) -> DataFrame:
    """Return each window's box, voxel count and intensity sum, given valid tiles with a patch_size column."""

    def compute_stats(area) -> Iterator[tuple]:
        windows = AreaWindows(area)
        sums = windows.stack(windows.image.sum(axis=0), windows.offsets).sum(
            axis=(1, 2, 3)
        )
        yield *windows.extent, (
            *(windows.offsets + windows.origin).T,
            windows.voxels,
            sums,
        )

    window_type = (
        "struct<z0: int, y0: int, x0: int, voxels: bigint, intensity_sum: double>"
    )
    stats = map_rows(
        group_tiles_by_area(tiles),
        compute_stats,
        f"dz int, dy int, dx int, windows array<{window_type}>",
        ["case_id"],
    )
    return stats.select("case_id", *EXTENT, inline("windows")).select(
        "case_id", *BOX, "voxels", "intensity_sum"
    )
