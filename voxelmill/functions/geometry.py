"""Bounding boxes and the grids used to partition images.

A box is six int columns: an origin and an extent. Arrays over a box are flattened, ordered by channel or head,
then z, y, x. Images are stored as *tiles*. Operations that need neighbouring voxels group tiles into fixed-size
*blocks*, so the size of a group is bounded regardless of image size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

AXES = ("z", "y", "x")
ORIGIN = ("z0", "y0", "x0")
EXTENT = ("dz", "dy", "dx")
BOX = ORIGIN + EXTENT
BOX_SCHEMA = ", ".join(f"{name} int" for name in BOX)

TILE = (4, 8, 8)
BLOCK = (16, 32, 32)
BLOCK_ORIGIN = ("bz", "by", "bx")


def format_per_axis(template: str, **values: Sequence) -> list[str]:
    """Format a SQL template once for each of z, y and x.

    `{a}` is the axis name, `{i}` is its index, and each keyword argument supplies one value per axis.
    """
    return [
        template.format(
            a=axis, i=i, **{name: value[i] for name, value in values.items()}
        )
        for i, axis in enumerate(AXES)
    ]


def axis_columns(template: str, **values: Sequence) -> list[Column]:
    """Return the `format_per_axis` expressions as columns."""
    return [expr(expression) for expression in format_per_axis(template, **values)]


def explode_axes(
    df: DataFrame, array_template: str, name: str, **values: Sequence
) -> DataFrame:
    """Explode to one row per grid point. `array_template` and `name` template each axis's values and column name."""
    for expression in format_per_axis(
        f"explode({array_template}) AS `{name}`", **values
    ):
        df = df.selectExpr("*", expression)
    return df


def volume() -> Column:
    """Return the number of voxels in a row's box."""
    return expr("bigint(dz) * dy * dx")


def image_size() -> Column:
    """Return an aggregate expression for the image size: the maximum origin plus extent on each axis."""
    return array(*axis_columns("max({a}0 + d{a})"))


def block_origin(size: Sequence[int] = BLOCK) -> list[Column]:
    """Return the origin of the block that contains a row's origin."""
    return axis_columns("{a}0 - {a}0 % {size} AS `b{a}`", size=size)


def voxel_position(index: str) -> list[Column]:
    """Convert a flat index within a row's box to z, y and x image coordinates."""
    offsets = (f"{index} div (dy * dx)", f"{index} div dx % dy", f"{index} % dx")
    return axis_columns("int({a}0 + {offset}) AS {a}", offset=offsets)
