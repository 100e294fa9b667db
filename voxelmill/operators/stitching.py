"""Blend the scores of overlapping windows into one prediction per voxel.

A network has less context near a window's border, so windows are weighted by a Gaussian around their
centre. Windows are split along the block grid and each block is blended independently, so each score is
shuffled once and no task holds more than one block in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, isnull, size

from voxelmill.functions.geometry import (
    BLOCK,
    BOX_SCHEMA,
    ORIGIN,
    explode_axes,
    format_per_axis,
    volume,
    voxel_position,
)
from voxelmill.functions.kernels import map_partitions
from voxelmill.functions.scalars import all_finite, first_matching_name
from voxelmill.functions.volumes import (
    UNLABELLED,
    grid_cells,
    bounding_shape,
    box_slices,
    argmax_head,
)

RUN_CASE_KEY = ("run_id", "case_id")
SIGMAS_PER_WINDOW = 8
TIE_TOLERANCE = 1e-9

# Element types of the array columns available for a blended box. `sums` is the partial aggregate that
# `merge_blends` consumes. A voxel not covered by any window has 0 windows, pred -1 and NaN scores.
FIELD_TYPES = {
    "windows": "int",
    "pred": "int",
    "score": "double",
    "scores": "double",
    "sums": "double",
}

_BLOCK_STARTS_SQL = "sequence({a}0 - {a}0 % {size}, {a}0 + d{a} - 1, {size})"

# Use a plain dict because `lru_cache` cannot be pickled by value for the executors.
_weights_cache: dict[tuple, np.ndarray] = {}


def window_rejection_reason() -> Column:
    """Return the reason a scored window is invalid, or null if it is valid."""
    return first_matching_name(
        no_scores=isnull("scores"),
        wrong_length=size("scores") != volume() * col("heads"),
        non_finite_score=~all_finite("scores"),
    )


def filter_valid_windows(windows: DataFrame) -> DataFrame:
    """Return the valid windows, including duplicates."""
    return windows.filter(window_rejection_reason().isNull())


def find_rejected_windows(windows: DataFrame) -> DataFrame:
    """Return the run, case, origin and rejection reason of each invalid window, deduplicated."""
    reasons = windows.select(
        *RUN_CASE_KEY, *ORIGIN, window_rejection_reason().alias("reason")
    )
    return reasons.filter("reason IS NOT NULL").distinct()


def gaussian_weights(extent: tuple[int, int, int]) -> np.ndarray:
    """Return the Gaussian weight of each voxel in a window of the given extent."""
    if extent not in _weights_cache:
        if len(_weights_cache) >= 32:
            _weights_cache.clear()
        axes = (
            np.exp(
                -((np.arange(d) - (d - 1) / 2) ** 2)
                / (2 * (d / SIGMAS_PER_WINDOW) ** 2)
            )
            for d in extent
        )
        _weights_cache[extent] = reduce(np.multiply.outer, axes)
    return _weights_cache[extent]


class BlendAccumulator:
    """Running sums over a box, stacked in order: weighted scores per head, total weight, window count."""

    def __init__(self, origin: Sequence[int], sums: np.ndarray):
        self.origin = origin
        self.sums = sums

    @classmethod
    def empty(
        cls, origin: Sequence[int], heads: int, shape: Sequence[int]
    ) -> BlendAccumulator:
        return cls(origin, np.zeros((heads + 2, *shape)))

    @classmethod
    def of_pieces(cls, block, pieces: list | None = None) -> BlendAccumulator:
        """Blend a block's window pieces, sorting them first so the result does not depend on input order."""
        origin = (block.z0, block.y0, block.x0)
        pieces = pieces or block.pieces
        acc = cls.empty(origin, block.heads, bounding_shape(pieces, origin))
        for piece in sorted(pieces, key=attrgetter("window")):
            weights = gaussian_weights(piece.window[3:])[
                box_slices(piece, piece.window)
            ]
            acc.add(
                box_slices(piece, origin),
                piece.scores.reshape(block.heads, *weights.shape),
                weights,
            )
        return acc

    @classmethod
    def of_sums(cls, box) -> BlendAccumulator:
        return cls(
            (box.z0, box.y0, box.x0), box.sums.reshape(-1, box.dz, box.dy, box.dx)
        )

    def add(self, slices: tuple, scores: np.ndarray, weights: np.ndarray) -> None:
        sums = self.sums[slices]
        sums[:-2] += scores * weights
        sums[-2] += weights
        sums[-1] += 1

    def merge(self, other: BlendAccumulator) -> BlendAccumulator:
        """Return the sum of two accumulators with the same origin."""
        sums = np.zeros(np.maximum(self.sums.shape, other.sums.shape))
        for partial_sums in (self.sums, other.sums):
            sums[tuple(map(slice, partial_sums.shape))] += partial_sums
        return BlendAccumulator(self.origin, sums)

    def as_vote(self) -> BlendAccumulator:
        """Return the blended scores as a single window of weight 1, for averaging with other models."""
        covered = self.windows > 0
        return BlendAccumulator(
            self.origin,
            np.concatenate([np.where(covered, self.scores, 0), [covered, covered]]),
        )

    @property
    def windows(self) -> np.ndarray:
        return self.sums[-1]

    @property
    def scores(self) -> np.ndarray:
        return self.sums[:-2] / np.where(self.windows > 0, self.sums[-2], np.nan)

    @property
    def score(self) -> np.ndarray:
        return self.scores.max(axis=0)

    @property
    def pred(self) -> np.ndarray:
        return np.where(
            self.windows > 0, argmax_head(self.scores, TIE_TOLERANCE), UNLABELLED
        )

    def boxes(self, fields: Sequence[str], grid: Sequence[int]) -> Iterator[tuple]:
        """Yield a box and its field arrays per non-empty grid cell, trimming trailing uncovered voxels."""
        arrays = [getattr(self, name) for name in fields]
        for offset, cell in grid_cells(self.windows.shape, grid):
            counts = self.windows[cell]
            extent = (
                counts.shape
                if counts.all()
                else [int(idx.max(initial=-1)) + 1 for idx in counts.nonzero()]
            )
            if all(extent):
                origin = (
                    int(start + shift) for start, shift in zip(self.origin, offset)
                )
                yield *origin, *extent, *(
                    array[cell][..., *map(slice, extent)] for array in arrays
                )


def blend_schema(fields: Sequence[str]) -> str:
    """Return the DDL schema of the rows yielded by `BlendAccumulator.boxes`."""
    return ", ".join(
        [BOX_SCHEMA, *(f"{name} array<{FIELD_TYPES[name]}>" for name in fields)]
    )


def get_overlapping_blocks(windows: DataFrame) -> DataFrame:
    """Return the run, case and block origin for each pair of a valid window and a block it overlaps."""
    blocks = explode_axes(
        filter_valid_windows(windows), _BLOCK_STARTS_SQL, "b{a}", size=BLOCK
    )
    return blocks.selectExpr(*RUN_CASE_KEY, *format_per_axis("`b{a}` AS {a}0"))


def split_windows_by_block(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split valid windows along the block grid into rows of keys, heads, block origin and a `piece` struct.

    A piece holds its own box, its `scores` and the box of its source `window`. All pieces of a window are
    built before the explode, to avoid copying the full scores array into every output row.
    """
    starts = format_per_axis("greatest(`b{a}`, {a}0) AS {a}0")
    extents = format_per_axis(
        "least(`b{a}` + {size}, {a}0 + d{a}) - greatest(`b{a}`, {a}0) AS d{a}",
        size=BLOCK,
    )
    boxes = f"array(struct({', '.join(starts + extents)}))"
    for transform_args in format_per_axis(_BLOCK_STARTS_SQL + ", `b{a}`", size=BLOCK):
        boxes = f"flatten(transform({transform_args} -> {boxes}))"

    # Line r of a piece is a contiguous slice along x for a single (head, z, y).
    head = "r div (p.dz * p.dy)"
    z = "p.z0 - z0 + r div p.dy % p.dz"
    y = "p.y0 - y0 + r % p.dy"
    line = f"slice(scores, int((({head} * dz + {z}) * dy + {y}) * dx + p.x0 - x0) + 1, p.dx)"
    cropped = f"flatten(transform(sequence(0, heads * p.dz * p.dy - 1), r -> {line}))"
    piece = f"""struct(p.z0, p.y0, p.x0, p.dz, p.dy, p.dx, struct(z0, y0, x0, dz, dy, dx) AS window,
                       IF(p.dz = dz AND p.dy = dy AND p.dx = dx, scores, {cropped}) AS scores)"""
    pieces = windows.selectExpr(
        *keys, "heads", f"explode(transform({boxes}, p -> {piece})) AS piece"
    )
    return pieces.selectExpr(
        "*", *format_per_axis("piece.{a}0 - piece.{a}0 % {size} AS {a}0", size=BLOCK)
    )


def _group_pieces_by_block(windows: DataFrame) -> DataFrame:
    # collect_set deduplicates before and after the shuffle; the window geometry bounds the size of each set.
    pieces = split_windows_by_block(filter_valid_windows(windows), RUN_CASE_KEY)
    return pieces.groupBy(*RUN_CASE_KEY, *ORIGIN, "heads").agg(
        collect_set("piece").alias("pieces")
    )


def _sum_within_partitions(
    blocks: DataFrame,
    keys: Sequence[str],
    to_acc: Callable,
    fields: Sequence[str],
    grid: Sequence[int] = BLOCK,
) -> DataFrame:
    """Merge accumulators by keys and origin within each partition, streaming one row at a time."""

    def sum_partition(rows: Iterator) -> Iterator[tuple]:
        for group_key, group in groupby(rows, attrgetter(*keys, *ORIGIN)):
            total = reduce(BlendAccumulator.merge, map(to_acc, group))
            yield from (
                group_key[: len(keys)] + box for box in total.boxes(fields, grid)
            )

    return map_partitions(
        blocks.sortWithinPartitions(*keys, *ORIGIN),
        sum_partition,
        blend_schema(fields),
        keys,
    )


def blend_windows(windows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Blend distinct valid windows per run and case, returning each block's box and `fields` (see `FIELD_TYPES`)."""
    return _sum_within_partitions(
        _group_pieces_by_block(windows),
        RUN_CASE_KEY,
        BlendAccumulator.of_pieces,
        fields,
    )


def merge_blends(
    partial_blends: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    grid: Sequence[int] = BLOCK,
) -> DataFrame:
    """Aggregate the partial `sums` of blocks by keys and origin, returning one row per cell of `grid`."""
    return _sum_within_partitions(
        partial_blends.repartition(*keys, *ORIGIN),
        keys,
        BlendAccumulator.of_sums,
        fields,
        grid,
    )


def blend_ensemble(windows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the unweighted mean of each case's blended scores across runs. The `windows` field counts runs."""

    def to_vote(block) -> BlendAccumulator:
        return BlendAccumulator.of_pieces(block).as_vote()

    votes = _sum_within_partitions(
        _group_pieces_by_block(windows), ["case_id"], to_vote, ["sums"]
    )
    return merge_blends(votes, ["case_id"], fields)


def explode_covered_voxels(
    boxes: DataFrame, keys: Sequence[str], coverage: str = "windows"
) -> DataFrame:
    """Explode the `coverage`, pred and score arrays into one row per covered voxel, with its z, y and x."""
    return (
        boxes.selectExpr("*", f"posexplode({coverage}) AS (i, covering)")
        .filter("covering > 0")
        .select(
            *keys,
            *voxel_position("i"),
            *(expr(f"{name}[i] AS {name}") for name in (coverage, "pred", "score")),
        )
    )
