"""NumPy helpers for the bounded image regions processed within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, product

import numpy as np

UNLABELLED = -1

Triple = Sequence[int]


def box_slices(box, origin: Triple) -> tuple:
    """Return the slices that select a box from an array whose last three axes start at `origin`."""
    z = box.z0 - origin[0]
    y = box.y0 - origin[1]
    x = box.x0 - origin[2]
    return ..., slice(z, z + box.dz), slice(y, y + box.dy), slice(x, x + box.dx)


def bounding_shape(boxes: Sequence, origin: Triple) -> tuple[int, int, int]:
    """Return the shape of the smallest array that starts at `origin` and contains all the boxes."""
    return (
        max(box.z0 + box.dz for box in boxes) - origin[0],
        max(box.y0 + box.dy for box in boxes) - origin[1],
        max(box.x0 + box.dx for box in boxes) - origin[2],
    )


def paste_tiles(
    canvas: np.ndarray, origin: Triple, tiles: Iterable, field: str
) -> np.ndarray:
    """Copy one array field of each tile into `canvas`, which starts at `origin`. Null arrays are skipped."""
    for tile in tiles:
        values = getattr(tile, field)
        if values is not None:
            canvas[box_slices(tile, origin)] = values.reshape(
                *canvas.shape[:-3], tile.dz, tile.dy, tile.dx
            )
    return canvas


def grid_cells(
    shape: Triple, cell_shape: Triple
) -> Iterator[tuple[tuple[int, int, int], tuple]]:
    """Yield the offset and slices of each cell in a grid over an array's last three axes."""
    for z, y, x in product(
        *(range(0, length, step) for length, step in zip(shape, cell_shape))
    ):
        yield (z, y, x), (
            ...,
            slice(z, z + cell_shape[0]),
            slice(y, y + cell_shape[1]),
            slice(x, x + cell_shape[2]),
        )


def value_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative integer array and their counts."""
    if codes.max(initial=0) > 8 * len(codes):
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    (distinct_values,) = counts.nonzero()
    return distinct_values, counts[distinct_values]


def confusion_counts(
    labels: np.ndarray, pred: np.ndarray, bounds: np.ndarray
) -> list[tuple]:
    """Return a sparse confusion matrix (labels, predictions, counts) for each voxel range between `bounds`.

    Unlabelled voxels are excluded. Labels and predictions are head indices, so their values are small.
    """
    num_heads = int(max(labels.max(), pred.max())) + 1
    range_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes, counts = value_counts(
        ((range_ids * num_heads + labels) * num_heads + pred)[labels >= 0]
    )
    actual = codes // num_heads % num_heads
    predicted = codes % num_heads
    offsets = np.searchsorted(
        codes, np.arange(len(bounds)) * num_heads * num_heads
    ).tolist()
    return [
        (actual[start:end], predicted[start:end], counts[start:end])
        for start, end in pairwise(offsets)
    ]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute softmax over the first axis, subtracting the maximum logit first to avoid overflow."""
    scores = logits - logits.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def argmax_head(scores: np.ndarray, tolerance: float = 0.0) -> np.ndarray:
    """Return, for each voxel, the lowest head index whose score is within `tolerance` of the maximum."""
    if not tolerance:
        return scores.argmax(axis=0)
    return (scores >= scores.max(axis=0) - tolerance).argmax(axis=0)
