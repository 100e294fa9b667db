"""Plain single-machine versions of what the jobs compute, for tables that fit in memory."""

from __future__ import annotations

import hashlib
import io
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np

from tests.comparing import connect
from voxelmill.plans import common_sql as sql


@cache
def query(folder: str, statement: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(statement).fetchall()


def group_by_key(rows, width: int) -> dict[tuple, list[tuple]]:
    """The rest of each row, by its first `width` columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:width])].append(tuple(row[width:]))
    return groups


def assign_fold(case_id: int) -> int:
    return int(hashlib.md5(f"42:{case_id}".encode()).hexdigest()[:8], 16) % 5


def datasets(folder: str) -> dict[str, tuple[int, int]]:
    """Channels and heads by dataset."""
    return {
        row[0]: row[1:]
        for row in query(
            folder, f"SELECT dataset_name, channels, heads FROM {sql.DATASETS}"
        )
    }


def load_classes(folder: str, dataset: str) -> dict[str, list[int]]:
    return {
        name: members
        for owner, name, members in query(folder, f"FROM {sql.CLASSES}")
        if owner == dataset
    }


def decode(content: bytes | None):
    try:
        arrays = dict(np.load(io.BytesIO(content)))
    except Exception:
        return None
    data, seg = arrays.get("data"), arrays.get("seg")
    if (
        data is None
        or data.dtype != np.float32
        or data.ndim != 4
        or not data.size
        or not np.isfinite(data).all()
    ):
        return None
    if seg is not None and (seg.dtype != np.int16 or seg.shape != (1, *data.shape[1:])):
        return None
    return data, None if seg is None else seg[0]


def load_current_files(folder: str) -> dict[int, tuple]:
    """dataset_name, file_id, image and mask by case."""
    files = query(
        folder,
        "SELECT case_id, dataset_name, file_id, file_bytes FROM case_files ORDER BY modified_at, file_id",
    )
    return {
        case_id: (name, file_id, *arrays)
        for case_id, name, file_id, content in files
        if (arrays := decode(content))
    }


class Voxels:
    """The valid voxels of a dataset, or a part of them."""

    def __init__(self, case_ids, features, labels, heads: int):
        self.case_ids = np.array(case_ids)
        self.features = np.array(features)
        self.labels = np.array(labels)
        self.heads = heads

    def __len__(self) -> int:
        return len(self.labels)

    def split(self, fold: int | str) -> tuple[Voxels, Voxels]:
        if fold == "all":
            return self, self
        held = np.isin(
            self.case_ids,
            [
                case
                for case in set(self.case_ids.tolist())
                if assign_fold(case) == int(fold)
            ],
        )
        return tuple(
            Voxels(self.case_ids[k], self.features[k], self.labels[k], self.heads)
            for k in (~held, held)
        )

    @property
    def cases(self) -> int:
        return len(set(self.case_ids))

    def scores(self, weights) -> np.ndarray:
        table = np.reshape(weights, (self.heads, -1))
        logits = (self.features[:, None, :] * table[:, :-1]).sum(axis=2) + table[:, -1]
        powers = np.exp(logits - logits.real.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def loss(self, weights):
        scores = self.scores(weights)
        truth = np.eye(self.heads)[self.labels]
        own = (scores * truth).sum(axis=1)
        soft_dice = (2 * (scores * truth).sum(axis=0) / (scores + truth).sum(axis=0))[
            1:
        ].mean()
        return -np.log(np.where(own.real > 1e-12, own, 1e-12)).mean() + 1 - soft_dice

    def gradient(self, weights) -> np.ndarray:
        """By the complex-step method, which is exact to the last bits and needs no calculus."""
        return np.array(
            [
                self.loss(weights + 1e-30j * unit).imag / 1e-30
                for unit in np.eye(len(weights))
            ]
        )

    def counts(self, weights, members) -> np.ndarray:
        """tp, fp and fn."""
        true = np.isin(self.labels, members)
        predicted = np.isin(self.scores(weights).argmax(axis=1), members)
        return np.array(
            [
                (true & predicted).sum(),
                (~true & predicted).sum(),
                (true & ~predicted).sum(),
            ]
        )


def dice(tp, fp, fn) -> float | None:
    return float(2 * tp / (2 * tp + fp + fn)) if tp + fp + fn else None


@cache
def valid_voxels(folder: str) -> dict[str, Voxels]:
    rows = query(
        folder,
        f"SELECT dataset_name, heads, case_id, features, label FROM {sql.VALID_VOXELS}",
    )
    return {
        name: Voxels(*zip(*voxels), heads)
        for (name, heads), voxels in group_by_key(rows, 2).items()
    }


def run_adamw(voxels: Voxels, rate_at, steps: int, start=None) -> list[tuple]:
    """Weights and both moments before the first step and after each, from `start` or zeros, on full batches."""
    states = [
        (
            (
                np.zeros(voxels.heads * (voxels.features.shape[1] + 1))
                if start is None
                else start
            ),
            0,
            0,
        )
    ]
    for t in range(1, steps + 1):
        weights, m, v = states[-1]
        gradient = voxels.gradient(weights)
        gradient *= min(1, 0.3 / np.linalg.norm(gradient))
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        states.append(
            (
                weights
                - rate_at(t)
                * (m / (1 - 0.9**t))
                / (np.sqrt(v / (1 - 0.999**t)) + 1e-8),
                m,
                v,
            )
        )
    return states


def sliding_window_scores(
    image: np.ndarray, patch: tuple, logits_of, heads: int
) -> np.ndarray:
    """Softmax scores of a whole image from half-overlapping windows with Gaussian weights."""
    size = image.shape[1:]
    total = np.zeros((heads, *image.shape[1:]))
    extent = np.minimum(patch, size)
    weight = np.exp(
        -sum(
            (i - (d - 1) / 2) ** 2 / (2 * (d / 8) ** 2)
            for i, d in zip(np.indices(extent), extent)
        )
    )
    for origin in product(
        *(
            {*range(0, n - d, max(p // 2, 1)), n - d}
            for n, d, p in zip(size, extent, patch)
        )
    ):
        window = ..., *map(slice, origin, origin + extent)
        powers = np.exp(logits_of(image[window])).reshape(heads, *extent)
        total[window] += weight * powers / powers.sum(axis=0)
    return total / total.sum(axis=0)


def neighbours(point: tuple) -> list[tuple]:
    return [
        (*point[:axis], point[axis] + step, *point[axis + 1 :])
        for axis in range(3)
        for step in (-1, 1)
    ]


def components(labels: dict[tuple, int]) -> list[list[tuple]]:
    """The sorted voxels of each set of equal foreground labels that share faces, by flood fill."""
    left = {point for point, label in labels.items() if label}
    found = []
    while left:
        members = [left.pop()]
        for point in members:
            joining = [
                other
                for other in neighbours(point)
                if other in left and labels[other] == labels[point]
            ]
            left.difference_update(joining)
            members += joining
        found.append(sorted(members))
    return sorted(found)


def surface_distances(true: set, predicted: set) -> tuple:
    a, b = (
        np.array([p for p in points if not points.issuperset(neighbours(p))])
        for points in (true, predicted)
    )
    pooled = sorted(
        float(np.linalg.norm(other - point, axis=1).min())
        for own, other in ((a, b), (b, a))
        for point in own
    )
    return (
        len(a),
        len(b),
        float(np.mean(pooled)),
        pooled[-1],
        pooled[-(-95 * len(pooled) // 100) - 1],
    )
