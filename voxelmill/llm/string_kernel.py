"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine on its Nyström features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from voxelmill.llm.ragged import code_points, concat_ranges, is_run_start, prefix_sums

ORDER = 3
MAX_GAPS = 3
DECAY = 0.7
POWER = 2

_WORDS_PER_BATCH = 512


def subsequence_features(words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of L2-normalized sparse feature vectors: word indices, and each entry's row, key and weight.

    A feature is a subsequence of `ORDER` characters of the word, which is padded with a space at each end. Each
    occurrence with up to `MAX_GAPS` skipped characters contributes `DECAY ** n_skipped` to its weight.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        positions = np.array(
            [
                (first, *rest)
                for first in range(length + 2)
                for rest in combinations(
                    range(first + 1, min(first + ORDER + MAX_GAPS, length + 2)),
                    ORDER - 1,
                )
            ]
        )
        decays = DECAY ** (positions[:, -1] - positions[:, 0] + 1 - ORDER)
        same_length = np.flatnonzero(lengths == length)
        for start in range(0, len(same_length), _WORDS_PER_BATCH):
            word_indices = same_length[start : start + _WORDS_PER_BATCH]
            padded = (
                " " + "  ".join([words[index] for index in word_indices.tolist()]) + " "
            )
            codes = code_points(padded).reshape(len(word_indices), -1).astype(np.int64)
            keys = sum(
                codes.take(positions[:, i], axis=1) << (21 * i) for i in range(ORDER)
            )
            sort_order = np.argsort(keys, axis=1)
            keys = np.take_along_axis(keys, sort_order, axis=1).ravel()
            is_first = is_run_start(keys)
            is_first[:: len(positions)] = True
            run_starts = np.flatnonzero(is_first)
            rows = run_starts // len(positions)
            weights = np.bincount(np.cumsum(is_first) - 1, decays[sort_order].ravel())
            yield word_indices, rows, keys[run_starts], weights / np.sqrt(
                np.bincount(rows, weights**2)
            )[rows]


class LandmarkIndex:
    """Inverted index from subsequences to the landmark words that all other words are compared with."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        batches = [
            (indices[rows], keys, weights)
            for indices, rows, keys, weights in subsequence_features(self.words)
        ]
        landmark_ids, keys, weights = map(np.concatenate, zip(*batches))
        sort_order = np.argsort(keys, kind="stable")
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._counts = counts
        self._starts = prefix_sums(counts)
        self._owners = landmark_ids[sort_order]
        self._weights = weights[sort_order]

    def project(self, words: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the word-landmark kernel matrix by `matrix`, in batches to avoid materializing the full kernel."""
        result = np.empty((len(words), *matrix.shape[1:]))
        for word_indices, rows, keys, weights in subsequence_features(words):
            feature_ids = self._keys.get_indexer(keys)
            matched = np.flatnonzero(feature_ids >= 0)
            counts = self._counts[feature_ids[matched]]
            postings = concat_ranges(self._starts[feature_ids[matched]], counts)
            flat_indices = (
                np.repeat(rows[matched] * len(self.words), counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, len(word_indices) * len(self.words)
            ).reshape(len(word_indices), -1)
            result[word_indices] = cosines**POWER @ matrix
        return result

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection matrix, under which inner products of words approximate their kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words)))
        )
        is_positive = eigenvalues > 1e-8
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize `|w|^2 / 2 + sum(cost * max(0, 1 - label * (w.x + bias))^2)`.

    Labels are -1 or +1. Uses Newton's method in the primal (Keerthi and DeCoste, 2005) with a backtracking line
    search that halves the step until the objective decreases.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2 / 2
            + costs @ np.maximum(0, 1 - labels * (design_matrix @ weights)) ** 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        support = labels * (design_matrix @ weights) < 1
        weighted = design_matrix[support].T * (2 * costs[support])
        step = (
            np.linalg.solve(
                np.diag(penalty) + weighted @ design_matrix[support],
                weighted @ labels[support],
            )
            - weights
        )
        while np.abs(step).max() > 1e-6 and objective(weights + step) >= objective(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights += step
    return weights[:-1], float(weights[-1])
