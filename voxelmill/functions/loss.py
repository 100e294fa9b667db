"""Cross-entropy plus soft Dice loss, in a form that can be distributed over any number of tasks.

Soft Dice is a ratio of sums over the whole batch, so it is not a mean of per-voxel terms. Tasks therefore
return *partial sums*, and the loss and its gradient are computed from their total.

Scores are arrays of shape (heads, voxels), and every label is a head index.
"""

from __future__ import annotations

import numpy as np

MIN_SCORE = 1e-12

# The per-head rows of `loss_sums`: negative log-likelihood ("surprise") and score ("overlap") over the voxels with
# that label, score over all voxels ("mass"), and the number of voxels with that label ("truth").
LOSS_SUM_NAMES = ("surprise", "overlap", "mass", "truth")


def loss_sums(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the additive loss statistics for a set of voxels, with shape (len(LOSS_SUM_NAMES), heads)."""
    num_heads = len(scores)
    target_scores = scores[labels, np.arange(len(labels))]
    sums = np.empty((len(LOSS_SUM_NAMES), num_heads))
    sums[0] = np.bincount(
        labels, -np.log(np.maximum(target_scores, MIN_SCORE)), num_heads
    )
    sums[1] = np.bincount(labels, target_scores, num_heads)
    sums[2] = scores.sum(axis=1)
    sums[3] = np.bincount(labels, minlength=num_heads)
    return sums


def loss_and_derivatives(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the batch loss and its derivatives with respect to the NLL, intersection and score sums.

    The loss is NaN if no foreground head has any score or label.
    """
    nll, intersection, score_sum, label_count = sums
    denominator = score_sum + label_count
    denominator[0] = 0
    num_scored_heads = np.count_nonzero(denominator)
    denominator[denominator == 0] = np.inf
    derivatives = np.empty((3, len(denominator)))
    derivatives[0] = 1 / label_count.sum()
    derivatives[1] = -2 / max(num_scored_heads, 1) / denominator
    derivatives[2] = -derivatives[1] * intersection / denominator
    return (
        float(derivatives[0] @ nll + 1 + derivatives[1] @ intersection)
        if num_scored_heads
        else np.nan
    ), derivatives


def logit_gradient(
    scores: np.ndarray, labels: np.ndarray, derivatives: np.ndarray
) -> np.ndarray:
    """Backpropagate the derivatives for the NLL, intersection and score sums through softmax to the logits."""
    d_nll, d_intersection, d_score_sum = derivatives
    target_index = labels, np.arange(len(labels))
    target_scores = scores[target_index]
    target_term = d_intersection[labels] * target_scores - d_nll[labels] * (
        target_scores > MIN_SCORE
    )
    gradient = scores * (d_score_sum[:, None] - (d_score_sum @ scores + target_term))
    gradient[target_index] += target_term
    return gradient
