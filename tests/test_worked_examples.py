"""Tests against hand-computed expected values."""

import numpy as np
import pytest

from tests import awkward
from tests.awkward import START
from tests.comparing import assert_same_rows
from voxelmill.operators.stitching import BlendAccumulator
from voxelmill.plans import epochs, history, optimizer, scores


def test_counts_are_summed_across_workers_before_computing_dice(spark, tmp_path):
    reports = [
        (0, 0, 0.5, [8, 0, 0], [1, 0, 0], [1, 2, 0]),
        (0, 1, 0.7, [0, 1, 0], [1, 1, 0], [1, 0, 0]),
        (1, 0, 0.3, [4, 2, 0], [0, 1, 0], [2, 1, 0]),
        (1, 1, 0.9, [0, 0, 0], [0, 1, 0], [0, 0, 0]),
    ]
    folder = awkward.write_tables(
        tmp_path, step_outputs=[(1, 1, 0, "val", *row, *[START] * 3) for row in reports]
    )
    metrics_df = epochs.close_validation_epochs(spark, folder).select(
        "dice", "mean_fg_dice", "val_loss"
    )
    assert_same_rows(metrics_df, [([0.8, 0.5, None], 0.65, 0.6)])


def test_segmentation_loss_for_two_voxels(spark, tmp_path):
    folder = awkward.write_tables(
        tmp_path, val_patches=[(1, 0, 0, 0, 0, 5, 2, [0, 1], [0.8, 0.4, 0.2, 0.6])] * 2
    )
    batch_loss = (
        scores.segmentation_loss(spark, folder)
        .select("ce", "soft_dice", "loss")
        .first()
    )
    assert tuple(batch_loss) == pytest.approx((0.366985, 0.666667, 0.700318), abs=1e-6)


def test_gradients_are_averaged_then_clipped_then_applied(spark, tmp_path):
    worker_grads = [[0.2, 0.6, 0.0], [0.4, 0.2, 0.0]]
    reports = [
        (1, 1, worker, 0, *entry)
        for worker, grads in enumerate(worker_grads)
        for entry in enumerate(grads)
    ]
    folder = awkward.write_tables(tmp_path, worker_gradients=reports)
    clipped_df = optimizer.clip_gradients(spark, folder).select(
        "param_no", "grad", "norm"
    )
    assert_same_rows(
        clipped_df, [(0, 0.18, 0.5), (1, 0.24, 0.5), (2, 0.0, 0.5)], tolerance=1e-6
    )
    state_df = optimizer.adamw_step(spark, folder).select(
        "param_no", "rate", "weight", "m", "v"
    )
    expected = [
        (0, 2e-6, -2e-6, 0.018, 3.24e-5),
        (1, 2e-6, -2e-6, 0.024, 5.76e-5),
        (2, 2e-6, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(state_df, expected, tolerance=1e-7)


def test_epoch_report_uses_binary_float_rounding(spark, tmp_path):
    metrics = {
        "train_losses": 0.00015,
        "val_losses": 0.00305,
        "epoch_end_timestamps": 1.0,
    }
    log = [
        (entry_id, 1, 0, name, None, value, START)
        for entry_id, (name, value) in enumerate(metrics.items())
    ]
    report = history.latest_epoch_report(
        spark, awkward.write_tables(tmp_path, metric_log=log)
    ).first()
    assert (report.train_loss, report.val_loss) == (0.0001, 0.0031)


def test_blending_weights_windows_and_breaks_ties_by_lowest_head():
    accumulator = BlendAccumulator.empty((0, 0, 0), 2, (1, 1, 2))
    for head_scores, weight in (
        ([[0.3, 0.5], [0.7, 0.5]], 1),
        ([[0.9, 0.5], [0.1, 0.5]], 0.25),
    ):
        accumulator.add(
            ..., np.reshape(head_scores, (2, 1, 1, 2)), np.full((1, 1, 2), weight)
        )
    assert accumulator.scores[:, 0, 0, 0] == pytest.approx([0.42, 0.58])
    assert accumulator.pred.ravel().tolist() == [1, 0]
