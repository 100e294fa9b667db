"""Tests for approximate results that are only guaranteed within a tolerance."""

import numpy as np
import pytest

from tests import brute
from tests.comparing import assert_same_rows, collect_rows
from voxelmill.operators.bootstrap import bootstrap_mean
from voxelmill.plans import (
    common_sql,
    epochs,
    evaluation,
    evaluation_sql,
    scores,
    scores_sql,
)


def test_step_time_quantiles_have_small_rank_error(spark, data_dir):
    durations_sql = f"SELECT run_id, phase, {common_sql.STEP_SECONDS} FROM {common_sql.STEPS} WHERE ended_at >= started_at"
    durations = brute.group_by_key(brute.query(data_dir, durations_sql), 2)
    actual = epochs.step_time_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(durations)
    for row in actual:
        seconds = np.ravel(durations[row[:2]])
        assert (row.batches, row.max_seconds) == (len(seconds), seconds.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (seconds < estimate).mean() <= quantile + 0.005 and (
                seconds <= estimate
            ).mean() >= quantile - 0.005


def test_calibration_loss_is_near_minimum(spark, data_dir):
    voxels = brute.query(
        data_dir,
        f"""SELECT run_id, epoch, by_head, label FROM {scores_sql.PATCH_VOXELS} WHERE label BETWEEN 0 AND heads - 1
            QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)""",
    )
    voxels_by_run = brute.group_by_key(voxels, 2)
    actual = scores.calibrate_scores(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(voxels_by_run)

    def cross_entropy(probabilities, labels, temperature):
        scaled = np.maximum(probabilities, 1e-6) ** (1 / temperature)
        return -np.log(
            scaled[np.arange(len(labels)), labels] / scaled.sum(axis=1)
        ).mean()

    for row in actual:
        epoch_data = [np.array(column) for column in zip(*voxels_by_run[row[:2]])]
        assert row.voxels == len(epoch_data[1]) and 0.1 <= row.temperature <= 10
        assert (row.loss_before, row.loss_after) == pytest.approx(
            (cross_entropy(*epoch_data, 1), cross_entropy(*epoch_data, row.temperature))
        )
        assert (
            row.loss_after
            <= min(
                cross_entropy(*epoch_data, temperature)
                for temperature in np.geomspace(0.1, 10, 600)
            )
            + 0.001
        )


def assert_bootstrap_interval(values: np.ndarray, low: float, high: float) -> None:
    means = np.random.default_rng(1).choice(values, (20_000, len(values))).mean(axis=1)
    bounds = (
        np.quantile(means, [0.005, 0.07, 0.93, 0.995])
        + np.array([-1, 1, -1, 1]) * 1e-12
    )
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_dice_confidence_intervals(spark, data_dir):
    dice_sql = f"""SELECT run_id, tag, dataset_name, class_name, dice FROM ({evaluation_sql.VALIDATE_CASES})
                 WHERE dice IS NOT NULL"""
    groups = {
        key: np.ravel(values)
        for key, values in brute.group_by_key(
            brute.query(data_dir, dice_sql), 4
        ).items()
    }
    actual = collect_rows(evaluation.dice_confidence_intervals(spark, data_dir))
    assert_same_rows(
        [row[:6] for row in actual],
        [(*key, len(dice), float(dice.mean())) for key, dice in groups.items()],
    )
    assert any(row[4] >= 10 for row in actual)
    for *key, case_count, _, low, high in actual:
        if case_count < 10:
            assert low is None and high is None
        else:
            assert_bootstrap_interval(groups[tuple(key)], low, high)


def test_chunked_bootstrap_matches_standard_bootstrap_regardless_of_partitioning(spark):
    groups = {
        "skewed": np.random.default_rng(2).random(333) ** 9,
        "one outlier": np.r_[0.0, np.ones(199)],
        "equal": np.ones(70),
    }
    rows = [
        (name, unit, float(value))
        for name, values in groups.items()
        for unit, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name string, unit int, value double")
    actual = collect_rows(bootstrap_mean(df, ["name"], "unit", "value", chunk_size=32))
    for name, _, _, low, high in actual:
        assert_bootstrap_interval(groups[name], low, high)
    assert_same_rows(
        bootstrap_mean(
            df.repartition(3, "value"), ["name"], "unit", "value", chunk_size=32
        ),
        actual,
    )
