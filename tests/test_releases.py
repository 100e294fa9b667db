"""Tests for release packages of fold models, compared with a reference ensemble of bfloat16-rounded weights."""

from pathlib import Path

import numpy as np
import pytest

from tests import awkward, brute
from tests.comparing import assert_same_rows
from voxelmill.operators.releases import from_bfloat16, to_bfloat16
from voxelmill.plans import common_sql, releases
from voxelmill.sources.workspace import Workspace

# All finite, non-negative bfloat16 values in ascending order, indexed by bit pattern.
BFLOAT16_VALUES = (
    (np.arange(0x7F80, dtype=np.uint32) << 16).view(np.float32).astype(float)
)


def nearest_bfloat(value: float) -> float:
    upper = min(np.searchsorted(BFLOAT16_VALUES, abs(value)), len(BFLOAT16_VALUES) - 1)
    index = min(
        {max(upper - 1, 0), upper},
        key=lambda i: (
            abs(BFLOAT16_VALUES[i] - min(abs(value), BFLOAT16_VALUES[-1])),
            i % 2,
        ),
    )
    return float(np.copysign(BFLOAT16_VALUES[index], value))


def test_bfloat16_rounds_to_nearest_finite_value_with_ties_to_even():
    midpoints = (BFLOAT16_VALUES[1:] + BFLOAT16_VALUES[:-1])[::37] / 2
    values = np.concatenate(
        [
            midpoints,
            np.nextafter(midpoints, 0),
            -np.nextafter(midpoints, np.inf),
            [0, 3.4e38, -1e300],
        ]
    )
    assert from_bfloat16(to_bfloat16(values).tobytes()).tolist() == list(
        map(nearest_bfloat, values)
    )


def test_ensemble_averages_scores_of_rounded_fold_models(spark, data_dir, out):
    members = brute.query(
        data_dir,
        f"""SELECT dataset_name, configuration, fold, checkpoint_id, weights
            FROM {common_sql.COMPLETE_CHECKPOINTS} s JOIN {common_sql.RUNS} USING (run_id)
            JOIN {common_sql.PLANS} USING (dataset_name, plans_name, configuration)
            WHERE tag = 'final' AND s.architecture = 'softmax' AND param_count = heads * (channels + 1)
              AND plans_name = 'basePlans' AND fold != 'all'
            QUALIFY row_number() OVER (PARTITION BY dataset_name, configuration, fold {common_sql.ORDER_BY_LATEST_SAVE}) = 1""",
    )
    expected = []
    files = brute.load_current_files(data_dir)
    for (name, configuration), folds in brute.group_by_key(sorted(members), 2).items():
        (channels, heads), (_, checkpoint_ids, fold_weights) = brute.datasets(data_dir)[
            name
        ], zip(*folds)
        for case_id, (case_dataset, file_id, data, _) in files.items():
            if case_dataset == name and len(data) == channels:
                voxels = brute.Voxels(
                    [], data.reshape(channels, -1).T.astype(float), [], heads
                )
                scores = np.mean(
                    [
                        voxels.scores(list(map(nearest_bfloat, weights)))
                        for weights in fold_weights
                    ],
                    axis=0,
                )
                max_scores = scores.max(axis=1, keepdims=True)
                pred = (scores >= max_scores - 1e-9).argmax(axis=1).tolist()
                expected.append(
                    (
                        name,
                        configuration,
                        case_id,
                        file_id,
                        list(checkpoint_ids),
                        pred,
                        float(max_scores.mean()),
                    )
                )
    assert expected
    assert_same_rows(releases.release_fold_ensemble(spark, data_dir, out), expected)

    plans = brute.query(
        data_dir,
        f"SELECT dataset_name, configuration, plans_name FROM {common_sql.PLANS}",
    )
    required_folds = {
        (*plan[:2], fold)
        for plan in plans
        if plan[2] == "basePlans"
        for fold in "01234"
    }
    missing_df = (
        Workspace(spark, out)
        .read("missing_folds")
        .select("dataset_name", "configuration", "fold")
    )
    assert_same_rows(missing_df, required_folds - {member[:3] for member in members})
    weight_sizes_df = (
        Workspace(spark, out)
        .read("releases/weights")
        .selectExpr("checkpoint_id", "length(bfloat16)")
    )
    assert_same_rows(
        weight_sizes_df, [(member[3], 2 * len(member[4])) for member in members]
    )


def test_relocated_package_requires_only_case_files(spark, tmp_path, out):
    training_dir = awkward.write_tables(
        tmp_path / "trained",
        dataset_files=awkward.dataset_files(),
        training_runs=[
            (
                1,
                "1",
                None,
                "3d",
                "2",
                1,
                1,
                1,
                1,
                "cpu",
                *[False] * 6,
                None,
                awkward.START,
            )
        ],
        checkpoint_saves=[(7, 1, "final", 0, 1, "softmax", 6, awkward.START)],
        checkpoint_params=[
            (7, param_no, weight, 0, 0)
            for param_no, weight in enumerate([0, 0, 3.4e38, 0, 3.39e38, 0])
        ],
    )
    releases_df = releases.package_releases(spark, training_dir, out)
    assert_same_rows(releases_df, [("Dataset001_Plain", "3d", "softmax", 6, [2], [7])])
    assert (
        "channel_names"
        in Workspace(spark, out).read("releases/manifests").first().description
    )

    content = awkward.to_npz_bytes(data=np.array([[[[3e38, -1, 0]]]], np.float32))
    files = [
        (1, 9, "Dataset001_Plain", awkward.START, content),
        (2, 9, "Dataset001_Plain", awkward.START, b""),
    ]
    input_dir = awkward.write_tables(tmp_path / "site", case_files=files)
    package_dir = Path(out).rename(tmp_path / "shipped")
    result_df = releases.segment_with_releases(
        spark, input_dir, str(package_dir), out, save_probabilities=True
    )
    assert_same_rows(
        result_df,
        [("Dataset001_Plain", "3d", 9, 1, [7], [1, 0, 0], (1 / 2 + 1 + 1 / 3) / 3)],
    )
    scores = Workspace(spark, out).read("release_segmentations").first().scores
    assert scores == pytest.approx([0, 1, 1 / 3, 0.5, 0, 1 / 3, 0.5, 0, 1 / 3])


def test_release_is_empty_without_checkpoints(spark, tmp_path):
    tables = {
        name: awkward.generate_tables()[name]
        for name in ("dataset_files", "case_files")
    }
    assert releases.release_fold_ensemble(
        spark, awkward.write_tables(tmp_path, **tables)
    ).isEmpty()
