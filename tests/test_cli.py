"""End-to-end CLI tests, from importing dataset folders to validating a trained model."""

import pytest

from tests import awkward, brute
from voxelmill import cli
from voxelmill.sources.workspace import Workspace


def test_import_unpack_train_and_validate(spark, tmp_path, out):
    root = awkward.write_dataset_folder(tmp_path / "preprocessed")
    data_dir = str(tmp_path / "tables")
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        '{"epochs": 900, "steps_per_epoch": 4, "val_batches": 1, "rate": 0.5, "warmup_steps": 0}'
    )

    cli.main(["import_folders", "--data", data_dir, "--root", root])
    cli.main(["unpack_cases", "--data", data_dir, "--out", data_dir])
    overrides = "--epochs 2 --betas 0.9 0.99 --eps 1e-6".split()
    train_args = ["train", "1", "3d", "all", "--data", data_dir, "--out", out]
    cli.main(
        [
            *train_args,
            "--settings-file",
            str(settings_file),
            *overrides,
            "--launch-id",
            "first",
        ]
    )
    cli.main(
        [
            *train_args,
            "--validation-only",
            "--val-best",
            "--save-probabilities",
            "--result",
            f"{tmp_path}/metrics",
        ]
    )

    metrics_df = spark.read.parquet(f"{tmp_path}/metrics")
    assert (
        metrics_df.count() == 25 * 2
        and brute.dice(*metrics_df.groupBy().sum("tp", "fp", "fn").first()) > 0.8
    )
    exports_df = (
        Workspace(spark, out)
        .segmentations.read()
        .selectExpr("tag", "scores IS NOT NULL")
        .distinct()
    )
    assert set(exports_df.collect()) == {("final", False), ("best", True)}


def test_help_lists_a_subcommand_for_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert len(cli.discover_jobs()) > 80 and all(
        name in help_tokens for name in cli.discover_jobs()
    )
