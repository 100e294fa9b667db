"""Query the results of a training launch as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from voxelmill.functions.scalars import dice, finite_or_null
from voxelmill.models import Model, Softmax
from voxelmill.operators import evaluation, history, inference
from voxelmill.sources.workspace import Workspace


@dataclass(frozen=True)
class TrainingResults:
    """Results of a training launch. `runs` has one row per launched run, mirroring the workspace's `runs` table."""

    workspace: Workspace
    runs: DataFrame

    def epochs(self, *run_columns: str) -> DataFrame:
        """Return `run_columns`, epoch, losses and mean_fg_dice for each logged epoch. Undefined metrics are null."""
        epoch_metrics = history.progress_table(self.workspace.metric_log.read()).join(
            self.runs, "run_id"
        )
        losses = (
            finite_or_null(name).alias(name) for name in ("train_loss", "val_loss")
        )
        return epoch_metrics.select(*run_columns, "epoch", *losses, "mean_fg_dice")

    def final_params(self) -> DataFrame:
        """Return one row per parameter of each run's final checkpoint."""
        return (
            self.workspace.checkpoints.load()
            .filter("tag = 'final'")
            .join(self.runs, "run_id")
        )

    def models(self, model: Model = Softmax(), tag: str = "final") -> DataFrame:
        """Return each run's checkpoint with the given tag as a models table."""
        runs = self.runs.select(
            "run_id", "dataset_name", "channels", "heads", "fold", "patch_size"
        )
        return inference.get_latest_models(
            self.workspace.checkpoints, runs, tag, ["run_id"], model
        )

    def label_pairs(self, *group_columns: str) -> DataFrame:
        """Return validation confusion counts (`voxels`) with run_id, dataset_name, `group_columns`, label and pred."""
        validated_tags = self.runs.selectExpr("run_id", "validated_tag AS tag")
        tiles = self.workspace.segmentations.read().join(
            validated_tags, ["run_id", "tag"], "left_semi"
        )
        return evaluation.explode_confusion_counts(
            tiles, ["run_id", "dataset_name", *group_columns]
        )

    def class_scores(self, datasets: DataFrame, *group_columns: str) -> DataFrame:
        """Compute tp, fp, fn, true_voxels and dice per run_id, dataset_name, `group_columns` and class."""
        counts = evaluation.class_counts(
            self.label_pairs(*group_columns),
            datasets,
            ["run_id", "dataset_name", *group_columns],
        )
        return counts.withColumns({"true_voxels": expr("tp + fn"), "dice": dice()})

    def with_pooled_dice(self, datasets: DataFrame) -> DataFrame:
        """Return `runs` with each run's validation `dice`, micro-averaged over all classes."""
        counts = (
            self.class_scores(datasets)
            .groupBy("run_id")
            .agg(*evaluation.count_aggregates())
        )
        return self.runs.join(
            counts.select("run_id", dice().alias("dice")), "run_id", "left"
        )
