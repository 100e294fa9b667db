"""Compute metrics from each run's stored validation patch scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import patch_scores
from voxelmill.plans.launches import resolve_runs
from voxelmill.sources.tables import InputTables


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hard true positives, false positives and false negatives per validation batch and class or region."""
    tables = InputTables(spark, data_dir)
    return patch_scores.confusion_counts(
        tables["val_patches"], resolve_runs(tables), tables.datasets
    )


def dice_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Dice score per epoch and named class or region."""
    tables = InputTables(spark, data_dir)
    return patch_scores.dice_per_class(
        tables["val_patches"], resolve_runs(tables), tables.datasets
    )


def mean_foreground_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean foreground Dice per run and epoch from raw scores and labels."""
    return patch_scores.mean_foreground_dice(
        InputTables(spark, data_dir)["val_patches"]
    )


def segmentation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy plus soft Dice loss for each validation batch."""
    return patch_scores.segmentation_loss(InputTables(spark, data_dir)["val_patches"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate softmax scores with temperature scaling, fitting one temperature per run."""
    return patch_scores.calibrate(InputTables(spark, data_dir)["val_patches"])


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confidence quantiles, separately for correctly classified and misclassified voxels."""
    return patch_scores.confidence_quantiles(
        InputTables(spark, data_dir)["val_patches"]
    )


def class_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of each foreground head's scores."""
    return patch_scores.class_ranking_auc(InputTables(spark, data_dir)["val_patches"])


def validated_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cases contributing to each run's Dice, since batches are sampled with replacement."""
    return patch_scores.validated_case_counts(
        InputTables(spark, data_dir)["val_patches"]
    )
