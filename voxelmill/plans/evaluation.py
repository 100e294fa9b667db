"""Evaluate, summarise, inspect and post-process the segmentations exported by runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import bootstrap, components, evaluation, surfaces
from voxelmill.operators.tiles import prefilter_by_cases, list_stored_cases
from voxelmill.plans.launches import resolve_runs
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def _load_export_masks(tables: InputTables) -> DataFrame:
    return evaluation.labelled_masks(
        prefilter_by_cases(tables["case_tiles"], tables["predicted_tiles"])
    )


def _join_predictions_with_masks(tables: InputTables) -> DataFrame:
    return evaluation.with_masks(tables["predicted_tiles"], _load_export_masks(tables))


def _compute_case_metrics(tables: InputTables) -> DataFrame:
    return evaluation.score_cases(_join_predictions_with_masks(tables), tables.datasets)


def validate_cases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score every export against its mask, per class. Writes `case_metrics` and `quarantine/predicted_tiles`."""
    tables = InputTables(spark, data_dir)
    rejected = evaluation.find_rejected_predictions(
        tables["predicted_tiles"], list_stored_cases(tables["case_tiles"])
    )
    outputs = {
        "case_metrics": _compute_case_metrics(tables),
        "quarantine/predicted_tiles": rejected,
    }
    return Workspace(spark, out).publish_all(outputs)[0]


def validation_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute mean and pooled Dice per run, tag and class, plus the foreground mean. Writes `validation_summary`."""
    summary = evaluation.summarize_metrics(
        _compute_case_metrics(InputTables(spark, data_dir))
    )
    return Workspace(spark, out).publish(
        "validation_summary", summary.sortWithinPartitions("run_id", "tag")
    )


def cross_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the exports of all five folds into one out-of-fold score per dataset, configuration and class."""
    tables = InputTables(spark, data_dir)
    return evaluation.out_of_fold_summary(
        _compute_case_metrics(tables), resolve_runs(tables)
    )


def best_versus_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's best and final checkpoints on the cases that both segmented."""
    return evaluation.compare_best_to_final(
        _compute_case_metrics(InputTables(spark, data_dir))
    )


def worst_cases(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the lowest-Dice cases per run and class, for manual review."""
    return evaluation.find_worst_cases(
        _compute_case_metrics(InputTables(spark, data_dir)), places
    )


def dice_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's mean Dice over cases. Requires at least ten cases."""
    metrics = _compute_case_metrics(InputTables(spark, data_dir))
    intervals = bootstrap.bootstrap_mean(
        metrics, evaluation.RUN_CLASS_KEY, "case_id", "dice"
    )
    return intervals.toDF(
        *evaluation.RUN_CLASS_KEY, "cases", "mean_dice", "dice_low", "dice_high"
    )


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix of true versus predicted labels."""
    return evaluation.label_confusion(
        _join_predictions_with_masks(InputTables(spark, data_dir))
    )


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's exports cover its validation fold and contain no leaked training cases."""
    tables = InputTables(spark, data_dir)
    cases = list_stored_cases(tables["case_tiles"])
    return evaluation.export_coverage(
        tables["predicted_tiles"], cases, resolve_runs(tables)
    )


def surface_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distances between predicted and ground-truth boundaries, which Dice does not capture."""
    return surfaces.surface_distances(
        _join_predictions_with_masks(InputTables(spark, data_dir))
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of every export, with their size and position."""
    return components.ConnectedComponents(
        InputTables(spark, data_dir)["predicted_tiles"]
    ).describe()


def keep_largest_component(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Keep only each export's largest connected component and report the change in Dice. Writes `cleaned_tiles`."""
    tables = InputTables(spark, data_dir)
    cleaned_tiles, component_stats = components.ConnectedComponents(
        tables["predicted_tiles"], by_label=False
    ).keep_largest()
    cleaned_tiles = Workspace(spark, out).publish("cleaned_tiles", cleaned_tiles)
    dice_change = components.foreground_dice_change(
        cleaned_tiles, _load_export_masks(tables)
    )
    return component_stats.join(dice_change, list(evaluation.EXPORT_KEY), "left")
