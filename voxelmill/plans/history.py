"""Training reports and checkpoint decisions derived from the metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.operators import history
from voxelmill.plans.launches import resolve_runs
from voxelmill.sources.tables import InputTables


def _load_metric_entries(tables: InputTables) -> DataFrame:
    return history.get_latest_entries(tables["metric_log"])


def _load_dice_history(tables: InputTables) -> DataFrame:
    return history.dice_history(tables["metric_log"])


def progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the metric log to one row per run and epoch, for plotting training progress."""
    return history.progress_table(_load_metric_entries(InputTables(spark, data_dir)))


def latest_epoch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest completed epoch, rounded to the precision of a training log."""
    return history.latest_epoch_report(
        _load_metric_entries(InputTables(spark, data_dir))
    )


def ema_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each run's mean foreground Dice."""
    return history.with_moving_average(_load_dice_history(InputTables(spark, data_dir)))


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each epoch whose smoothed Dice exceeds that of all earlier epochs in its run."""
    return history.with_best_epoch(
        _load_dice_history(InputTables(spark, data_dir))
    ).drop("mean_fg_dice", "ema_fg_dice")


def checkpoint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periodic, best and final checkpoints that each run should save, based on its history."""
    tables = InputTables(spark, data_dir)
    return history.checkpoint_events(
        _load_dice_history(tables), tables["training_runs"]
    )


def run_leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top runs per dataset and fold, ranked by smoothed Dice."""
    tables = InputTables(spark, data_dir)
    return history.leaderboard(_load_dice_history(tables), resolve_runs(tables), places)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of Dice per dataset, configuration and epoch, across all folds and runs."""
    tables = InputTables(spark, data_dir)
    return history.learning_curves(_load_dice_history(tables), resolve_runs(tables))
