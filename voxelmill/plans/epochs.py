"""Finalize epochs and runs from worker step outputs, and diagnose lost time and work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import materialize
from voxelmill.functions.scalars import seconds_between
from voxelmill.operators import history, steps
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def close_validation_epochs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate counts and losses across workers into per-epoch Dice and validation loss, and log both."""
    epochs = materialize(
        steps.validation_epochs(InputTables(spark, data_dir)["step_outputs"]),
        "validations",
    )
    Workspace(spark, out).metric_log.write(history.unpivot_epochs(epochs))
    return epochs


def close_epochs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each validated epoch and flag the checkpoints to save. Writes `progress` and `due_saves`."""
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    epochs = steps.epoch_metrics(tables["step_outputs"]).filter("val_batches > 0")
    metric_cols = ["run_id", "epoch", "train_loss", "val_loss", "mean_fg_dice"]
    epochs = materialize(
        epochs.select(
            *metric_cols, seconds_between("started_at", "ended_at").alias("seconds")
        ),
        "epochs",
    )
    flagged_epochs = history.with_save_flags(epochs, tables["training_runs"])
    report = flagged_epochs.select(
        *metric_cols, "ema_fg_dice", "seconds", "save_latest", "save_best"
    )
    progress = workspace.publish("progress", report)
    workspace.publish("due_saves", history.due_saves(progress, ("latest", "best")))
    return progress


def finish_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute each run's completion status and total duration. Writes `run_status`, and `checkpoint_saves`
    without the `latest` checkpoints superseded by a `final` one."""
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    saves = tables["checkpoint_saves"]
    status = workspace.publish(
        "run_status",
        steps.run_completion_status(
            tables["step_outputs"], tables["training_runs"], saves
        ),
    )
    superseded_keys = status.filter("latest_to_drop > 0").selectExpr(
        "run_id", "'latest' AS tag"
    )
    workspace.publish(
        "checkpoint_saves",
        saves.join(superseded_keys, ["run_id", "tag"], "left_anti").select(
            saves.columns
        ),
    )
    return status


def log_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert every reported epoch into the `metric_log` store, replacing any existing entries for that epoch.

    A new store is seeded with the latest entries of the `metric_log` input table. Returns the full log.
    """
    tables = InputTables(spark, data_dir)
    metric_log = Workspace(spark, out).metric_log
    if not metric_log.exists():
        metric_log.write(history.get_latest_entries(tables["metric_log"]))
    metric_log.write(
        history.unpivot_epochs(steps.epoch_metrics(tables["step_outputs"]))
    )
    return metric_log.read()


def reduce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reported validation counts per epoch and class across batches and workers."""
    return steps.aggregate_validation_counts(
        InputTables(spark, data_dir)["step_outputs"]
    )


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training and validation loss per epoch across all workers."""
    return steps.epoch_loss(InputTables(spark, data_dir)["step_outputs"])


def durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wall-clock duration of every epoch and run."""
    return steps.compute_durations(InputTables(spark, data_dir)["step_outputs"])


def time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each attempt's wall-clock time by phase, to show validation and checkpointing overhead."""
    return steps.time_breakdown(InputTables(spark, data_dir)["step_outputs"])


def incomplete_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find epochs whose aggregated metrics are unreliable because workers are missing or out of sync."""
    tables = InputTables(spark, data_dir)
    return steps.find_incomplete_epochs(tables["step_outputs"], tables["training_runs"])


def straggler_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the stragglers that slow down synchronous training, and how long the other workers wait."""
    return steps.find_straggler_workers(InputTables(spark, data_dir)["step_outputs"])


def step_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail quantiles of batch duration per run and phase."""
    return steps.step_time_quantiles(InputTables(spark, data_dir)["step_outputs"])


def restart_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the work each run lost to restarts, to help tune the checkpoint interval."""
    return steps.restart_cost(InputTables(spark, data_dir)["step_outputs"])


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose training loss became NaN or infinite, and the checkpoint to roll back to."""
    tables = InputTables(spark, data_dir)
    return steps.find_diverged_runs(tables["step_outputs"], tables["checkpoint_saves"])
