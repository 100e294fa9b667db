"""Streaming jobs that monitor training runs in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, window

from voxelmill.operators import history, sessions, steps
from voxelmill.operators.groups import deduplicate_stream
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace
from voxelmill.streaming.runner import run_stream

LATE_AFTER = "1 hour"

_EPOCH_METRICS = """
    run_id bigint, epoch int, attempt int, batches bigint, train_loss double, val_loss double,
    mean_fg_dice double"""
_RUN_STATUS = "run_id bigint, epochs bigint, last_epoch int, ema_fg_dice double, best_epoch int, best_ema double"


def stream_epoch_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain `epoch_metrics`: the losses and Dice score of each epoch's latest attempt."""
    workspace = Workspace(spark, out)
    updates = steps.attempt_totals(InputTables(spark, data_dir).stream("step_outputs"))
    totals_table = workspace.table(
        "attempt_totals", updates.schema, [*steps.ATTEMPT_KEY, "class_no"]
    )
    metrics_table = workspace.table("epoch_metrics", _EPOCH_METRICS, steps.EPOCH_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.write_batch(batch_df, batch_id)
        metrics_table.write_batch(
            steps.summarize_epochs(
                totals_table.read_matching(batch_df, steps.EPOCH_KEY)
            ),
            batch_id,
        )

    run_stream(updates, workspace, "epoch_metrics", process_batch, every)
    return metrics_table.read()


def stream_best_epoch(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain `best_epochs`: each run's smoothed Dice score and best epoch, including late corrections."""
    workspace = Workspace(spark, out)
    updates = history.dice_history(InputTables(spark, data_dir).stream("metric_log"))
    history_table = workspace.table("dice_history", updates.schema, steps.EPOCH_KEY)
    status_table = workspace.table("best_epochs", _RUN_STATUS, ["run_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.write_batch(batch_df, batch_id)
        status_table.write_batch(
            history.run_status(history_table.read_matching(batch_df, ["run_id"])),
            batch_id,
        )

    run_stream(updates, workspace, "best_epochs", process_batch, every)
    # A correction can remove a run's only finite value, leaving a row with zero epochs.
    return status_table.read().filter("epochs > 0")


def stream_step_throughput(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain `hourly_throughput`: batch counts, active runs and busy time, grouped by batch start hour and phase."""
    workspace = Workspace(spark, out)
    group_keys = ["hour_start", "phase"]
    derived_columns = {
        "hour_start": window("started_at", "1 hour").start,
        "seconds": steps.step_seconds(),
        "late": expr(f"logged_at > started_at + INTERVAL '{LATE_AFTER}'"),
    }
    step_outputs = (
        InputTables(spark, data_dir).stream("step_outputs").withColumns(derived_columns)
    )
    # Streaming does not support distinct aggregations, so deduplicate runs per hour and phase, then count them.
    distinct_runs = deduplicate_stream(
        step_outputs.select(*group_keys, col("run_id").alias("new_run")),
        [*group_keys, "new_run"],
    )
    updates = (
        steps.deduplicate_steps(step_outputs, *derived_columns)
        .unionByName(distinct_runs, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            count("batch_no").alias("batches"),
            count("new_run").alias("runs"),
            expr("coalesce(sum(seconds), 0)").alias("busy_seconds"),
            count_if("late").alias("late_batches"),
        )
    )
    throughput_table = workspace.table("hourly_throughput", updates.schema, group_keys)
    run_stream(
        updates, workspace, "hourly_throughput", throughput_table.write_batch, every
    )
    return throughput_table.read()


def stream_run_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain `run_sessions`: each run's periods of continuous activity, which reveal stalls and restarts."""
    workspace = Workspace(spark, out)
    step_outputs = steps.deduplicate_steps(
        InputTables(spark, data_dir).stream("step_outputs"), "started_at"
    )
    sessions_table = workspace.table(
        "run_sessions", sessions.SESSION_SCHEMA, ["run_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.write_batch(
            sessions.extend_sessions(
                sessions_table.read_matching(batch_df, ["run_id"]), batch_df
            ),
            batch_id,
        )

    run_stream(step_outputs, workspace, "run_sessions", process_batch, every)
    return sessions_table.read()
