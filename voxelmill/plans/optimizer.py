"""Compute parameter updates from the gradients reported by workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from voxelmill.cluster import materialize
from voxelmill.operators import checkpoints, optimizer
from voxelmill.operators.optimizer import AdamW
from voxelmill.sources.blocks import to_blocks
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def average_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the gradients for each parameter and step across workers and accumulated micro-batches."""
    return optimizer.average_gradients(InputTables(spark, data_dir)["worker_gradients"])


def clip_gradients(
    spark: SparkSession, data_dir: str, max_norm: float = AdamW.max_norm
) -> DataFrame:
    """Clip each step's mean gradient to a global L2 norm of at most `max_norm`."""
    return optimizer.clip_gradients(average_gradients(spark, data_dir), max_norm)


def clipping_report(
    spark: SparkSession, data_dir: str, max_norm: float = AdamW.max_norm
) -> DataFrame:
    """Report each run's gradient clipping statistics and first overflow step, to help tune `max_norm`."""
    return optimizer.clipping_report(average_gradients(spark, data_dir), max_norm)


def _starts(tables: InputTables) -> DataFrame:
    """Return the checkpoint each run's optimizer resumes from: the latest complete one, regardless of tag."""
    return materialize(
        checkpoints.get_latest_complete_saves(*tables.checkpoints, ["run_id"]), "starts"
    )


def _load_pending_updates(
    tables: InputTables, start_checkpoints_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the optimizer state of the starting checkpoints, all reported gradients, and the pending steps."""
    state_df = optimizer.load_optimizer_state(
        start_checkpoints_df, tables["checkpoint_params"]
    )
    gradients_df = tables["worker_gradients"]
    return (
        state_df,
        gradients_df,
        optimizer.pending_steps(gradients_df, start_checkpoints_df),
    )


def adamw_step(spark: SparkSession, data_dir: str, adamw: AdamW = AdamW()) -> DataFrame:
    """Apply the next pending AdamW step to each run's checkpointed state."""
    tables = InputTables(spark, data_dir)
    return optimizer.apply_next_step(
        *_load_pending_updates(tables, _starts(tables)), adamw
    )


def adamw_replay(
    spark: SparkSession, data_dir: str, out: str | None = None, adamw: AdamW = AdamW()
) -> DataFrame:
    """Recover each run's state by replaying the gradients since its checkpoint, and save it as `latest`."""
    tables = InputTables(spark, data_dir)
    start_checkpoints_df = _starts(tables)
    recovered_df = materialize(
        optimizer.replay_steps(
            *_load_pending_updates(tables, start_checkpoints_df), adamw
        ),
        "recovered_state",
    )
    params_df = recovered_df.withColumn(
        "checkpoint_id", shiftrightunsigned(xxhash64("run_id", "step"), 1)
    )
    saves_df = (
        params_df.groupBy("checkpoint_id", "run_id", "step")
        .agg((F.max("param_no") + 1).alias("param_count"))
        .join(
            start_checkpoints_df.select("run_id", "epoch", "architecture"),
            "run_id",
            "left",
        )
        .selectExpr(
            "*",
            "'latest' AS tag",
            "convert_timezone('UTC', localtimestamp()) AS saved_at",
        )
    )
    Workspace(spark, out).checkpoints.write(
        saves_df.fillna("unknown", "architecture"), to_blocks(params_df)
    )
    return recovered_df
