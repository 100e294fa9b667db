"""Jobs to retain, select, save, restore and audit checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from voxelmill.cluster import materialize
from voxelmill.operators import checkpoints
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def retain_checkpoints(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the saves kept by the retention policy. The rest are listed in `saves_to_delete` but not deleted."""
    saves = InputTables(spark, data_dir)["checkpoint_saves"]
    retained_saves = materialize(checkpoints.apply_retention(saves), "kept_saves")
    Workspace(spark, out).publish(
        "saves_to_delete", saves.join(retained_saves, "checkpoint_id", "left_anti")
    )
    return retained_saves.select(
        "run_id", "tag", "checkpoint_id", "epoch", "saved_at", "superseded"
    )


def select_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's starting checkpoint: a state to resume, final weights, pretrained weights or none."""
    tables = InputTables(spark, data_dir)
    selections = checkpoints.select_start_checkpoint(
        tables["training_runs"], tables["checkpoint_saves"]
    )
    return selections.select(
        "run_id", "action", "tag", "checkpoint_id", "warned", "error"
    )


def load_checkpoint(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load each run's initial state. Runs with an incomplete checkpoint are listed in `broken_starts`."""
    tables = InputTables(spark, data_dir)
    saves, params = tables.checkpoints
    selections = checkpoints.select_start_checkpoint(
        tables["training_runs"], saves
    ).filter("checkpoint_id IS NOT NULL")
    start_checkpoints = materialize(
        checkpoints.with_completeness(selections, params), "starts"
    )
    incomplete_checkpoints = start_checkpoints.filter("NOT whole").select(
        "run_id", "action", "tag", "checkpoint_id"
    )
    Workspace(spark, out).publish("broken_starts", incomplete_checkpoints)
    return checkpoints.load_initial_state(start_checkpoints.filter("whole"), params)


def save_checkpoint(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the listed checkpoints to the `checkpoints` store and read back every run and tag.

    The most recent complete checkpoint of each tag is saved last and supersedes the others. Incomplete
    checkpoints are rejected and listed in `quarantine/checkpoints`.
    """
    workspace = Workspace(spark, out)
    saves, params = InputTables(spark, data_dir).checkpoints
    rejected_saves = workspace.checkpoints.save(saves, params)
    workspace.publish("quarantine/checkpoints", rejected_saves)
    metadata_columns = ("run_id", "tag", "param_no", "checkpoint_id", "epoch", "step")
    return workspace.checkpoints.load().select(
        *metadata_columns, *checkpoints.STATE_COLUMNS
    )


def rotate_checkpoints(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the listed saves into the `checkpoints` store, which retains only checkpoints that can still be loaded.

    Each complete save replaces the previous one for its run and tag, and a `final` save also deletes `latest`.
    Incomplete saves are rejected and listed in `quarantine/checkpoints`. Returns each save's outcome, with the count
    and weight norm of its parameters still in storage. The job is idempotent, even after an interrupted run.
    """
    workspace = Workspace(spark, out)
    (saves, params), store = (
        InputTables(spark, data_dir).checkpoints,
        workspace.checkpoints,
    )
    rejected_saves = store.save(
        saves.withColumn("drops_latest", col("tag") == "final"), params
    )
    workspace.publish("quarantine/checkpoints", rejected_saves.select(saves.columns))

    applied_saves = (
        store.history()
        .select("checkpoint_id", "run_id", "tag", "saved_at", "drops_latest")
        .distinct()
    )
    outcomes = checkpoints.with_successors(applied_saves).select(
        "checkpoint_id", "outcome", "removed_by"
    )
    stored_stats = (
        store.stored_blocks()
        .groupBy("checkpoint_id")
        .agg(
            F.sum(size("weight")).alias("stored_params"),
            expr("sqrt(sum(aggregate(weight, 0D, (total, w) -> total + w * w)))").alias(
                "weight_norm"
            ),
        )
    )
    report = saves.select("checkpoint_id", "run_id", "tag").join(
        outcomes, "checkpoint_id", "left"
    )
    return report.join(stored_stats, "checkpoint_id", "left").fillna(
        {"outcome": "refused", "stored_params": 0}
    )


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the checkpoints that cannot be restored, before a restart needs them."""
    return checkpoints.audit_checkpoints(*InputTables(spark, data_dir).checkpoints)
