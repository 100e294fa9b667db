"""Sessionize each run's steps into periods of continuous activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, window

SESSION_GAP = "30 minutes"
SESSION_SCHEMA = """
    run_id bigint, first_start timestamp_ntz, last_start timestamp_ntz, batches bigint, min_epoch int,
    max_epoch int"""


def extend_sessions(sessions: DataFrame, steps: DataFrame) -> DataFrame:
    """Merge new, deduplicated steps into existing sessions. A session ends when no step starts within `SESSION_GAP`."""
    step_sessions = steps.selectExpr(
        "run_id", "started_at", "started_at", "1L", "epoch", "epoch"
    ).toDF(*sessions.columns)
    # Steps starting in the same gap-length tumbling window always share a session, so pre-aggregate to leave few rows to sort.
    intervals = sessions.union(
        _merge_sessions(step_sessions, window("first_start", SESSION_GAP))
    )
    run_window = Window.partitionBy("run_id").orderBy("first_start", "last_start")
    previous_end = F.max("last_start").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_intervals = intervals.withColumn(
        "opens", col("first_start") > previous_end + expr(f"INTERVAL '{SESSION_GAP}'")
    )
    return _merge_sessions(flagged_intervals, count_if("opens").over(run_window))


def _merge_sessions(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("group", group_key)
        .groupBy("run_id", "group")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("batches").alias("batches"),
            F.min("min_epoch").alias("min_epoch"),
            F.max("max_epoch").alias("max_epoch"),
        )
        .drop("group")
    )
