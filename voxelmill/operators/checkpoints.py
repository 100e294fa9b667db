"""Operators on the two checkpoint tables: `saves` (metadata) and `params` (weights and optimizer moments)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from voxelmill.functions.scalars import first_matching_name, is_finite, unix_seconds
from voxelmill.operators.groups import top_n_per_group, last_per_group, with_offsets
from voxelmill.operators.launches import flag_conflicts

STATE_COLUMNS = ("weight", "m", "v")

# Checkpoint tags to resume training from, in order of preference.
RESUME_ORDER = ("final", "latest", "best")


def get_latest_saves(
    saves: DataFrame, keys: Sequence[str] = ("run_id", "tag")
) -> DataFrame:
    """Return the latest save per group, breaking ties by the largest checkpoint_id."""
    return last_per_group(saves, keys, "saved_at", "checkpoint_id")


def explode_superseded_tags() -> Column:
    """Explode a save into one row per tag it supersedes: its own, plus `latest` if `drops_latest` is set."""
    return F.expr(
        "explode(IF(drops_latest, array_distinct(array(tag, 'latest')), array(tag)))"
    )


def get_active_saves(saves: DataFrame) -> DataFrame:
    """Return the saves that have not been superseded by a later save of the same run."""
    latest_saves = get_latest_saves(
        saves.withColumn("ended", explode_superseded_tags()), ["run_id", "ended"]
    )
    return latest_saves.filter("tag = ended").drop("ended")


def with_successors(saves: DataFrame) -> DataFrame:
    """Add `removed_by` (the superseding checkpoint_id) and `outcome` (replaced, deleted or kept) to each save.

    Saves are numbered in hourly buckets, so no single task has to hold every save of a heavily skewed run.
    """
    keys = ["run_id", "ended"]
    hour_bucket = floor(unix_seconds("saved_at") / 3600)
    numbered = with_offsets(
        saves.withColumn("ended", explode_superseded_tags()),
        keys,
        hour_bucket,
        ["saved_at", "checkpoint_id"],
    )
    successors = numbered.selectExpr(
        *keys, "offset - 1 AS offset", "checkpoint_id AS removed_by", "tag AS next_tag"
    )
    outcome = first_matching_name(
        kept=isnull("removed_by"), replaced=F.expr("next_tag = tag")
    ).otherwise("deleted")
    joined = numbered.filter("tag = ended").join(successors, [*keys, "offset"], "left")
    return joined.select(*saves.columns, outcome.alias("outcome"), "removed_by")


def get_resumable_saves(saves: DataFrame) -> DataFrame:
    """Return the saves that training can resume from: those of the `generation` that saved most recently in each run.

    Once a new generation has saved, an earlier one's final save is excluded, though it can still be loaded by tag.
    """
    recency = struct(isnotnull("generation"), "saved_at", "checkpoint_id")
    current_generation = max_by("generation", recency).over(
        Window.partitionBy("run_id")
    )
    candidates = get_latest_saves(
        saves.filter(col("tag").isin(*RESUME_ORDER))
    ).withColumn("current", current_generation)
    return candidates.filter("generation <=> current").drop("current")


def get_started_generations(saves: DataFrame, generations: DataFrame) -> DataFrame:
    """Return the (run_id, generation) pairs that have ever written a resumable save, with an `is_newest` flag."""
    is_same_generation = col("saved_by").eqNullSafe(col("generation"))
    return (
        saves.filter(col("tag").isin(*RESUME_ORDER))
        .withColumnRenamed("generation", "saved_by")
        .join(generations, "run_id")
        .groupBy("run_id", "generation")
        .agg(
            bool_or(is_same_generation).alias("begun"),
            max_by(is_same_generation, "saved_at").alias("is_newest"),
        )
        .filter("begun")
        .drop("begun")
    )


def deduplicate_params(params: DataFrame) -> DataFrame:
    """Drop duplicate parameter rows and cast the state columns to double."""
    return params.distinct().withColumns(
        {name: col(name).cast("double") for name in STATE_COLUMNS}
    )


def _build_param_bitmaps(params: DataFrame) -> DataFrame:
    """Build `present` and `bad` (non-finite) bitmaps per checkpoint and range of 64 parameters starting at `first`.

    Map-side aggregation deduplicates the rows and greatly shrinks a large checkpoint before the shuffle.
    """
    bit = F.expr("shiftleft(1L, param_no & 63)")
    all_finite = is_finite("weight") & is_finite("m") & is_finite("v")
    return params.groupBy("checkpoint_id", F.expr("param_no & -64").alias("first")).agg(
        bit_or(bit).alias("present"),
        bit_or(when(all_finite, 0).otherwise(bit)).alias("bad"),
    )


def _with_param_counts(saves: DataFrame, params: DataFrame, how: str) -> DataFrame:
    """Add parameter counts to `saves`: `params` (total), `in_range` (0 to param_count - 1) and `bad_params`."""
    in_range = """CASE WHEN first < 0 OR first >= param_count THEN 0 WHEN param_count - first >= 64 THEN present
                       ELSE present & ~shiftleft(-1L, param_count - first) END"""
    bitmap_exprs = {"params": "present", "in_range": in_range, "bad_params": "bad"}
    return (
        saves.join(_build_param_bitmaps(params), "checkpoint_id", how)
        .groupBy(saves.columns)
        .agg(
            *(
                F.expr(f"coalesce(sum(bit_count({bitmap})), 0)").alias(name)
                for name, bitmap in bitmap_exprs.items()
            )
        )
    )


def with_completeness(saves: DataFrame, params: DataFrame) -> DataFrame:
    """Add a `whole` flag, true if the checkpoint has exactly the parameters 0 to param_count - 1, all finite."""
    is_complete = F.expr(
        "params = param_count AND in_range = param_count AND bad_params = 0"
    )
    return _with_param_counts(saves, params, "left").select(
        *saves.columns, is_complete.alias("whole")
    )


def get_latest_complete_saves(
    saves: DataFrame, params: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest complete checkpoint per group."""
    return get_latest_saves(
        with_completeness(saves, params).filter("whole").drop("whole"), keys
    )


def audit_checkpoints(saves: DataFrame, params: DataFrame) -> DataFrame:
    """Report missing or invalid parameters and a status for every checkpoint in `saves` or `params`."""
    status = first_matching_name(
        unlisted=isnull("param_count"),
        wrong_params=F.expr("in_range != param_count OR in_range != params"),
        bad_values=col("bad_params") > 0,
    )
    return _with_param_counts(saves, params, "full").select(
        "checkpoint_id",
        "run_id",
        "tag",
        "params",
        F.expr("param_count - in_range").alias("missing_params"),
        "bad_params",
        status.otherwise("whole").alias("status"),
    )


def apply_retention(saves: DataFrame) -> DataFrame:
    """Keep the newest save per run and tag, with a `superseded` count. Drop `latest` for runs with a `final` save."""
    other_cols = [
        name
        for name in saves.columns
        if name not in ("run_id", "tag", "saved_at", "checkpoint_id")
    ]
    retained = saves.groupBy("run_id", "tag").agg(
        F.max(struct("saved_at", "checkpoint_id", *other_cols)).alias("save"),
        (count("*") - 1).alias("superseded"),
    )
    obsolete_tags = (
        saves.filter("tag = 'final'").selectExpr("run_id", "'latest' AS tag").distinct()
    )
    return retained.select("run_id", "tag", "save.*", "superseded").join(
        obsolete_tags, ["run_id", "tag"], "left_anti"
    )


def select_start_checkpoint(runs: DataFrame, saves: DataFrame) -> DataFrame:
    """Resolve how each launch starts, returning action, warned, error and the columns of the save to load, if any.

    The action is fresh, resume, validate, warm_start or error.
    """
    conflict = first_matching_name(**flag_conflicts())
    intent = first_matching_name(
        error=conflict.isNotNull(),
        resume=col("continue_training"),
        validate=col("validation_only"),
        warm_start=isnotnull("pretrained_tag"),
    )
    candidate_tags = f"""CASE intent WHEN 'resume' THEN array{RESUME_ORDER}
                                  WHEN 'validate' THEN array('final')
                                  WHEN 'warm_start' THEN array(pretrained_tag) END"""
    candidates = (
        runs.select(
            "run_id",
            "pretrained_tag",
            conflict.alias("conflict"),
            intent.otherwise("fresh").alias("intent"),
        )
        .select(
            "*", posexplode_outer(F.expr(candidate_tags)).alias("preference", "tag")
        )
        .join(get_latest_saves(saves), ["run_id", "tag"], "left")
        .withColumn("missing", isnull("checkpoint_id"))
    )
    error = """coalesce(conflict, CASE WHEN missing AND intent = 'validate' THEN 'not_finished'
                                       WHEN missing AND intent = 'warm_start' THEN 'missing_pretrained' END)"""
    return top_n_per_group(
        candidates, ["run_id"], ["missing", "preference"], 1
    ).selectExpr(
        "run_id",
        f"CASE WHEN {error} IS NOT NULL THEN 'error' WHEN missing THEN 'fresh' ELSE intent END AS action",
        "IF(missing, NULL, tag) AS tag",
        *(name for name in saves.columns if name not in ("run_id", "tag")),
        "missing AND intent = 'resume' AS warned",
        f"{error} AS error",
    )


def load_initial_state(start_checkpoints: DataFrame, params: DataFrame) -> DataFrame:
    """Return one row per parameter of each run's starting checkpoint. A warm start restores only the weights."""
    state_exprs = {"m": "m", "v": "v", "step": "step", "next_epoch": "epoch + 1"}
    return (
        deduplicate_params(params)
        .join(start_checkpoints, "checkpoint_id")
        .selectExpr(
            *("run_id", "param_no", "action", "checkpoint_id", "weight"),
            *(
                f"IF(action = 'warm_start', 0, {expr}) AS {name}"
                for name, expr in state_exprs.items()
            ),
        )
    )
