"""Aggregate the per-batch metrics that workers report into epoch and run metrics.

A restarted run repeats epochs, and only the latest attempt of an epoch is *current*. Steps are aggregated
per attempt before the current one is selected, so no window partition ever holds all of an epoch's steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from voxelmill.functions.scalars import (
    dice,
    first_matching_name,
    is_finite,
    seconds_between,
)
from voxelmill.operators.groups import deduplicate_stream, with_group_aggregates
from voxelmill.operators.launches import with_defaults

EPOCH_KEY = ("run_id", "epoch")
ATTEMPT_KEY = (*EPOCH_KEY, "attempt")
STEP_KEY = (*ATTEMPT_KEY, "phase", "worker", "batch_no")
PHASES = ("train", "val")
COUNT_COLUMNS = ("tp", "fp", "fn")


def deduplicate_steps(steps: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the step key and `columns`, and drop duplicates. For streams, only the keys are kept in state."""
    selected = steps.select(*STEP_KEY, *columns)
    return (
        deduplicate_stream(selected, STEP_KEY)
        if steps.isStreaming
        else selected.distinct()
    )


def step_seconds() -> Column:
    """Return a step's duration in seconds, or null if it has no end time or ends before it starts."""
    return when(
        expr("ended_at >= started_at"), seconds_between("started_at", "ended_at")
    )


def _is_latest_attempt() -> Column:
    return col("attempt") == F.max("attempt").over(Window.partitionBy(*EPOCH_KEY))


def _current(attempts: DataFrame) -> DataFrame:
    return (
        attempts.withColumn("is_current", _is_latest_attempt())
        .filter("is_current")
        .drop("is_current")
    )


def attempt_totals(steps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a static or streaming steps DataFrame by run, epoch, attempt and class_no.

    Every step contributes to class_no 0, which therefore describes the whole attempt. A validation step also
    contributes its tp, fp and fn to each class that has an entry in its count arrays.
    """
    array_cols = [f"{count}_hard" for count in COUNT_COLUMNS]
    num_classes = f"IF(phase = 'val', greatest(0, {', '.join(f'size({name})' for name in array_cols)}), 0)"
    exploded_steps = deduplicate_steps(
        steps, "loss", *array_cols, "started_at", "ended_at"
    ).selectExpr("*", f"explode(sequence(0, {num_classes})) AS class_no")
    return exploded_steps.groupBy(*ATTEMPT_KEY, "class_no").agg(
        F.count("*").alias("batches"),
        expr("count_if(phase = 'val')").alias("val_batches"),
        *(
            expr(f"avg(IF(phase = '{phase}', loss, NULL))").alias(f"{phase}_loss")
            for phase in PHASES
        ),
        *(
            expr(f"sum(coalesce(get({count}_hard, class_no - 1), 0))").alias(count)
            for count in COUNT_COLUMNS
        ),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *extra_aggs,
    )


def _count_validation_workers() -> Column:
    return expr("count(DISTINCT IF(phase = 'val', worker, NULL))").alias("workers")


def summarize_epochs(totals: DataFrame) -> DataFrame:
    """Roll up `attempt_totals` to one row per epoch, with per-class Dice from the summed counts and the mean Dice."""
    attempt_cols = [
        name
        for name in totals.columns
        if name not in (*EPOCH_KEY, "class_no", *COUNT_COLUMNS)
    ]
    return (
        _current(totals)
        .withColumn("dice", dice())
        .groupBy(*EPOCH_KEY)
        .agg(
            *(
                expr(f"max(IF(class_no = 0, {name}, NULL))").alias(name)
                for name in attempt_cols
            ),
            expr(
                "sort_array(collect_list(IF(class_no > 0, struct(class_no, dice), NULL))).dice"
            ).alias("dice"),
            avg("dice").alias("mean_fg_dice"),
        )
    )


def epoch_metrics(steps: DataFrame) -> DataFrame:
    """Return the batch counts, losses, Dice, and start and end times of each epoch's current attempt."""
    return summarize_epochs(attempt_totals(steps))


def validation_epochs(steps: DataFrame) -> DataFrame:
    """Return validation metrics per epoch. Dice is computed from summed counts, never averaged over batches."""
    epochs = summarize_epochs(
        attempt_totals(steps, _count_validation_workers())
    ).filter("val_batches > 0")
    return epochs.selectExpr(
        *EPOCH_KEY,
        "workers",
        "val_batches AS batches",
        "dice",
        "mean_fg_dice",
        "val_loss",
    )


def aggregate_validation_counts(steps: DataFrame) -> DataFrame:
    """Sum validation tp, fp and fn per epoch and class, and count the workers and batches that reported them."""
    class_totals = _current(attempt_totals(steps, _count_validation_workers())).filter(
        "class_no > 0"
    )
    return class_totals.selectExpr(
        *EPOCH_KEY, "class_no", "workers", "val_batches AS batches", *COUNT_COLUMNS
    )


def epoch_loss(steps: DataFrame) -> DataFrame:
    """Return the unweighted mean batch loss per epoch and phase. NaN losses propagate so that divergence is visible."""
    losses = {phase: when(col("phase") == phase, col("loss")) for phase in PHASES}
    attempts = (
        deduplicate_steps(steps, "loss")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            *(
                F.count(loss).alias(f"{phase}_batches")
                for phase, loss in losses.items()
            ),
            *(avg(loss).alias(f"{phase}_loss") for phase, loss in losses.items()),
        )
    )
    return _current(attempts).drop("attempt")


def _attempt_spans(steps: DataFrame) -> DataFrame:
    return steps.groupBy(*ATTEMPT_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        expr("bool_or(phase = 'val')").alias("validated"),
    )


def _elapsed_seconds() -> Column:
    return seconds_between(F.min("started_at"), F.max("ended_at"))


def compute_durations(steps: DataFrame) -> DataFrame:
    """Compute the wall-clock seconds of each epoch and of its run. The run duration includes pauses."""
    epochs = _current(_attempt_spans(steps)).select(
        *EPOCH_KEY,
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("seconds"),
    )
    return with_group_aggregates(
        epochs, ["run_id"], "epoch", run_seconds=_elapsed_seconds()
    )


def time_breakdown(steps: DataFrame) -> DataFrame:
    """Break down the wall-clock seconds of each run attempt into training, validation and other time.

    Each phase of an epoch spans its earliest start to its latest end. The remaining time is mostly logging
    and checkpointing between epochs. Steps without a valid end time are excluded.
    """
    phases = (
        steps.filter("ended_at >= started_at")
        .groupBy(*ATTEMPT_KEY, "phase")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            _elapsed_seconds().alias("seconds"),
        )
    )
    attempts = phases.groupBy("run_id", "attempt").agg(
        expr("count_if(phase = 'train')").alias("epochs"),
        _elapsed_seconds().alias("seconds"),
        *(
            expr(f"sum(IF(phase = '{phase}', seconds, 0))").alias(f"{phase}_seconds")
            for phase in PHASES
        ),
    )
    other_seconds = expr(
        "greatest(round(seconds - train_seconds - val_seconds, 6), 0D)"
    )
    return attempts.withColumns(
        {
            "other_seconds": other_seconds,
            "train_share": try_divide("train_seconds", "seconds"),
        }
    )


def run_completion_status(
    steps: DataFrame, runs: DataFrame, saves: DataFrame
) -> DataFrame:
    """Return each started run's completion status, final checkpoint epoch and number of `latest` checkpoints to drop."""
    progress = (
        _attempt_spans(steps)
        .withColumn("is_current", _is_latest_attempt())
        .groupBy("run_id")
        .agg(
            expr("max(IF(is_current AND validated, epoch, NULL))").alias("last_epoch"),
            _elapsed_seconds().alias("seconds"),
        )
    )
    save_stats = saves.groupBy("run_id").agg(
        expr("bool_or(tag = 'final')").alias("has_final"),
        expr("count_if(tag = 'latest')").alias("latest_saves"),
    )
    outcome = first_matching_name(
        unfinished=expr("(last_epoch >= bigint(num_epochs) - 1) IS NOT TRUE"),
        checkpointing_disabled=col("disable_checkpointing"),
        final_saved=col("has_final"),
    )
    return (
        progress.join(with_defaults(runs), "run_id")
        .join(save_stats, "run_id", "left")
        .withColumn("outcome", outcome.otherwise("final_due"))
        .selectExpr(
            "run_id",
            "last_epoch",
            "outcome",
            "IF(outcome IN ('final_saved', 'final_due'), num_epochs - 1, NULL) AS final_epoch",
            "IF(outcome = 'final_saved', latest_saves, 0) AS latest_to_drop",
            "seconds",
        )
    )


def find_incomplete_epochs(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Find epoch phases with an unexpected number of workers or unequal batch counts across workers."""
    per_worker = (
        deduplicate_steps(steps)
        .groupBy(*ATTEMPT_KEY, "phase", "worker")
        .agg(F.count("*").alias("batches"))
    )
    both_phases = per_worker.withColumnRenamed("phase", "reported").withColumn(
        "phase", explode(lit(list(PHASES)))
    )
    per_phase = (
        both_phases.withColumn("batches", expr("IF(phase = reported, batches, NULL)"))
        .groupBy(*ATTEMPT_KEY, "phase")
        .agg(
            F.count("batches").alias("workers"),
            expr("coalesce(min(batches), 0)").alias("min_batches"),
            expr("coalesce(max(batches), 0)").alias("max_batches"),
        )
    )
    return (
        _current(per_phase)
        .join(
            with_defaults(runs).selectExpr("run_id", "workers AS expected_workers"),
            "run_id",
        )
        .filter("workers != expected_workers OR min_batches != max_batches")
        .select(
            *EPOCH_KEY,
            "phase",
            "expected_workers",
            "workers",
            "min_batches",
            "max_batches",
        )
    )


def _get_step_durations(steps: DataFrame) -> DataFrame:
    return deduplicate_steps(
        steps.filter("ended_at >= started_at"), step_seconds().alias("seconds")
    )


def find_straggler_workers(steps: DataFrame) -> DataFrame:
    """Report how often each worker was the slowest in a synchronous training step, and how long it waited for others."""
    # A step has one row per worker, so the window partition size is bounded by the run's worker count.
    step_window = Window.partitionBy(*ATTEMPT_KEY, "batch_no")
    return (
        _get_step_durations(steps.filter("phase = 'train'"))
        .withColumns(
            {
                "longest": F.max("seconds").over(step_window),
                "workers": F.count("*").over(step_window),
            }
        )
        .filter("workers > 1")
        .groupBy("run_id", "worker")
        .agg(
            F.count("*").alias("rounds"),
            avg("seconds").alias("mean_seconds"),
            expr("count_if(seconds = longest)").alias("slowest_rounds"),
            expr("sum(longest - seconds)").alias("wait_seconds"),
        )
    )


def step_time_quantiles(steps: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 batch times per run and phase, using a mergeable sketch of bounded size."""
    quantiles = percentile_approx("seconds", [0.5, 0.9, 0.99], round(1 / rank_error))
    return (
        _get_step_durations(steps)
        .groupBy("run_id", "phase")
        .agg(
            F.count("*").alias("batches"),
            quantiles.alias("q"),
            F.max("seconds").alias("max_seconds"),
        )
        .selectExpr(
            "run_id",
            "phase",
            "batches",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_seconds",
        )
    )


def restart_cost(steps: DataFrame) -> DataFrame:
    """Return the epochs, batches and seconds of each run that were superseded by a later attempt."""
    attempts = (
        deduplicate_steps(steps, coalesce(step_seconds(), lit(0.0)).alias("seconds"))
        .groupBy(*ATTEMPT_KEY)
        .agg(F.count("*").alias("batches"), F.sum("seconds").alias("seconds"))
        .withColumn(
            "later_attempts",
            row_number().over(Window.partitionBy(*EPOCH_KEY).orderBy(desc("attempt")))
            - 1,
        )
    )
    return attempts.groupBy("run_id").agg(
        count_distinct("attempt").alias("attempts"),
        F.sum("batches").alias("batches"),
        expr("count_if(later_attempts = 1)").alias("repeated_epochs"),
        expr("sum(IF(later_attempts > 0, batches, 0))").alias("lost_batches"),
        expr("sum(IF(later_attempts > 0, seconds, 0))").alias("lost_seconds"),
    )


def find_diverged_runs(steps: DataFrame, saves: DataFrame) -> DataFrame:
    """Find runs with a NaN or infinite training loss, each with its last checkpoint before the divergence."""
    loss_is_finite = when(
        expr("phase = 'train' AND loss IS NOT NULL"), is_finite("loss")
    )
    # Only non-finite steps are counted, so null out worker and batch_no on the rest to deduplicate them before the shuffle.
    flagged_steps = steps.select(*STEP_KEY, loss_is_finite.alias("finite")).selectExpr(
        *ATTEMPT_KEY,
        "finite",
        "IF(NOT finite, worker, NULL) AS worker",
        "IF(NOT finite, batch_no, NULL) AS batch_no",
    )
    attempts = (
        flagged_steps.distinct()
        .groupBy(*ATTEMPT_KEY)
        .agg(
            expr("count_if(NOT finite)").alias("bad"),
            bool_or("finite").alias("any_finite"),
        )
    )
    last_bad_epoch = "max(IF(bad > 0, epoch, NULL))"
    diverged = (
        _current(attempts)
        .groupBy("run_id")
        .agg(
            F.sum("bad").alias("bad_batches"),
            expr("min(IF(bad > 0, epoch, NULL))").alias("first_bad_epoch"),
            expr(last_bad_epoch).alias("last_bad_epoch"),
            expr(
                f"(max(IF(any_finite, epoch, NULL)) > {last_bad_epoch}) IS TRUE"
            ).alias("recovered"),
        )
        .filter("bad_batches > 0")
    )
    epoch_checkpoints = saves.groupBy(*EPOCH_KEY).agg(
        F.max("checkpoint_id").alias("checkpoint_id")
    )
    last_good_checkpoint = "max(IF(epoch < first_bad_epoch, struct(epoch, checkpoint_id), NULL)).checkpoint_id"
    return (
        diverged.join(epoch_checkpoints, "run_id", "left")
        .groupBy(diverged.columns)
        .agg(expr(last_good_checkpoint).alias("checkpoint_id"))
    )
