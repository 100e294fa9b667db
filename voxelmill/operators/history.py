"""Per-epoch run history: the metric log, smoothed Dice, best epochs and the checkpoint saves they trigger.

The exponential moving average (EMA) and the best epoch depend on all earlier epochs. A history is therefore
partitioned into *spans* of a fixed number of epochs. Each span is processed independently, and only one small
summary per span is carried forward, so no task holds more than a span, regardless of run length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from voxelmill.functions.scalars import (
    finite_or_null,
    round_half_even,
    scan_array,
    unix_seconds,
)
from voxelmill.operators.groups import top_n_per_group, last_per_group
from voxelmill.operators.launches import with_defaults

# Maps each column of the wide epoch table to its series name in the metric log.
SCALAR_SERIES = {
    "train_loss": "train_losses",
    "val_loss": "val_losses",
    "mean_fg_dice": "mean_fg_dice",
    "started_at": "epoch_start_timestamps",
    "ended_at": "epoch_end_timestamps",
}
DICE_SERIES = "dice_per_class_or_region"

EMA_KEEP, EMA_TAKE = 0.9, 0.1
MIN_IMPROVEMENT = 1e-12
SPAN_EPOCHS = 1024


def update_ema(ema, value):
    """Apply one EMA update. Accepts both numbers and columns."""
    return ema * EMA_KEEP + value * EMA_TAKE


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest logged value per run, epoch, series and class_no. Scalar series get class_no 0."""
    is_known_series = when(
        isnull("class_no"), col("metric").isin(*SCALAR_SERIES.values())
    ).otherwise(col("metric") == DICE_SERIES)
    return (
        log.filter(is_known_series)
        .groupBy(
            "run_id", "epoch", "metric", coalesce("class_no", lit(0)).alias("class_no")
        )
        .agg(
            max_by("metric_value", struct("logged_at", "entry_id")).alias(
                "metric_value"
            )
        )
    )


def unpivot_epochs(epochs: DataFrame) -> DataFrame:
    """Unpivot a wide epoch table's `dice` array and any scalar series columns into log entries."""
    series_values = {
        series: unix_seconds(column) if column.endswith("_at") else col(column)
        for column, series in SCALAR_SERIES.items()
        if column in epochs.columns
    }

    def build_entry(series: str, class_no: Column, value: Column) -> Column:
        return struct(
            lit(series).alias("metric"),
            class_no.alias("class_no"),
            value.alias("metric_value"),
        )

    scalars = array(
        *(build_entry(series, lit(0), value) for series, value in series_values.items())
    )
    per_class = transform(
        "dice", lambda value, index: build_entry(DICE_SERIES, index + 1, value)
    )
    return epochs.select("run_id", "epoch", inline(concat(scalars, per_class)))


def _pivot_entries(entries: DataFrame) -> DataFrame:
    def pivot_series(column: str, value_col: str) -> Column:
        return expr(
            f"max(IF(metric = '{SCALAR_SERIES[column]}', {value_col}, NULL))"
        ).alias(column)

    per_class = f"map_from_entries(collect_list(IF(metric = '{DICE_SERIES}', struct(class_no, finite), NULL)))"
    epochs = (
        entries.withColumn("finite", finite_or_null("metric_value"))
        .groupBy("run_id", "epoch")
        .agg(
            *(
                pivot_series(column, "metric_value")
                for column in ("train_loss", "val_loss")
            ),
            *(
                pivot_series(column, "finite")
                for column in ("mean_fg_dice", "started_at", "ended_at")
            ),
            expr(per_class).alias("dice"),
        )
    )
    return epochs.withColumns(
        {
            "dice": expr(
                "transform(sequence(1, array_max(map_keys(dice))), n -> try_element_at(dice, n))"
            ),
            "seconds": expr("ended_at - started_at"),
        }
    )


def progress_table(entries: DataFrame) -> DataFrame:
    """Pivot the latest entries to one row per epoch. Losses are kept as logged; non-finite Dice becomes null."""
    return _pivot_entries(entries).drop("started_at", "ended_at")


def latest_epoch_report(entries: DataFrame) -> DataFrame:
    """Return each run's latest completed epoch, with losses and Dice rounded to 4 decimals and duration to 2."""
    return last_per_group(
        _pivot_entries(entries).filter("ended_at IS NOT NULL"), ["run_id"], "epoch"
    ).select(
        "run_id",
        "epoch",
        round_half_even("train_loss", 4).alias("train_loss"),
        round_half_even("val_loss", 4).alias("val_loss"),
        transform("dice", lambda value: round_half_even(value, 4)).alias("dice"),
        round_half_even("seconds", 2).alias("seconds"),
    )


def dice_history(log: DataFrame) -> DataFrame:
    """Return the latest logged mean_fg_dice per run_id and epoch, with non-finite values replaced by null."""
    entries = get_latest_entries(
        log.filter(col("metric") == SCALAR_SERIES["mean_fg_dice"])
    )
    return entries.select(
        "run_id", "epoch", finite_or_null("metric_value").alias("mean_fg_dice")
    )


def _span_index(span_epochs: int) -> Column:
    # Non-nullable, so the joins below infer no extra not-null filter and both sides reuse one shuffle.
    return expr(f"coalesce(epoch div {span_epochs}, 0)")


def _compute_ema_by_span(epochs: DataFrame, span_epochs: int) -> DataFrame:
    null_ema = lit(None).cast("double")

    def apply_epoch(ema: Column, value: Column) -> Column:
        return coalesce(update_ema(ema, value), ema, value)

    def apply_span(ema: Column, span: Column) -> Column:
        return coalesce(
            ema * F.pow(lit(EMA_KEEP), span["defined"]) + span["from_zero"],
            span["alone"],
        )

    value_cols = [name for name in epochs.columns if name not in ("run_id", "epoch")]
    spans = (
        epochs.filter("run_id IS NOT NULL")
        .groupBy("run_id", _span_index(span_epochs).alias("span"))
        .agg(sort_array(collect_list(struct("epoch", *value_cols))).alias("epochs"))
    )
    # The EMA is linear: a span's result is the decayed incoming EMA plus the span's own EMA starting from zero.
    dice_values = transform("epochs", lambda epoch: epoch["mean_fg_dice"])
    span_summary = struct(
        "span",
        size(array_compact(dice_values)).alias("defined"),
        aggregate(dice_values, lit(0.0), apply_epoch).alias("from_zero"),
        aggregate(dice_values, null_ema, apply_epoch).alias("alone"),
    )
    initial_emas = (
        spans.groupBy("run_id")
        .agg(sort_array(collect_list(span_summary)).alias("spans"))
        .filter("size(spans) > 1")
        .withColumn("handed", scan_array("spans", null_ema, apply_span))
        .selectExpr(
            "run_id",
            "inline(transform(spans, (s, i) -> struct(s.span AS span, handed[i] AS handed)))",
        )
    )
    return (
        spans.join(initial_emas, ["run_id", "span"], "left")
        .withColumn("averages", scan_array(dice_values, col("handed"), apply_epoch))
        .selectExpr(
            "run_id",
            "span",
            "inline(transform(epochs, (e, i) -> struct(e AS e, averages[i + 1] AS ema)))",
        )
        .selectExpr("run_id", "span", "e.*", "ema AS ema_fg_dice")
    )


def with_moving_average(epochs: DataFrame, span_epochs: int = SPAN_EPOCHS) -> DataFrame:
    """Add ema_fg_dice. The EMA starts at a run's first non-null mean_fg_dice, and nulls leave it unchanged."""
    return _compute_ema_by_span(epochs, span_epochs).drop("span")


def with_best_epoch(epochs: DataFrame, span_epochs: int = SPAN_EPOCHS) -> DataFrame:
    """Add ema_fg_dice, is_best (whether it exceeds all earlier values), and the running best_epoch and best_ema."""

    def is_improvement(ema_col: str, previous_max: Column) -> Column:
        return isnotnull(ema_col) & coalesce(
            col(ema_col) - previous_max > MIN_IMPROVEMENT, lit(True)
        )

    current_epoch = struct(
        col("epoch").alias("best_epoch"), col("ema_fg_dice").alias("best_ema")
    )
    span_window = Window.partitionBy("run_id", "span").orderBy("epoch")
    preceding_epochs = span_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_spans = (
        Window.partitionBy("run_id")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    smoothed = _compute_ema_by_span(epochs, span_epochs)
    flagged = smoothed.withColumn(
        "leads_span",
        is_improvement("ema_fg_dice", F.max("ema_fg_dice").over(preceding_epochs)),
    )
    best_before_span = (
        flagged.groupBy("run_id", "span")
        .agg(
            F.max("ema_fg_dice").alias("peak"),
            F.max(when(col("leads_span"), current_epoch)).alias("leader"),
        )
        .withColumn("earlier_peak", F.max("peak").over(preceding_spans))
        .withColumn(
            "best",
            when(is_improvement("leader.best_ema", col("earlier_peak")), col("leader")),
        )
        .select(
            "run_id",
            "span",
            "earlier_peak",
            F.max("best").over(preceding_spans).alias("earlier_best"),
        )
        .filter("earlier_peak IS NOT NULL")
    )
    return (
        flagged.join(best_before_span, ["run_id", "span"], "left")
        .withColumn(
            "is_best",
            col("leads_span") & is_improvement("ema_fg_dice", col("earlier_peak")),
        )
        .withColumn(
            "best",
            coalesce(
                F.max(when(col("is_best"), current_epoch)).over(span_window),
                "earlier_best",
            ),
        )
        .select(*epochs.columns, "ema_fg_dice", "is_best", "best.*")
    )


def with_save_flags(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ema_fg_dice and the save_latest, save_best and save_final flags to the epochs of known runs.

    The last epoch skips the periodic save because the final save follows immediately.
    """
    save_settings = with_defaults(runs).selectExpr(
        "run_id",
        "bigint(num_epochs) - 1 AS final_epoch",
        "IF(save_every > 0, save_every, NULL) AS save_every",
        "NOT disable_checkpointing AS saving",
    )
    save_rules = {
        "save_latest": "(saving AND (bigint(epoch) + 1) % save_every = 0 AND epoch != final_epoch) IS TRUE",
        "save_best": "saving AND is_best",
        "save_final": "saving AND epoch = final_epoch",
    }
    return (
        with_best_epoch(epochs)
        .join(save_settings, "run_id")
        .withColumns({flag: expr(rule) for flag, rule in save_rules.items()})
    )


def due_saves(
    epochs: DataFrame, tags: tuple[str, ...] = ("latest", "best", "final")
) -> DataFrame:
    """Return one row per epoch and tag whose `save_<tag>` flag is set."""
    tags_to_save = array_compact(
        array(*(when(col(f"save_{tag}"), tag) for tag in tags))
    )
    return epochs.select(
        "run_id", "epoch", explode(tags_to_save).alias("tag"), "ema_fg_dice"
    )


def checkpoint_events(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every checkpoint save triggered by a Dice history, up to the run's final epoch."""
    return due_saves(with_save_flags(history, runs).filter("epoch <= final_epoch"))


def run_status(history: DataFrame) -> DataFrame:
    """Summarize each run: the count and latest of its epochs with a non-null Dice, its current EMA and best epoch."""
    return (
        with_best_epoch(history)
        .groupBy("run_id")
        .agg(
            count("mean_fg_dice").alias("epochs"),
            expr("max(IF(mean_fg_dice IS NULL, NULL, epoch))").alias("last_epoch"),
            *(
                max_by(name, "epoch").alias(name)
                for name in ("ema_fg_dice", "best_epoch", "best_ema")
            ),
        )
    )


def leaderboard(history: DataFrame, runs: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` resolved runs per dataset and fold. Ties at 9 decimals go to the lower run_id."""
    scored = (
        run_status(history)
        .filter("epochs > 0")
        .join(runs.dropna(subset=["dataset_name", "fold"]), "run_id")
    )
    ranked = top_n_per_group(
        scored, ["dataset_name", "fold"], [F.round("best_ema", 9).desc(), "run_id"], n
    )
    return ranked.select(
        "dataset_name",
        "fold",
        "place",
        "run_id",
        "configuration",
        "best_epoch",
        "best_ema",
    )


def learning_curves(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute per-epoch Dice statistics across the resolved runs of each dataset and configuration."""
    return (
        history.filter("mean_fg_dice IS NOT NULL")
        .join(runs.dropna(subset=["dataset_name", "configuration"]), "run_id")
        .groupBy("dataset_name", "configuration", "epoch")
        .agg(
            count("*").alias("runs"),
            avg("mean_fg_dice").alias("mean_dice"),
            stddev_samp("mean_fg_dice").alias("std_dice"),
            F.min("mean_fg_dice").alias("min_dice"),
            F.max("mean_fg_dice").alias("max_dice"),
        )
    )
