"""Evaluate exported segmentations against the stored ground-truth masks.

An *export* is identified by run_id, tag and case_id. Predictions are joined to masks per tile, so a large case is
distributed across the cluster, and voxels are aggregated into counts in the same stage as the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    size,
    struct,
)

from voxelmill.functions.geometry import EXTENT, ORIGIN, volume
from voxelmill.functions.scalars import dice, first_matching_name
from voxelmill.operators.folds import case_fold, split_folds, is_validation_case
from voxelmill.operators.groups import top_n_per_group, last_per_group
from voxelmill.operators.tiles import TILE_KEY, filter_valid_tiles
from voxelmill.sources.catalog import explode_classes

EXPORT_KEY = ("run_id", "tag", "case_id")
CONFUSION_TYPE = "array<struct<label: int, pred: int, voxels: int>>"
METRIC_COLUMNS = ("tp", "fp", "fn", "dice")
RUN_CLASS_KEY = ("run_id", "tag", "dataset_name", "class_name")


def prediction_rejection_reason() -> Column:
    """Return the reason a predicted tile is invalid, or null if it is valid."""
    return first_matching_name(
        no_prediction=isnull("pred"),
        wrong_length=size("pred") != volume(),
        # `array_contains` returns null when there is no match and the array has a null element.
        bad_label=expr("array_min(pred) < 0 OR array_contains(pred, -1) IS NULL"),
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the valid predicted tiles, including duplicates."""
    return predictions.filter(prediction_rejection_reason().isNull())


def find_rejected_predictions(predictions: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the origin of each invalid tile and each export of an unknown case, with the rejection reason."""
    invalid = predictions.select(
        *EXPORT_KEY, *ORIGIN, prediction_rejection_reason().alias("reason")
    ).filter("reason IS NOT NULL")
    unknown = (
        predictions.select(*EXPORT_KEY).distinct().join(cases, "case_id", "left_anti")
    )
    return invalid.distinct().unionByName(
        unknown.withColumn("reason", lit("unknown_case")), allowMissingColumns=True
    )


def labelled_masks(tiles: DataFrame) -> DataFrame:
    """Return the valid tiles with at least one labelled voxel, without image data. Duplicates are kept."""
    return (
        filter_valid_tiles(tiles)
        .filter("array_max(seg) >= 0")
        .select("dataset_name", *TILE_KEY, *EXTENT, "seg")
    )


def with_masks(predictions: DataFrame, masks: DataFrame) -> DataFrame:
    """Join distinct valid predicted tiles to their masks, adding dataset_name and the aligned labels as `seg`.

    `masks` comes from `labelled_masks`. Predicted voxels outside the mask's extent are unlabelled. Each side is
    aggregated into a set per tile, which deduplicates before and after the one shuffle that the join needs anyway.
    A tile has one mask, and one prediction for each export of its case.
    """
    mask = expr(
        "collect_set(struct(dataset_name, dz AS mz, dy AS my, dx AS mx, seg))[0]"
    )
    exports = collect_set(
        struct(*(name for name in predictions.columns if name not in TILE_KEY))
    )
    z = "i div (dy * dx)"
    y = "i div dx % dy"
    x = "i % dx"
    aligned_seg = f"""IF(dz = mz AND dy = my AND dx = mx, seg, transform(pred, (p, i) ->
                     IF({z} < mz AND {y} < my AND {x} < mx, seg[({z} * my + {y}) * mx + {x}], -1)))"""
    return (
        filter_valid_predictions(predictions)
        .groupBy(*TILE_KEY)
        .agg(exports.alias("exports"))
        .join(
            masks.groupBy(*TILE_KEY).agg(mask.alias("mask")).hint("merge"),
            list(TILE_KEY),
        )
        .select(*TILE_KEY, "mask.*", inline("exports"))
        .withColumn("seg", expr(aligned_seg))
        .drop("mz", "my", "mx")
    )


def label_pairs(aligned_tiles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labelled `voxels` per group, label and pred, from tiles with aligned `seg` and `pred` arrays."""
    return (
        aligned_tiles.selectExpr(
            *group_cols, "pred AS preds", "posexplode(seg) AS (i, label)"
        )
        .filter("label >= 0")
        .groupBy(*group_cols, "label", expr("preds[i]").alias("pred"))
        .agg(count("*").alias("voxels"))
    )


def explode_confusion_counts(
    validated_tiles: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each tile's `confusion` array into unaggregated rows with the same columns as `label_pairs`."""
    return validated_tiles.select(*group_cols, inline("confusion"))


def class_counts(
    pair_counts: DataFrame, datasets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute tp, fp and fn for every class of each group's dataset, from the class membership of label and pred."""
    outcomes = {
        "tp": "is_true AND is_pred",
        "fp": "is_pred AND NOT is_true",
        "fn": "is_true AND NOT is_pred",
    }
    return (
        pair_counts.join(explode_classes(datasets), "dataset_name")
        .selectExpr(
            "*",
            "array_contains(members, label) AS is_true",
            "label >= 0 AND array_contains(members, pred) AS is_pred",
        )
        .groupBy(*group_cols, "class_name")
        .agg(
            *(
                expr(f"sum(IF({condition}, voxels, 0))").alias(name)
                for name, condition in outcomes.items()
            )
        )
    )


def score_cases(aligned_tiles: DataFrame, datasets: DataFrame) -> DataFrame:
    """Compute case metrics (tp, fp, fn and dice) per export and class, from tiles with `seg` and `pred`."""
    group_cols = (*EXPORT_KEY, "dataset_name")
    return class_counts(
        label_pairs(aligned_tiles, group_cols), datasets, group_cols
    ).withColumn("dice", dice())


def count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum tp, fp and fn."""
    return [F.sum(name).alias(name) for name in ("tp", "fp", "fn")]


def dice_aggregates() -> list[Column]:
    """Return aggregates over case metrics: mean_dice weights cases equally, pooled_dice weights voxels equally."""
    return [
        avg("dice").alias("mean_dice"),
        dice(F.sum("tp"), F.sum("fp"), F.sum("fn")).alias("pooled_dice"),
    ]


def summarize_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate case metrics per run, tag and class, and add the mean across classes as foreground_mean."""
    per_class = metrics.groupBy(*RUN_CLASS_KEY).agg(
        count("*").alias("cases"),
        count("dice").alias("scored_cases"),
        *dice_aggregates(),
    )
    return per_class.withColumn(
        "foreground_mean",
        avg("mean_dice").over(Window.partitionBy(*RUN_CLASS_KEY[:-1])),
    )


def out_of_fold_summary(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate Dice per dataset, configuration and class, taking each case from the latest run that held it out."""
    held_out = (
        metrics.filter("tag = 'final'")
        .withColumn("fold", case_fold().cast("string"))
        .join(
            runs.filter("configuration IS NOT NULL"), ["run_id", "dataset_name", "fold"]
        )
    )
    group_cols = ["dataset_name", "configuration", "class_name"]
    return (
        last_per_group(held_out, [*group_cols, "case_id"], "submitted_at", "run_id")
        .groupBy(group_cols)
        .agg(
            size(collect_set("fold")).alias("folds"),
            count("*").alias("cases"),
            *dice_aggregates(),
        )
    )


def compare_best_to_final(metrics: DataFrame) -> DataFrame:
    """Compare each run's best and final checkpoints pairwise, on the cases where both have a Dice score."""
    group_cols = ["run_id", "dataset_name", "class_name"]
    paired_scores = (
        metrics.filter("tag IN ('best', 'final')")
        .groupBy(*group_cols, "case_id")
        .agg(
            *(
                expr(f"max(IF(tag = '{tag}', dice, NULL))").alias(tag)
                for tag in ("best", "final")
            )
        )
        .dropna(subset=["best", "final"])
    )
    return paired_scores.groupBy(group_cols).agg(
        count("*").alias("cases"),
        avg("best").alias("best_dice"),
        avg("final").alias("final_dice"),
        expr("count_if(best > final)").alias("best_wins"),
        expr("count_if(best < final)").alias("final_wins"),
        expr("count_if(best = final)").alias("ties"),
    )


def find_worst_cases(metrics: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` lowest-Dice cases per run, tag and class, breaking ties by most misclassified voxels."""
    scored = metrics.filter("dice IS NOT NULL").withColumn(
        "wrong_voxels", expr("fp + fn")
    )
    worst = top_n_per_group(
        scored, RUN_CLASS_KEY, ["dice", desc("wrong_voxels"), "case_id"], n
    )
    return worst.select(*RUN_CLASS_KEY, "place", "case_id", "dice", "wrong_voxels")


def label_confusion(aligned_tiles: DataFrame) -> DataFrame:
    """Compute the confusion matrix per run and tag, with each cell's case count and share of its row total."""
    cells = (
        label_pairs(aligned_tiles, EXPORT_KEY)
        .groupBy("run_id", "tag", "label", "pred")
        .agg(F.sum("voxels").alias("voxels"), count("*").alias("cases"))
    )
    return cells.withColumn(
        "share", expr("voxels / sum(voxels) OVER (PARTITION BY run_id, tag, label)")
    )


def export_coverage(
    predictions: DataFrame, cases: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile the cases exported by each resolved run and tag against the run's validation fold."""
    held_out = split_folds(cases).filter("split = 'val'")
    expected = held_out.groupBy("dataset_name", "fold").agg(
        count("*").alias("expected")
    )
    case_lookup = cases.select(
        "case_id", col("dataset_name").alias("home"), case_fold().alias("case_fold")
    )
    in_run_dataset = expr("home <=> dataset_name")
    exported = (
        predictions.select(*EXPORT_KEY)
        .distinct()
        .join(runs.select("run_id", "dataset_name", "fold").dropna(), "run_id")
        .join(case_lookup, "case_id", "left")
        .groupBy("run_id", "tag", "dataset_name", "fold")
        .agg(
            count("*").alias("exported"),
            count_if(in_run_dataset & is_validation_case()).alias("covered"),
            count_if(in_run_dataset & ~is_validation_case()).alias("leaked"),
            count_if(~in_run_dataset).alias("unknown_cases"),
        )
    )
    return (
        exported.join(expected, ["dataset_name", "fold"], "left")
        .fillna(0, ["expected"])
        .selectExpr(
            "run_id",
            "tag",
            "expected",
            "exported",
            "expected - covered AS missing",
            "leaked",
            "unknown_cases",
        )
    )
