"""Model selection between two configurations of a dataset and their ensemble."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_set,
    count,
    desc,
    expr,
    get,
    lit,
    row_number,
    struct,
    when,
)

from voxelmill.cluster import broadcast_if_small, materialize
from voxelmill.functions.geometry import BLOCK_ORIGIN, BOX, ORIGIN, block_origin
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.scalars import dice
from voxelmill.functions.volumes import (
    UNLABELLED,
    paste_tiles,
    bounding_shape,
    argmax_head,
)
from voxelmill.operators.evaluation import (
    class_counts,
    label_pairs,
    labelled_masks,
    count_aggregates,
)
from voxelmill.operators.stitching import (
    TIE_TOLERANCE,
    BlendAccumulator,
    filter_valid_windows,
    split_windows_by_block,
)

DICE_TOLERANCE = 1e-12


def compare_candidates(
    windows: DataFrame,
    runs: DataFrame,
    tiles: DataFrame,
    datasets: DataFrame,
    configurations: tuple[str, str] = ("2d", "3d"),
) -> DataFrame:
    """Compute mean and pooled Dice per dataset for each configuration and their `ensemble`.

    Each case uses the latest run of each configuration that scored it, and all three candidates are evaluated
    on the same voxels: the labelled ones covered by both runs. `is_best` flags the highest mean Dice, with ties
    going to the earlier candidate.
    """
    blocks = _build_candidate_blocks(windows, runs, configurations).join(
        _group_masks_by_block(tiles).hint("merge"), ["case_id", *ORIGIN]
    )
    schema = "candidate_no int, seg array<int>, pred array<int>"
    keys = ["dataset_name", "candidate_no"]
    pairs = label_pairs(
        map_rows(blocks, _predict_block, schema, ["dataset_name", "case_id"]),
        [*keys, "case_id"],
    )
    # Append a null placeholder class. It is never scored, but ensures that datasets with no classes are still counted.
    padded_datasets = datasets.withColumn(
        "classes", expr("array_append(classes, NULL)")
    )
    scores = (
        class_counts(pairs, padded_datasets, [*keys, "case_id"])
        .groupBy(*keys, "class_name")
        .agg(count("*").alias("cases"), avg(dice()).alias("dice"), *count_aggregates())
        .groupBy(keys)
        .agg(
            F.max("cases").alias("cases"),
            avg("dice").alias("mean_dice"),
            *count_aggregates(),
        )
    )
    dataset_window = Window.partitionBy("dataset_name")
    return scores.withColumn(
        "leads",
        col("mean_dice") >= F.max("mean_dice").over(dataset_window) - DICE_TOLERANCE,
    ).select(
        "dataset_name",
        get(lit([*configurations, "ensemble"]), "candidate_no").alias("candidate"),
        "cases",
        "mean_dice",
        (
            row_number().over(dataset_window.orderBy(desc("leads"), "candidate_no"))
            == 1
        ).alias("is_best"),
        dice().alias("pooled_dice"),
    )


def _build_candidate_blocks(
    windows: DataFrame, runs: DataFrame, configurations: tuple[str, str]
) -> DataFrame:
    """Return the blocks covered by both configurations' latest runs, with their pieces in `first` and `second`."""
    windows = filter_valid_windows(windows)
    latest_run_ids = [
        F.max(when(col("configuration") == name, col("run_id")))
        for name in configurations
    ]
    members = (
        windows.select("run_id", "case_id")
        .distinct()
        .join(runs, "run_id")
        .groupBy("case_id")
        .agg(array_compact(array(*latest_run_ids)).alias("run_ids"))
        .filter("size(run_ids) = 2")
        .selectExpr("case_id", "posexplode(run_ids) AS (member, run_id)")
    )
    member_windows = windows.join(
        broadcast_if_small(materialize(members, "ensemble_members")),
        ["run_id", "case_id"],
    )
    return (
        split_windows_by_block(member_windows, ["case_id", "member"])
        .groupBy("case_id", *ORIGIN)
        .agg(
            F.max("heads").alias("heads"),
            expr("collect_set(IF(member = 0, piece, NULL))").alias("first"),
            expr("collect_set(IF(member = 1, piece, NULL))").alias("second"),
        )
        .filter("size(first) > 0 AND size(second) > 0")
    )


def _group_masks_by_block(tiles: DataFrame) -> DataFrame:
    return (
        labelled_masks(tiles)
        .groupBy("case_id", *block_origin())
        .agg(
            F.max("dataset_name").alias("dataset_name"),
            collect_set(struct(*BOX, "seg")).alias("masks"),
        )
        .withColumnsRenamed(dict(zip(BLOCK_ORIGIN, ORIGIN)))
    )


def _predict_block(block) -> Iterator[tuple]:
    """Yield (candidate_no, labels, predictions) for each candidate, over the labelled voxels covered by both runs."""
    first = BlendAccumulator.of_pieces(block, block.first)
    second = BlendAccumulator.of_pieces(block, block.second)
    seg = paste_tiles(
        np.full(bounding_shape(block.masks, first.origin), UNLABELLED),
        first.origin,
        block.masks,
        "seg",
    )
    overlap = ..., *map(
        slice, map(min, seg.shape, first.windows.shape, second.windows.shape)
    )
    eval_mask = (
        (seg[overlap] >= 0)
        & (first.windows[overlap] > 0)
        & (second.windows[overlap] > 0)
    )
    first_scores = first.scores[overlap][:, eval_mask]
    second_scores = second.scores[overlap][:, eval_mask]
    for candidate_no, scores in enumerate(
        (first_scores, second_scores, (first_scores + second_scores) / 2)
    ):
        yield candidate_no, seg[overlap][eval_mask], argmax_head(scores, TIE_TOLERANCE)
