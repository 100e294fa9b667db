"""Streaming jobs that segment and score cases as files, windows and tiles arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, explode, expr, struct

from voxelmill.cluster import broadcast_if_small, materialize, run_concurrently
from voxelmill.functions.geometry import BOX_SCHEMA, ORIGIN
from voxelmill.functions.scalars import dice
from voxelmill.models import Model, Softmax
from voxelmill.operators import evaluation, inference, stitching
from voxelmill.operators.evaluation import EXPORT_KEY, RUN_CLASS_KEY
from voxelmill.operators.groups import deduplicate_stream
from voxelmill.operators.stitching import RUN_CASE_KEY
from voxelmill.operators.tiles import (
    TILE_KEY,
    prefilter_by_cases,
    materialize_sorted_by_case,
    list_stored_cases,
)
from voxelmill.plans.inference import get_latest_final_models
from voxelmill.sources import case_files
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace
from voxelmill.streaming.runner import run_stream

_FILE = "case_id bigint, dataset_name string, file_id bigint"
_DELIVERED_TILES = f"{_FILE}, checkpoint_id bigint, {BOX_SCHEMA}, pred array<int>"
_DELIVERED_CASES = f"{_FILE}, checkpoint_id bigint, label_voxels array<bigint>, modified_at timestamp_ntz"

_BLOCK_FIELDS = ("sums", "windows", "pred", "score")
_BLOCKS = f"run_id bigint, case_id bigint, {stitching.blend_schema(_BLOCK_FIELDS)}"
_BAD_WINDOWS = "run_id bigint, case_id bigint, z0 int, y0 int, x0 int, reason string"

_RUN_CLASS = "run_id bigint, tag string, dataset_name string, class_name string"
_CASE_COUNTS = f"{_RUN_CLASS}, case_id bigint, tp bigint, fp bigint, fn bigint"
_RUNNING_DICE = (
    f"{_RUN_CLASS}, cases bigint, tp bigint, fp bigint, fn bigint, dice double"
)


def stream_case_inference(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    model: Model = Softmax(),
) -> DataFrame:
    """Segment incoming compressed cases using their dataset's latest final model.

    Maintains `delivered_tiles`, where a newer file replaces a case's tiles, and `delivered_cases`, which holds
    voxel counts per label. Invalid files are written to `quarantine/delivered_files`.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    models = get_latest_final_models(tables, model)
    quarantine_table = workspace.table(
        "quarantine/delivered_files", f"{_FILE}, reason string"
    )
    tiles_table = workspace.table("delivered_tiles", _DELIVERED_TILES, ["case_id"])
    cases_table = workspace.table("delivered_cases", _DELIVERED_CASES, ["case_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation_df = case_files.validate_files(batch_df)
        updated_cases, _ = run_concurrently(
            spark,
            lambda: materialize(
                _get_updated_cases(validation_df, cases_table.read(), models),
                "newer_versions",
            ),
            lambda: quarantine_table.write_batch(
                case_files.get_invalid_files(validation_df), batch_id
            ),
        )
        decoded_tiles = case_files.decode_tiles(
            case_files.filter_files_by_version(batch_df, updated_cases)
        )
        predictions = inference.segment(
            decoded_tiles, models, ["checkpoint_id"], model, carry=["file_id"]
        )
        # A version with no compatible model still supersedes the old one, so write a tombstone row with no tile.
        tombstones = updated_cases.filter("checkpoint_id IS NULL").select(
            *case_files.FILE
        )
        tiles_table.write_batch(
            predictions.unionByName(tombstones, allowMissingColumns=True), batch_id
        )
        cases_table.write_batch(
            _with_label_voxel_counts(updated_cases, tiles_table.read_last_write()),
            batch_id,
        )

    run_stream(
        tables.stream("case_files"),
        workspace,
        "case_inference",
        process_batch,
        every,
        stateful=False,
    )
    return cases_table.read().filter("checkpoint_id IS NOT NULL").drop("modified_at")


def _get_updated_cases(
    validation_df: DataFrame, existing_cases: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the latest valid file for each new or updated case, joined to a compatible model if one exists."""
    existing_versions = existing_cases.select(
        "case_id", struct("modified_at", "file_id").alias("known")
    )
    return (
        case_files.get_latest_valid_versions(validation_df)
        .join(existing_versions, "case_id", "left")
        .filter("known IS NULL OR struct(modified_at, file_id) > known")
        .join(
            models.select("dataset_name", "channels", "heads", "checkpoint_id"),
            ["dataset_name", "channels"],
            "left",
        )
    )


def _with_label_voxel_counts(cases: DataFrame, tiles: DataFrame) -> DataFrame:
    counts = (
        tiles.select("case_id", explode("pred").alias("head"))
        .groupBy("case_id", "head")
        .count()
        .groupBy("case_id")
        .agg(
            expr("map_from_entries(collect_list(struct(head, count)))").alias("counts")
        )
    )
    counts_per_head = expr(
        "transform(sequence(0, heads - 1), head -> coalesce(counts[head], 0))"
    )
    return cases.join(counts, "case_id", "left").withColumn(
        "label_voxels", counts_per_head
    )


def stream_stitch_windows(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Blend incoming window scores and return the voxel count and mean score per run, case and label.

    `stitched_blocks` stores each block's running sums alongside its segmentation, so a late window updates only
    the blocks it overlaps. Invalid windows are written to `quarantine/arriving_windows`.
    """
    workspace = Workspace(spark, out)
    windows = deduplicate_stream(
        InputTables(spark, data_dir).stream("window_scores"), [*RUN_CASE_KEY, *ORIGIN]
    )
    quarantine_table = workspace.table("quarantine/arriving_windows", _BAD_WINDOWS)
    blocks_table = workspace.table("stitched_blocks", _BLOCKS, [*RUN_CASE_KEY, *ORIGIN])

    def blend_batch(batch_df: DataFrame) -> DataFrame:
        if not blocks_table.exists():
            return stitching.blend_windows(batch_df, _BLOCK_FIELDS)
        new_sums = stitching.blend_windows(batch_df, ["sums"])
        stored_sums = blocks_table.read_matching(
            stitching.get_overlapping_blocks(batch_df), blocks_table.key
        ).select(new_sums.columns)
        return stitching.merge_blends(
            stored_sums.union(new_sums), RUN_CASE_KEY, _BLOCK_FIELDS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: blocks_table.write_batch(blend_batch(batch_df), batch_id),
            lambda: quarantine_table.write_batch(
                stitching.find_rejected_windows(batch_df), batch_id
            ),
        )

    run_stream(windows, workspace, "stitch_windows", process_batch, every)
    voxels = stitching.explode_covered_voxels(blocks_table.read(), RUN_CASE_KEY)
    return voxels.groupBy(*RUN_CASE_KEY, "pred").agg(
        count("*").alias("voxels"), avg("score").alias("mean_score")
    )


def stream_validation_dice(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Score incoming predicted tiles against the stored masks, maintaining `running_dice` per run and class.

    Invalid tiles and predictions for unknown cases are written to `quarantine/arriving_tiles`.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    predictions = deduplicate_stream(
        tables.stream("predicted_tiles"), [*EXPORT_KEY, *ORIGIN]
    )
    # Scan the images once to validate the masks, so each micro-batch reads only the masks for its own cases.
    masks = materialize_sorted_by_case(
        evaluation.labelled_masks(tables["case_tiles"]), "masks"
    )
    datasets = tables.datasets
    known_cases = materialize(list_stored_cases(tables["case_tiles"]), "cases")
    quarantine_table = workspace.table(
        "quarantine/arriving_tiles", f"tag string, {_BAD_WINDOWS}"
    )
    counts_table = workspace.table("running_case_counts", _CASE_COUNTS, EXPORT_KEY)
    dice_table = workspace.table("running_dice", _RUNNING_DICE, ["run_id", "tag"])

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        batch_masks = prefilter_by_cases(masks, batch_df).join(
            broadcast_if_small(batch_df.select(*TILE_KEY)), list(TILE_KEY), "left_semi"
        )
        new_counts = evaluation.score_cases(
            evaluation.with_masks(batch_df, batch_masks), datasets
        ).drop("dice")
        by_case = (
            counts_table.read_matching(batch_df, EXPORT_KEY)
            .unionByName(new_counts)
            .groupBy(*RUN_CLASS_KEY, "case_id")
        )
        counts_table.write_batch(by_case.agg(*evaluation.count_aggregates()), batch_id)
        by_class = counts_table.read_matching(batch_df, dice_table.key).groupBy(
            *RUN_CLASS_KEY
        )
        totals = by_class.agg(count("*").alias("cases"), *evaluation.count_aggregates())
        dice_table.write_batch(totals.withColumn("dice", dice()), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: update_scores(batch_df, batch_id),
            lambda: quarantine_table.write_batch(
                evaluation.find_rejected_predictions(batch_df, known_cases), batch_id
            ),
        )

    run_stream(predictions, workspace, "validation_dice", process_batch, every)
    return dice_table.read()
