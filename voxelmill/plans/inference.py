"""Run inference with stored models, and stitch sliding-window scores into segmentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from voxelmill.cluster import materialize, run_concurrently
from voxelmill.functions.geometry import image_size
from voxelmill.functions.scalars import dice, finite_or_null
from voxelmill.models import ConvNet, Model, Softmax
from voxelmill.operators import ensembles, evaluation, inference, networks, stitching
from voxelmill.operators.evaluation import EXPORT_KEY
from voxelmill.operators.folds import ALL
from voxelmill.operators.launches import with_plan
from voxelmill.operators.tiles import (
    TILE_KEY,
    deduplicate_tiles,
    prepare_model_tiles,
    filter_valid_tiles,
)
from voxelmill.plans.launches import resolve_runs
from voxelmill.sources.segmentations import SegmentationStore
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace

TRAINING = ("dataset_name", "configuration", "fold")


def _get_run_configs(tables: InputTables, model: Model) -> DataFrame:
    """Select the run columns needed for a models table. Non-pointwise models also need the plan's patch size."""
    columns = ["run_id", *TRAINING, "channels", "heads", "save_probabilities"]
    if model.pointwise:
        return resolve_runs(tables).select(columns)
    return (
        with_plan(resolve_runs(tables), tables.plans)
        .select(*columns, "patch_size")
        .filter("patch_size IS NOT NULL")
    )


def get_latest_final_models(tables: InputTables, model: Model) -> DataFrame:
    """Return a models table of each dataset's latest final checkpoint compatible with `model`, for all its cases."""
    runs = _get_run_configs(tables, model).withColumn("fold", lit(ALL))
    return inference.get_latest_models(
        tables.checkpoint_source, runs, "final", ["dataset_name"], model
    )


def predict(spark: SparkSession, data_dir: str, model: Model = Softmax()) -> DataFrame:
    """Segment every stored case, tile by tile, with its dataset's latest final checkpoint. Supports any `Model`."""
    tables = InputTables(spark, data_dir)
    tiles = filter_valid_tiles(tables["case_tiles"])
    models = get_latest_final_models(tables, model)
    # Predictions are much smaller than images, so it is cheaper to deduplicate after inference.
    predictions = deduplicate_tiles(
        inference.segment(
            tiles, models, ["checkpoint_id"], model, ["pred", "confidence"]
        )
    )
    return predictions.select(*TILE_KEY, "checkpoint_id", "pred", "confidence")


def _export_and_score(
    tables: InputTables, models: DataFrame, model: Model, workspace: Workspace
) -> DataFrame:
    """Export predictions for each model's validation cases, and return per-case metrics with model metadata."""
    store = workspace.segmentations
    store.write(
        inference.validate(
            prepare_model_tiles(tables["case_tiles"], tables.datasets), models, model
        )
    )
    group_cols = (*EXPORT_KEY, "dataset_name")
    counts = evaluation.class_counts(
        evaluation.explode_confusion_counts(store.read_last_write(), group_cols),
        tables.datasets,
        group_cols,
    )
    model_metadata = models.select(
        "run_id", "tag", "checkpoint_id", "configuration", "fold"
    )
    return counts.withColumn("dice", dice()).join(model_metadata, ["run_id", "tag"])


def validate_only(
    spark: SparkSession, data_dir: str, out: str | None = None, model: Model = Softmax()
) -> DataFrame:
    """Segment, export and score the validation cases of finished training runs, without retraining.

    Each combination of dataset, configuration and fold uses its latest compatible final checkpoint; those
    without one are written to `not_finished`. Checkpoints are never modified.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    runs = _get_run_configs(tables, model)
    models = inference.get_latest_models(
        tables.checkpoint_source, runs, "final", TRAINING, model
    )
    unfinished = (
        runs.select(*TRAINING)
        .dropna()
        .distinct()
        .join(models, list(TRAINING), "left_anti")
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: _export_and_score(tables, models, model, workspace),
        lambda: workspace.publish("not_finished", unfinished),
    )
    return metrics.select(
        "checkpoint_id",
        "run_id",
        "dataset_name",
        "case_id",
        "class_name",
        *evaluation.METRIC_COLUMNS,
    )


def predict_planned_network(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    save_probabilities: bool = False,
) -> DataFrame:
    """Segment all cases in each plan's dataset with the plan's latest final network from the conv network store.

    Runs sliding-window inference at the plan's patch size with 50% overlap and blends the scores. Writes the tiles to
    `network_segmentations`, with scores if `save_probabilities` is set. Invalid saves go to `quarantine/network_saves`.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    layers = tables["network_layers"]
    saves = materialize(
        networks.validate_saves(
            tables["network_saves"], layers, tables.plans, tables.datasets
        ),
        "saves",
    )
    models = networks.get_latest_networks(saves, layers, "final")
    models = materialize(
        models.withColumn("save_probabilities", lit(save_probabilities)), "networks"
    )
    key_cols = ["network_id", "configuration"]
    output_cols = ["pred", "confidence", "scores"]
    tiles = inference.segment(
        filter_valid_tiles(tables["case_tiles"]),
        models,
        key_cols,
        ConvNet(),
        output_cols,
    )

    layout = {"partition_by": ["network_id"], "sort_by": TILE_KEY}
    store = workspace.table(
        "network_segmentations", tiles.schema, ["network_id", "case_id"], **layout
    )
    invalid_saves = saves.filter("reason IS NOT NULL").select(
        *tables["network_saves"].columns, "reason"
    )
    run_concurrently(
        spark,
        lambda: store.write(tiles),
        lambda: workspace.publish("quarantine/network_saves", invalid_saves),
    )
    return store.read_last_write().select(
        "network_id", "dataset_name", "configuration", *TILE_KEY, *output_cols[:2]
    )


def validate_best(
    spark: SparkSession, data_dir: str, out: str | None = None, model: Model = Softmax()
) -> DataFrame:
    """Validate finished runs with their best checkpoint. Exports are tagged `best` and stored alongside `final` ones.

    Runs with checkpointing disabled have no reliable best weights, so they go to `quarantine/best_validations`.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    checkpoint_source = tables.checkpoint_source
    uncheckpointed_runs = tables["training_runs"].filter("disable_checkpointing")
    rejected_runs = uncheckpointed_runs.select(
        "run_id", lit("best_without_checkpoints").alias("reason")
    )
    finished_runs = _get_run_configs(tables, model).join(
        checkpoint_source.saves().filter("tag = 'final'"), "run_id", "left_semi"
    )
    eligible_runs = finished_runs.join(rejected_runs, "run_id", "left_anti")
    models, _ = run_concurrently(
        spark,
        lambda: inference.get_latest_models(
            checkpoint_source, eligible_runs, "best", TRAINING, model
        ),
        lambda: workspace.publish("quarantine/best_validations", rejected_runs),
    )
    return (
        _export_and_score(tables, models, model, workspace)
        .groupBy("checkpoint_id", "run_id", "dataset_name", "class_name")
        .agg(count("*").alias("cases"), *evaluation.dice_aggregates())
    )


def stitch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend overlapping window scores into one prediction per run, case and voxel."""
    blocks = stitching.blend_windows(
        InputTables(spark, data_dir)["window_scores"], ["windows", "pred", "score"]
    )
    return stitching.explode_covered_voxels(blocks, stitching.RUN_CASE_KEY)


def export_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None, tag: str = "final"
) -> DataFrame:
    """Export the blended segmentation of every scored case, then read the exports back and summarise each case.

    Runs with `save_probabilities` also export scores as npz files. Invalid windows go to `quarantine/window_scores`.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    windows = tables["window_scores"]
    blocks = (
        stitching.blend_windows(windows, ["pred", "scores"])
        .join(
            tables["training_runs"].select("run_id", "save_probabilities"),
            "run_id",
            "left",
        )
        .withColumns(
            {"tag": lit(tag), "scores": when(col("save_probabilities"), col("scores"))}
        )
    )
    run_concurrently(
        spark,
        lambda: workspace.segmentations.write_with_score_files(blocks),
        lambda: workspace.publish(
            "quarantine/window_scores", stitching.find_rejected_windows(windows)
        ),
    )
    return (
        _describe_exports(workspace.segmentations).filter(col("tag") == tag).drop("tag")
    )


def _describe_exports(store: SegmentationStore) -> DataFrame:
    tiles = store.read()
    scores = store.read_score_files().withColumn("score", explode("score"))
    case_stats = tiles.groupBy(*EXPORT_KEY).agg(
        image_size().alias("image_size"),
        expr("sum(size(array_remove(pred, -1)))").alias("voxels"),
        expr("sum(size(array_remove(array_remove(pred, -1), 0)))").alias(
            "foreground_voxels"
        ),
    )
    mean_score = avg(finite_or_null("score")).alias("mean_score")
    score_stats = scores.groupBy(*EXPORT_KEY).agg(
        lit(True).alias("has_scores"), mean_score
    )
    return case_stats.join(score_stats, list(EXPORT_KEY), "left").fillna(
        False, "has_scores"
    )


def ensemble_predictions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Average the blended scores of all runs that scored a case. Writes `ensemble` and returns its voxels."""
    blocks = stitching.blend_ensemble(
        InputTables(spark, data_dir)["window_scores"], ["windows", "pred", "score"]
    )
    ensemble = Workspace(spark, out).publish(
        "ensemble", blocks.withColumnRenamed("windows", "runs")
    )
    return stitching.explode_covered_voxels(ensemble, ["case_id"], coverage="runs")


def find_best_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each dataset whether the 2D model, the 3D model or their ensemble performs best."""
    tables = InputTables(spark, data_dir)
    windows = tables["window_scores"]
    runs = tables["training_runs"]
    tiles = tables["case_tiles"]
    return ensembles.compare_candidates(windows, runs, tiles, tables.datasets).drop(
        "pooled_dice"
    )
