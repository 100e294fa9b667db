"""Package trained models for release, and segment new cases using only those packages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from voxelmill.cluster import lookup_join, materialize, run_concurrently
from voxelmill.functions.geometry import BOX
from voxelmill.functions.kernels import map_partitions
from voxelmill.functions.volumes import paste_tiles, bounding_shape
from voxelmill.models import Model, Softmax
from voxelmill.operators import checkpoints, inference, releases
from voxelmill.operators.folds import NUMBERED_FOLDS
from voxelmill.operators.releases import PLAN_KEY
from voxelmill.operators.tiles import TILE_KEY
from voxelmill.plans.launches import resolve_runs
from voxelmill.sources import case_files
from voxelmill.sources.catalog import DEFAULT_PLANS
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace

_CASE = (*PLAN_KEY, "case_id", "file_id")


def release_fold_ensemble(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    save_probabilities: bool = False,
) -> DataFrame:
    """Package each plan's fold models with 16-bit weights, then segment the input cases with their ensemble.

    Runs `package_releases` followed by `segment_with_releases`, both writing to `out`.
    """
    root = Workspace(spark, out).root
    package_releases(spark, data_dir, root)
    return segment_with_releases(spark, data_dir, root, root, save_probabilities)


def package_releases(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    plans_name: str = DEFAULT_PLANS,
    model: Model = Softmax(),
) -> DataFrame:
    """Build one package per plan from each fold's latest compatible final checkpoint, and return the package list.

    Writes the plan and dataset description to `releases/manifests` and the bfloat16 weights to `releases/weights`,
    both partitioned by plan. Folds without a usable checkpoint are written to `missing_folds`.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    source = tables.checkpoint_source
    fold_key = [*PLAN_KEY, "fold"]
    descriptions_df = tables["dataset_files"].selectExpr(
        "file_path", "file_text AS description"
    )
    plans_df = tables.plans.filter(col("plans_name") == plans_name).join(
        tables.datasets, "dataset_name"
    )
    plans_df = plans_df.join(
        descriptions_df, expr("file_path = concat(dataset_name, '/dataset.json')")
    ).drop("file_path")

    folds_df = plans_df.select(
        *PLAN_KEY, "plans_name", explode(lit(list(NUMBERED_FOLDS))).alias("fold")
    )
    runs_df = (
        resolve_runs(tables)
        .join(folds_df, folds_df.columns)
        .select("run_id", *fold_key, "channels", "heads")
    )
    compatible_saves_df = inference.get_compatible_saves(
        source, runs_df, "final", model
    )
    members_df = materialize(
        checkpoints.get_latest_saves(compatible_saves_df, fold_key), "members"
    )

    def write_release_table(name: str, df: DataFrame) -> DataFrame:
        table = workspace.table(f"releases/{name}", df.schema, partition_by=PLAN_KEY)
        table.replace(df)
        return table.read()

    _, manifests_df, _ = run_concurrently(
        spark,
        lambda: write_release_table(
            "weights",
            releases.pack_weights(members_df, source.blocks(members_df, ["weight"])),
        ),
        lambda: write_release_table(
            "manifests", releases.build_manifests(members_df, plans_df)
        ),
        lambda: workspace.publish(
            "missing_folds", folds_df.join(members_df, fold_key, "left_anti")
        ),
    )
    return manifests_df.select(
        *PLAN_KEY, "model", "param_count", "folds", "checkpoint_ids"
    )


def segment_with_releases(
    spark: SparkSession,
    data_dir: str,
    packages: str,
    out: str | None = None,
    save_probabilities: bool = False,
    model: Model = Softmax(),
) -> DataFrame:
    """Segment each case's latest valid file with every package for its dataset.

    Reads only `case_files` from `data_dir`. Writes the segmented tiles to `release_segmentations`, including scores
    if `save_probabilities` is set, and invalid files to `quarantine/case_files`.
    Returns each case's full segmentation, with `confidence` as the mean of the per-voxel maximum ensemble scores.
    """
    files_df = InputTables(spark, data_dir)["case_files"]
    workspace = Workspace(spark, out)
    package_workspace = Workspace(spark, packages)
    manifests_df = package_workspace.read("releases/manifests").filter(
        col("model") == model.architecture
    )

    def load_models() -> DataFrame:
        ensembles_df = releases.build_ensemble_models(
            manifests_df, package_workspace.read("releases/weights")
        )
        return materialize(
            ensembles_df.withColumn("save_probabilities", lit(save_probabilities)),
            "models",
        )

    models_df, (tiles_df, validation_df) = run_concurrently(
        spark, load_models, lambda: case_files.decode_current_tiles(files_df)
    )
    model_keys = ["release_id", "configuration"]
    output_columns = ["pred", "confidence", "scores"]
    segmented_df = inference.segment(
        tiles_df,
        models_df,
        model_keys,
        releases.Ensemble(model),
        output_columns,
        carry=["file_id"],
    )
    layout = {"partition_by": PLAN_KEY, "sort_by": TILE_KEY}
    output_table = workspace.table(
        "release_segmentations",
        segmented_df.drop("release_id").schema,
        [*PLAN_KEY, "case_id"],
        **layout,
    )
    invalid_files_df = case_files.get_invalid_files(validation_df)
    run_concurrently(
        spark,
        lambda: output_table.write(segmented_df),
        lambda: workspace.publish("quarantine/case_files", invalid_files_df),
    )

    return _assemble_cases(
        lookup_join(
            output_table.read_last_write(),
            manifests_df.select(*PLAN_KEY, "checkpoint_ids"),
            PLAN_KEY,
            TILE_KEY,
        )
    )


def _assemble_cases(tiles_df: DataFrame) -> DataFrame:
    """Stitch each case's tiles into one segmentation. The labels are shuffled, but the per-voxel scores are not."""

    def stitch_partition(rows: Iterator) -> Iterator[tuple]:
        for case_key, group in groupby(rows, lambda tile: tile[: len(_CASE)]):
            case_tiles, origin = list(group), (0, 0, 0)
            pred = paste_tiles(
                np.empty(bounding_shape(case_tiles, origin), np.int32),
                origin,
                case_tiles,
                "pred",
            )
            yield *case_key, case_tiles[0].checkpoint_ids, pred, sum(
                tile.confidence * len(tile.pred) for tile in case_tiles
            ) / pred.size

    partitioned_df = tiles_df.select(
        *_CASE, "checkpoint_ids", *BOX, "pred", "confidence"
    ).repartition(*_CASE)
    schema = "checkpoint_ids array<bigint>, pred array<int>, confidence double"
    return map_partitions(
        partitioned_df.sortWithinPartitions(*_CASE, *BOX),
        stitch_partition,
        schema,
        _CASE,
    )
