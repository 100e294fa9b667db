"""Generate model inputs: case batches, training patches and inference windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import lookup_join
from voxelmill.operators import patches, sampling, windows
from voxelmill.operators.tiles import TILE_KEY, filter_valid_tiles, list_stored_cases
from voxelmill.plans.launches import resolve_runs
from voxelmill.sources.catalog import DEFAULT_PLANS, filter_plans_by_name
from voxelmill.sources.tables import InputTables


def sample_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 2,
    train_batches: int = 3,
    val_batches: int = 1,
) -> DataFrame:
    """Sample cases for a fixed number of batches per run, epoch and worker."""
    tables = InputTables(spark, data_dir)
    cases_df = list_stored_cases(tables["case_tiles"]).join(
        tables.datasets, "dataset_name", "left_semi"
    )
    return sampling.sample_batches(
        resolve_runs(tables), cases_df, epochs, train_batches, val_batches
    )


def extract_patches(
    spark: SparkSession,
    data_dir: str,
    plans_name: str = DEFAULT_PLANS,
    configuration: str = "3d",
) -> DataFrame:
    """Extract three patches of the plan's patch size from each case, the first centred on foreground."""
    tables = InputTables(spark, data_dir)
    return patches.extract_patches(
        tables["case_tiles"],
        filter_plans_by_name(tables.plans, plans_name, configuration),
    )


def sliding_windows(
    spark: SparkSession,
    data_dir: str,
    plans_name: str = DEFAULT_PLANS,
    configuration: str = "3d",
) -> DataFrame:
    """Generate sliding windows of the plan's patch size over each case, with 50% overlap."""
    tables = InputTables(spark, data_dir)
    patch_sizes_df = filter_plans_by_name(
        tables.plans, plans_name, configuration
    ).select("dataset_name", "patch_size")
    tiles_df = lookup_join(
        filter_valid_tiles(tables["case_tiles"]),
        patch_sizes_df,
        ["dataset_name"],
        TILE_KEY,
    )
    return windows.sliding_windows(tiles_df)
