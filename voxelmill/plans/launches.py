"""Validate submitted launches before they consume cluster resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import materialize
from voxelmill.operators import launches
from voxelmill.operators.tiles import list_stored_cases
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def resolve_runs(tables: InputTables) -> DataFrame:
    """Return `training_runs` with defaults applied and the dataset and fold resolved."""
    return launches.resolve_runs(tables["training_runs"], tables.datasets)


def screen_launches(tables: InputTables, workspace: Workspace) -> DataFrame:
    """All launches with their `error`. Writes the accepted to `launches`, the rest to `quarantine/launches`."""
    validated_df = materialize(
        launches.validate_launches(
            tables["training_runs"], tables.datasets, tables.plans
        ),
        "launches",
    )
    accepted_df = validated_df.filter("error IS NULL").drop("error", "given_fold")
    workspace.publish_all(
        {
            "launches": accepted_df,
            "quarantine/launches": validated_df.filter("error IS NOT NULL"),
        }
    )
    return validated_df


def check_launch_arguments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the first argument error for each launch, and write accepted and rejected launches separately."""
    validated_df = screen_launches(InputTables(spark, data_dir), Workspace(spark, out))
    return validated_df.selectExpr(
        "run_id", "dataset_name", "fold", "num_epochs AS epochs", "workers", "error"
    )


def attach_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each run's dataset by name or id and add its patch size, architecture, channels and heads."""
    tables = InputTables(spark, data_dir)
    cases_df = list_stored_cases(tables["case_tiles"])
    return launches.attach_plans(
        tables["training_runs"], tables.datasets, tables.plans, cases_df
    )
