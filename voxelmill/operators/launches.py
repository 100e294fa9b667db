"""Resolve launch arguments against datasets and plans, apply defaults and validate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from voxelmill.functions.scalars import (
    first_matching_name,
    try_parse_int,
    is_integer_text,
)
from voxelmill.operators.folds import parse_fold_column
from voxelmill.sources.catalog import DEFAULT_PLANS

DEFAULT_EPOCHS = 1000
DEVICES = ("cpu", "cuda", "mps")


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill null plans_name and num_epochs with their defaults, and add the number of `workers`."""
    return runs.withColumns(
        {
            "plans_name": coalesce("plans_name", lit(DEFAULT_PLANS)),
            "num_epochs": coalesce("num_epochs", lit(DEFAULT_EPOCHS)),
            "workers": expr("bigint(num_gpus) * num_nodes"),
        }
    )


def with_dataset(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Look up dataset_name, channels and heads by `dataset_ref`, which is a dataset name or an unambiguous id."""
    aliases = (
        datasets.selectExpr(
            "dataset_name",
            "channels",
            "heads",
            "explode(array(dataset_name, string(dataset_id))) AS alias",
        )
        .withColumn("holders", count("*").over(Window.partitionBy("alias")))
        .filter("holders = 1")
    )
    alias = coalesce(try_parse_int("dataset_ref").cast("string"), "dataset_ref")
    return (
        df.withColumn("alias", alias)
        .join(aliases, "alias", "left")
        .drop("alias", "holders")
    )


def resolve_runs(runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Apply defaults, look up the dataset and normalize the fold to `all` or one digit. Unresolved values are null."""
    parsed_runs = with_defaults(runs).withColumns(
        {"given_fold": col("fold"), "fold": parse_fold_column("fold")}
    )
    return with_dataset(parsed_runs, datasets)


def with_plan(runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Add patch_size and architecture to resolved runs."""
    return runs.join(plans, ["dataset_name", "plans_name", "configuration"], "left")


def lookup_errors() -> dict[str, Column]:
    """Return the error conditions for a failed dataset or plan lookup, in priority order."""
    well_formed = col("dataset_ref").startswith("Dataset") | is_integer_text(
        "dataset_ref"
    )
    return {
        "malformed_dataset": isnull("dataset_ref") | ~well_formed,
        "unknown_dataset": isnull("dataset_name"),
        "unknown_plan": isnull("patch_size"),
    }


def flag_conflicts() -> dict[str, Column]:
    """Return the error conditions for flags that conflict with `continue_training`."""
    return {
        "continue_and_validate": expr("continue_training AND validation_only"),
        "continue_and_pretrained": expr(
            "continue_training AND pretrained_tag IS NOT NULL"
        ),
    }


def validate_launches(
    runs: DataFrame, datasets: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return resolved runs with their plan and first validation `error`, which is null for valid runs."""
    error = first_matching_name(
        bad_device=~col("device").isin(*DEVICES),
        bad_fold=isnull("fold"),
        best_without_checkpoints=expr("val_best AND disable_checkpointing"),
        **lookup_errors(),
        **flag_conflicts(),
    )
    return with_plan(resolve_runs(runs, datasets), plans).withColumn("error", error)


def attach_plans(
    runs: DataFrame, datasets: DataFrame, plans: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return each run's network configuration, its dataset's case count and any lookup `error`."""
    case_counts = cases.groupBy("dataset_name").agg(count("*").alias("cases"))
    return (
        with_plan(resolve_runs(runs, datasets), plans)
        .join(case_counts, "dataset_name", "left")
        .select(
            *("run_id", "dataset_name", "channels", "heads"),
            expr("IF(dataset_name IS NULL, NULL, coalesce(cases, 0))").alias("cases"),
            *("patch_size", "architecture"),
            first_matching_name(**lookup_errors()).alias("error"),
        )
    )
