"""Validate and load saved conv networks: `saves` lists them, and `layers` holds a kernel and bias for each of three layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    col,
    concat,
    expr,
    isnull,
    lit,
    when,
)

from voxelmill.cluster import materialize
from voxelmill.functions.scalars import all_finite, first_matching_name
from voxelmill.models import ConvNet
from voxelmill.operators.folds import ALL
from voxelmill.operators.groups import last_per_group
from voxelmill.sources.blocks import BLOCK_KEY, with_location

PLAN_KEY = ("dataset_name", "plans_name", "configuration")


def validate_saves(
    saves: DataFrame, layers: DataFrame, plans: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Validate each save against its plan and dataset, adding channels, heads, patch_size and the first failure `reason`.

    Only the lengths of the layers are shuffled, not their weights.
    """
    weights_finite = all_finite("kernel") & all_finite("bias")
    lengths = array(array_size("kernel"), array_size("bias")).cast("array<bigint>")
    layer_stats = layers.groupBy("network_id").agg(
        array(
            *(F.max(when(col("layer") == layer_no, lengths)) for layer_no in (1, 2, 3))
        ).alias("lengths"),
        bool_or(~col("layer").between(1, 3)).alias("has_extra"),
        bool_and(weights_finite).alias("finite"),
    )
    expected_lengths = """array(array(27L * channels * width, width), array(27L * width * width, width),
                        array(bigint(heads) * width, heads))"""
    reason = first_matching_name(
        unusable_dataset=isnull("heads"),
        unknown_plan=isnull("patch_size"),
        other_architecture=~col("architecture").eqNullSafe(ConvNet.architecture),
        missing_layer=expr("lengths IS NULL OR size(array_compact(lengths)) < 3"),
        extra_layer=col("has_extra"),
        wrong_length=expr(f"NOT lengths <=> {expected_lengths}"),
        non_finite_weight=~col("finite"),
    )
    return (
        saves.join(
            datasets.select("dataset_name", "channels", "heads"), "dataset_name", "left"
        )
        .join(plans, list(PLAN_KEY), "left")
        .join(layer_stats, "network_id", "left")
        .select(
            *saves.columns, "channels", "heads", "patch_size", reason.alias("reason")
        )
    )


def get_latest_networks(
    validated_saves: DataFrame, layers: DataFrame, tag: str
) -> DataFrame:
    """Return a models table of each plan's latest valid save with `tag`. Each model applies to all cases in its dataset."""
    valid_saves = validated_saves.filter(isnull("reason") & (col("tag") == tag))
    latest_saves = last_per_group(valid_saves, PLAN_KEY, "saved_at", "network_id")
    layer_offset = "IF(layer > 1, width * (27L * channels + 1), 0) + IF(layer > 2, width * (27L * width + 1), 0)"
    blocks = layers.join(latest_saves, "network_id").select(
        col("network_id").alias("checkpoint_id"),
        expr(layer_offset).alias("first_param"),
        concat("kernel", "bias").cast("array<double>").alias("weight"),
    )
    stored_blocks = materialize(blocks.dropDuplicates(list(BLOCK_KEY)), "weights")
    models = latest_saves.select(
        "network_id",
        *PLAN_KEY,
        "channels",
        "heads",
        "patch_size",
        lit(ALL).alias("fold"),
    )
    return with_location(models, stored_blocks, "network_id")
