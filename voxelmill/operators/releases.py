"""Package a plan's per-fold models into a compact, self-contained release for segmenting new cases."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, posexplode, sort_array, struct

from voxelmill.cluster import materialize, salted_join
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.volumes import softmax
from voxelmill.models import Model
from voxelmill.operators.folds import ALL
from voxelmill.sources.blocks import block_schema, with_location

PLAN_KEY = ("dataset_name", "configuration")

# Heads whose mean score is within this tolerance of the maximum are treated as tied.
SCORE_TOLERANCE = 1e-9

# bfloat16 is the upper half of a float32: 8 significant bits and the same exponent range.
_SIGNIFICANT_BITS = 8
_MIN_EXPONENT = -125
_BFLOAT16_MAX = (1 - 2.0**-_SIGNIFICANT_BITS) * 2.0**128


def to_bfloat16(values: np.ndarray) -> np.ndarray:
    """Return the bits of the nearest finite bfloat16, ties to even. Doubles are rounded once, not via float32."""
    values = np.clip(values, -_BFLOAT16_MAX, _BFLOAT16_MAX)
    spacing = np.ldexp(
        1.0, np.maximum(np.frexp(values)[1], _MIN_EXPONENT) - _SIGNIFICANT_BITS
    )
    rounded = np.rint(values / spacing) * spacing
    return (rounded.astype(np.float32).view(np.uint32) >> 16).astype("<u2")


def from_bfloat16(data: bytes) -> np.ndarray:
    return (
        (np.frombuffer(data, "<u2").astype(np.uint32) << 16)
        .view(np.float32)
        .astype(np.float64)
    )


@dataclass(frozen=True)
class Ensemble:
    """Inference-only model that averages the softmax scores of several `member` models with concatenated weights."""

    member: Model

    @property
    def pointwise(self) -> bool:
        return self.member.pointwise

    def forward(
        self, weights: np.ndarray, images: np.ndarray, heads: int
    ) -> tuple[np.ndarray, None]:
        member_weights = weights.reshape(
            -1, self.member.param_count(len(images), heads)
        )
        scores = sum(
            softmax(self.member.forward(w, images, heads)[0]) for w in member_weights
        ) / len(member_weights)
        max_scores = scores.max(axis=0)
        with np.errstate(divide="ignore"):
            return (
                np.log(
                    np.where(scores >= max_scores - SCORE_TOLERANCE, max_scores, scores)
                ),
                None,
            )


def build_manifests(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each plan that has `members` (one checkpoint per fold), with `folds` and `checkpoint_ids` sorted by fold."""
    sorted_members = sort_array(
        collect_list(struct(col("fold").cast("int").alias("fold"), "checkpoint_id"))
    )
    members_per_plan = members.groupBy(
        *PLAN_KEY, col("architecture").alias("model"), "param_count"
    ).agg(
        sorted_members["fold"].alias("folds"),
        sorted_members["checkpoint_id"].alias("checkpoint_ids"),
    )
    return plans.join(members_per_plan, list(PLAN_KEY))


def pack_weights(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Encode the weight blocks of each plan's members as little-endian `bfloat16` bytes, dropping optimizer state."""
    member_blocks = salted_join(
        blocks,
        members.select(*PLAN_KEY, "checkpoint_id"),
        ["checkpoint_id"],
        ["first_param"],
    )
    key_cols = [*PLAN_KEY, "checkpoint_id", "first_param"]
    return map_rows(
        member_blocks.select(*key_cols, "weight"),
        lambda block: [(to_bfloat16(block.weight),)],
        "bfloat16 binary",
        key_cols,
    )


def build_ensemble_models(manifests: DataFrame, weights: DataFrame) -> DataFrame:
    """Return a models table with one `Ensemble` per manifest. Each model applies to all cases in its dataset."""
    releases = manifests.withColumn("release_id", col("checkpoint_ids")[0])
    member_positions = releases.select(
        "release_id",
        "param_count",
        posexplode("checkpoint_ids").alias("member", "checkpoint_id"),
    )
    concatenated_blocks = salted_join(
        weights, member_positions, ["checkpoint_id"], ["first_param"]
    ).selectExpr(
        "release_id",
        "bigint(member) * param_count + first_param AS first_param",
        "bfloat16",
    )
    decoded_blocks = map_rows(
        concatenated_blocks,
        lambda block: [(*block[:2], from_bfloat16(block.bfloat16))],
        block_schema(["weight"]),
    )
    models = releases.select(
        "release_id",
        *PLAN_KEY,
        "channels",
        "heads",
        "patch_size",
        lit(ALL).alias("fold"),
    )
    return with_location(models, materialize(decoded_blocks, "weights"), "release_id")
