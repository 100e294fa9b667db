"""Validate, deduplicate and aggregate stored image and mask tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    size,
    when,
)

from voxelmill.cluster import lookup_join, materialize, split_by_candidate_keys, staged
from voxelmill.functions.geometry import BOX, ORIGIN, format_per_axis, volume
from voxelmill.functions.scalars import all_finite, first_matching_name

TILE_KEY = ("case_id", *ORIGIN)
MAX_LISTED_CASES = 10_000


def tile_rejection_reason() -> Column:
    """Return the reason a stored tile is invalid, or null if it is valid."""
    return first_matching_name(
        no_intensity=isnull("intensity"),
        wrong_intensity_length=size("intensity") != volume() * col("channels"),
        wrong_mask_length=array_size("seg") != volume(),
        non_finite_intensity=~all_finite("intensity"),
    )


def filter_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Return the valid tiles, including duplicates."""
    return tiles.filter(tile_rejection_reason().isNull())


def deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    """Return one row per tile key. Duplicates are dropped both before and after the shuffle."""
    return tiles.dropDuplicates(list(TILE_KEY))


def deduplicate_stored_tiles(stored_tiles: DataFrame) -> DataFrame:
    """Deduplicate a stored tile table, finding duplicate keys first so that only their images are shuffled."""
    duplicate_keys = stored_tiles.groupBy(*TILE_KEY).count().filter("count > 1")
    candidate_duplicates, unique_tiles = split_by_candidate_keys(
        stored_tiles, duplicate_keys, TILE_KEY
    )
    return unique_tiles.unionByName(deduplicate_tiles(candidate_duplicates))


def prefilter_by_cases(tiles: DataFrame, cases: DataFrame) -> DataFrame:
    """Filter tiles to the given cases. The result may include a few false positives.

    A short list of cases is pushed down to the scan, which enables data skipping on a store sorted by case.
    """
    case_rows = cases.select("case_id").dropna().distinct().take(MAX_LISTED_CASES + 1)
    if len(case_rows) > MAX_LISTED_CASES:
        return split_by_candidate_keys(tiles, cases, ["case_id"])[0]
    return tiles.filter(
        f"case_id IN ({', '.join(f'{row.case_id}L' for row in case_rows)})"
        if case_rows
        else "false"
    )


def materialize_sorted_by_case(tiles: DataFrame, name: str) -> DataFrame:
    """Materialize tiles range-partitioned by case, so that each `prefilter_by_cases` call scans little data."""
    # Range partitioning needs a separate sampling pass, so stage the input to avoid computing it twice.
    with staged(tiles.sparkSession, tiles, name) as staged_tiles:
        return materialize(
            staged_tiles.repartitionByRange(*TILE_KEY).sortWithinPartitions("case_id"),
            name,
        )


def count_labels_at_least(min_label: int | str) -> Column:
    """Count a tile's voxels with a label of at least `min_label`, which is a number or a column name."""
    return expr(
        f"CASE WHEN array_max(seg) >= {min_label} THEN size(filter(seg, l -> l >= {min_label})) ELSE 0 END"
    )


def prepare_model_tiles(tiles: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return valid tiles that match their dataset's channel count, with undeclared labels set to unlabelled.

    Their labelled voxels are the *valid* voxels, the only ones used for training and scoring.
    """
    cleaned_seg = (
        "IF(array_max(seg) >= heads, transform(seg, l -> IF(l < heads, l, -1)), seg)"
    )
    dataset_shapes = datasets.select("dataset_name", "channels", "heads")
    compatible_tiles = lookup_join(
        filter_valid_tiles(tiles),
        dataset_shapes,
        ["dataset_name", "channels"],
        TILE_KEY,
    )
    return compatible_tiles.withColumn("seg", expr(cleaned_seg)).drop("heads")


def list_stored_cases(tiles: DataFrame) -> DataFrame:
    """Return the dataset_name and case_id of every case, valid or not, without reading image data."""
    return tiles.select("dataset_name", "case_id").distinct()


def case_totals(tiles: DataFrame) -> DataFrame:
    """Count each case's tiles, and the voxels and foreground voxels of its valid tiles. Expects deduplicated input."""
    flagged_tiles = tiles.withColumn("sound", tile_rejection_reason().isNull())
    return flagged_tiles.groupBy("case_id", "dataset_name").agg(
        count("*").alias("tiles"),
        F.sum(when(col("sound"), volume()).otherwise(0)).alias("voxels"),
        F.sum(when(col("sound"), count_labels_at_least(1)).otherwise(0)).alias(
            "foreground_voxels"
        ),
    )


def inspect_tiles(tiles: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one compact row of validation results per distinct tile, so that images are only read once."""
    expected = datasets.select(
        "dataset_name", col("channels").alias("dataset_channels"), "heads"
    )
    tile_checks = lookup_join(
        tiles, expected, ["dataset_name"], TILE_KEY, "left"
    ).select(
        "dataset_name",
        "case_id",
        *BOX,
        tile_rejection_reason().alias("reason"),
        expr("channels != dataset_channels").alias("wrong_channels"),
        when(isnotnull("heads"), count_labels_at_least("heads")).alias("stray_voxels"),
        expr("(array_max(seg) >= 0) IS TRUE").alias("labelled"),
    )
    return tile_checks.groupBy(tile_checks.columns).agg(
        (count("*") - 1).alias("copies")
    )


def bad_tiles(tile_checks: DataFrame) -> DataFrame:
    """Return the dataset, key and rejection reason of each invalid tile in the output of `inspect_tiles`."""
    return tile_checks.filter("reason IS NOT NULL").select(
        "dataset_name", *TILE_KEY, "reason"
    )


def verify_cases(tile_checks: DataFrame) -> DataFrame:
    """Aggregate the output of `inspect_tiles` per case, setting `status` to the first failed check or "ok"."""
    expected_voxels = " * ".join(
        format_per_axis("max(bigint({a}0) + d{a}) FILTER (WHERE reason IS NULL)")
    )
    actual_voxels = "sum(bigint(dz) * dy * dx) FILTER (WHERE reason IS NULL)"
    cases = tile_checks.groupBy("case_id", "dataset_name").agg(
        count("*").alias("tiles"),
        F.sum("copies").alias("copies"),
        count("reason").alias("bad_tiles"),
        expr(f"coalesce({expected_voxels} - {actual_voxels}, 0)").alias(
            "missing_voxels"
        ),
        expr("sum(stray_voxels * int(reason IS NULL))").alias("stray_voxels"),
        bool_or("wrong_channels").alias("wrong_channels"),
        bool_or("labelled").alias("labelled"),
    )
    status = first_matching_name(
        unknown_dataset=isnull("wrong_channels"),
        wrong_channels=col("wrong_channels"),
        bad_tiles=col("bad_tiles") > 0,
        missing_voxels=col("missing_voxels") > 0,
        stray_labels=col("stray_voxels") > 0,
        unlabelled=~col("labelled"),
    )
    return cases.withColumn("status", status.otherwise("ok")).drop(
        "wrong_channels", "labelled"
    )
