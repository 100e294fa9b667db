"""Read and validate compressed case files: npz archives with an image `data` and, if annotated, a mask `seg`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from voxelmill.cluster import broadcast_if_small, lookup_join, materialize
from voxelmill.functions.geometry import BOX, BOX_SCHEMA, ORIGIN, TILE, voxel_position
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.volumes import grid_cells
from voxelmill.sources.folders import files_under
from voxelmill.sources.npz import InvalidCaseFileError, Slab, case_slabs

FILE = ("case_id", "dataset_name", "file_id")
IDS_FROM_PATH = (
    "xxhash64(file_path) >>> 1 AS file_id",
    "xxhash64(substring_index(file_path, '/', 1), substring_index(file_path, '/', -1)) >>> 1 AS case_id",
    "substring_index(file_path, '/', 1) AS dataset_name",
)
DECODED_SCHEMA = f"""
    {BOX_SCHEMA}, channels int, intensity array<float>, seg array<int>, modified_at timestamp_ntz, reason string"""

_VOXEL_CHUNK = (16, 64, 64)

SlabSplitter = Callable[[Slab], Iterator[tuple]]


def read_case_folders(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the npz files in the dataset directories under `root` as `case_files` rows.

    case_id is a hash of the dataset and file name, so same-named files in a dataset are versions of the same case.
    """
    files_df = files_under(spark, root, ".npz")
    return files_df.selectExpr(
        *IDS_FROM_PATH, "modified_at", "content AS file_bytes", "file_path"
    )


def _tiles(slab: Slab) -> Iterator[tuple]:
    for offset, cell in grid_cells(slab.data.shape[1:], TILE):
        intensity = slab.data[cell]
        seg = None if slab.seg is None else slab.seg[cell]
        yield *map(sum, zip(slab.origin, offset)), *intensity.shape[1:], len(
            intensity
        ), intensity, seg


def _split_into_voxel_chunks(slab: Slab) -> Iterator[tuple]:
    """Split a slab like `_tiles`, but into larger chunks with a channels-last layout."""
    for offset, cell in grid_cells(slab.data.shape[1:], _VOXEL_CHUNK):
        channels_last = np.moveaxis(slab.data[cell], 0, -1)
        seg = None if slab.seg is None else slab.seg[cell]
        yield *map(
            sum, zip(slab.origin, offset)
        ), *channels_last.shape, channels_last, seg


def decoded(files_df: DataFrame, cut: SlabSplitter = _tiles) -> DataFrame:
    """Validate each file and split it into tiles in a single pass, without a shuffle.

    Each file yields its tiles followed by a validation result row with a null bounding box. In that row, `reason` is
    set if the file is invalid, and `channels` is set if at least one slab was decoded.
    """

    def decode_file(file) -> Iterator[tuple]:
        return slabs_to_rows(case_slabs(file.file_bytes), file.modified_at, cut)

    return map_rows(
        files_df.select(*FILE, "modified_at", "file_bytes"),
        decode_file,
        DECODED_SCHEMA,
        FILE,
    )


def slabs_to_rows(
    slabs: Iterator[Slab], modified_at: datetime, cut: SlabSplitter = _tiles
) -> Iterator[tuple]:
    """Convert one file's slabs to `DECODED_SCHEMA` rows. Runs on executors."""
    channels = reason = None
    try:
        for slab in slabs:
            channels = len(slab.data)
            yield from ((*tile, None, None) for tile in cut(slab))
    except InvalidCaseFileError as error:
        reason = str(error)
    yield *[None] * len(BOX), channels, None, None, modified_at, reason


def verdicts_among(pieces: DataFrame) -> DataFrame:
    """Select the validation result rows from the output of `decoded`."""
    return pieces.filter("z0 IS NULL").select(
        *FILE, "modified_at", "channels", "reason"
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate files and materialize only the results, for jobs that should not store a decoded copy."""
    return materialize(
        verdicts_among(decoded(files_df, cut=lambda slab: ())), "verdicts"
    )


def get_invalid_files(validation_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the failure reason."""
    return validation_df.filter("reason IS NOT NULL").select(*FILE, "reason")


def get_latest_valid_versions(validation_df: DataFrame) -> DataFrame:
    """Return the validation result for each case's most recently modified valid file. The largest file_id wins ties."""
    latest_file = F.max(struct("modified_at", "file_id", "dataset_name", "channels"))
    return (
        validation_df.filter("reason IS NULL")
        .groupBy("case_id")
        .agg(latest_file.alias("file"))
        .select("case_id", "file.*")
    )


def filter_files_by_version(files_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Keep the files listed in `versions_df`. File bytes are shuffled only if that list is too large to broadcast."""
    return files_df.join(
        broadcast_if_small(versions_df.select("file_id")), "file_id", "left_semi"
    )


def get_current_files(files_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return the latest valid file for each case."""
    return filter_files_by_version(files_df, get_latest_valid_versions(validation_df))


def decode_tiles(files_df: DataFrame) -> DataFrame:
    """Decode already validated files into `case_tiles` rows with an additional file_id column."""
    return _drop_validation_results(decoded(files_df))


def decode_current_tiles(
    files_df: DataFrame, cut: SlabSplitter = _tiles
) -> tuple[DataFrame, DataFrame]:
    """Return the tiles of each case's latest valid file and the validation results for all files, decoding only once.

    The decoded rows are staged in shared storage, so even a single large image's tiles can be read in parallel.
    """
    pieces = materialize(decoded(files_df, cut), "decoded")
    validation_df = verdicts_among(pieces)
    excluded_files_df = validation_df.filter("channels IS NOT NULL").join(
        get_latest_valid_versions(validation_df), "file_id", "left_anti"
    )
    return (
        lookup_join(
            _drop_validation_results(pieces),
            excluded_files_df.select("file_id"),
            ["file_id"],
            ORIGIN,
            "left_anti",
        ),
        validation_df,
    )


def _drop_validation_results(pieces: DataFrame) -> DataFrame:
    return pieces.filter("z0 IS NOT NULL").drop("modified_at", "reason")


def decode_current_voxels(files_df: DataFrame) -> DataFrame:
    """Decode each case's latest valid file into one row per voxel: z, y, x, per-channel `features` and nullable label."""
    chunks_df, _ = decode_current_tiles(files_df, _split_into_voxel_chunks)
    return chunks_df.selectExpr(
        "*", "explode(sequence(0, dz * dy * dx - 1)) AS i"
    ).select(
        "dataset_name",
        "case_id",
        *voxel_position("i"),
        expr("slice(intensity, i * channels + 1, channels)").alias("features"),
        expr("CASE WHEN seg[i] >= 0 THEN seg[i] END").alias("label"),
    )
