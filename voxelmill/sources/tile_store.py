"""Storage for unpacked cases: tile directories plus a manifest of the case versions in each directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, expr, lit

from voxelmill.cluster import (
    PARQUET_OPTIONS,
    resolve_hadoop_path,
    lookup_join,
    salted_join,
)
from voxelmill.functions.geometry import ORIGIN
from voxelmill.functions.kernels import create_local_df
from voxelmill.sources import case_files
from voxelmill.sources.schemas import SCHEMAS
from voxelmill.sources.store import TableStore

SCHEMA = f"{SCHEMAS['case_tiles']}, file_id bigint"

_VERSION_COLUMNS = ("folder", "case_id", "version")
_VERSION_SCHEMA = "folder string, case_id bigint, version bigint, is_current boolean"


class TileStore:
    """Store of `case_tiles` rows, partitioned by dataset and sorted by case. Writing a case replaces all its tiles.

    Tile files are immutable and become visible once their version is committed to the manifest. A job that fails
    mid-write therefore leaves the store unchanged, and all cases in a write appear atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = TableStore(spark, f"{path}/versions", _VERSION_SCHEMA)

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self._versions.exists()

    def write(self, tiles: DataFrame) -> None:
        """Write tiles that have no source file."""
        folder, written_df = self._write_folder(tiles.drop("file_id"))
        cases = written_df.select(lit(folder).alias("folder"), "case_id").distinct()
        self._versions.write(
            cases.withColumns({"version": lit(0), "is_current": lit(True)})
        )

    def unpack(
        self,
        decoded_df: DataFrame,
        get_validation_results: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Ingest each case's latest valid file from `decoded_df` and return the validation results for all files.

        Each file is validated and tiled in a single pass by the task that reads it, which avoids shuffling its bytes
        or tiles. The current files are known only after that pass, so the others are written but marked not current.
        """
        folder, written_df = self._write_folder(decoded_df)
        validation_df = get_validation_results(written_df)
        current_files = case_files.get_latest_valid_versions(validation_df).select(
            "file_id", lit(True).alias("is_current")
        )
        tiled_files = (
            validation_df.filter("channels IS NOT NULL")
            .join(current_files, "file_id", "left")
            .fillna(False, "is_current")
        )
        self._versions.write(
            tiled_files.withColumns({"folder": lit(folder), "version": col("file_id")})
        )
        return validation_df

    def read(self) -> DataFrame:
        """Return the tiles of each case's most recently written current version, including file_id."""
        manifest = self._versions.read()
        latest_folders = (
            manifest.filter("is_current")
            .groupBy("case_id")
            .agg(F.max("folder").alias("last_folder"))
        )
        manifest = salted_join(
            manifest, latest_folders, ["case_id"], ["version"], "left"
        )
        is_active = expr("is_current AND folder = last_folder")
        folders = manifest.groupBy("folder").agg(
            bool_or(is_active).alias("used"), bool_and(is_active).alias("all_shown")
        )
        if not (active_folders := folders.filter("used").collect()):
            return create_local_df(self._spark, [], SCHEMA)

        scans = (
            self._scan(row.folder, SCHEMA).withColumn("folder", lit(row.folder))
            for row in active_folders
        )
        tiles = reduce(DataFrame.union, scans)
        if partly_stale_folders := [
            row.folder for row in active_folders if not row.all_shown
        ]:
            stale_versions = manifest.filter(
                ~is_active & col("folder").isin(partly_stale_folders)
            ).select(*_VERSION_COLUMNS)
            versioned_tiles = tiles.withColumn("version", coalesce("file_id", lit(0)))
            tiles = lookup_join(
                versioned_tiles, stale_versions, _VERSION_COLUMNS, ORIGIN, "left_anti"
            ).select(tiles.columns)
        return tiles.filter("z0 IS NOT NULL").drop("folder")

    def _write_folder(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Write `df` to a new directory that sorts after all existing ones; return its name and the rows read back."""
        fs, pattern = resolve_hadoop_path(self._spark, f"{self._path}/[0-9]*-*")
        sequence_numbers = [
            int(status.getPath().getName().split("-")[0])
            for status in fs.globStatus(pattern) or ()
        ]
        folder = f"{max(sequence_numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"
        sorted_df = df.sortWithinPartitions("dataset_name", "case_id", *ORIGIN)
        sorted_df.write.options(**PARQUET_OPTIONS).partitionBy("dataset_name").parquet(
            f"{self._path}/{folder}"
        )
        return folder, self._scan(folder, df.schema.toNullable().toDDL())

    def _scan(self, folder: str, schema: str) -> DataFrame:
        # Spark reads empty partition values as null.
        df = (
            self._spark.read.schema(schema)
            .parquet(f"{self._path}/{folder}")
            .fillna("", "dataset_name")
        )
        return df.select(
            "case_id", "dataset_name", *df.drop("case_id", "dataset_name").columns
        )
