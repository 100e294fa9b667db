"""Read job inputs from source tables or from the output of a training job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import (
    BATCH_SIZES,
    checkpoint_small_table,
    resolve_hadoop_path,
    set_defaults,
)
from voxelmill.sources import catalog
from voxelmill.sources.checkpoint_store import Checkpoints, TableCheckpoints
from voxelmill.sources.schemas import SCHEMAS
from voxelmill.sources.workspace import Workspace

_DATASET_TABLES = ("dataset_files", "case_files", "case_tiles")


class InputTables:
    """A directory of input tables, each stored at `<name>.parquet` as a single file or a directory of files.

    Data unpacked or merged into the directory takes precedence for `case_tiles` and `dataset_files`. A training
    output directory is also a valid input: its runs, metric log, checkpoints, segmentations and scores are exposed
    as the corresponding input tables, and its datasets are read from the training job's source directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        set_defaults(spark, BATCH_SIZES)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        workspace = Workspace(self.spark, self.folder)
        path = f"{self.folder}/{name}.parquet"
        if name == "case_tiles" and workspace.tiles.exists():
            return workspace.tiles.read().drop("file_id")
        if (
            name == "dataset_files"
            and (unpacked_table := workspace.table(name, SCHEMAS[name])).exists()
        ):
            return unpacked_table.read()
        fs, table_path = resolve_hadoop_path(self.spark, path)
        if not fs.exists(table_path) and (source_dir := workspace.source_folder()):
            if name not in _DATASET_TABLES:
                return workspace.as_input(name)
            if resolve_hadoop_path(self.spark, source_dir)[1] != fs.makeQualified(
                table_path.getParent()
            ):
                return InputTables(self.spark, source_dir)[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def training_workspace(self, out: str | None) -> Workspace:
        """Create a workspace that records its source directory, so downstream jobs need only the workspace path."""
        workspace = Workspace(self.spark, out)
        workspace.note_source(
            Workspace(self.spark, self.folder).source_folder() or self.folder
        )
        return workspace

    def stream(self, name: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Read the table as a file stream with size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        # The file stream source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def checkpoints(self) -> tuple[DataFrame, DataFrame]:
        """The `checkpoint_saves` and `checkpoint_params` tables."""
        return self["checkpoint_saves"], self["checkpoint_params"]

    @property
    def checkpoint_source(self) -> Checkpoints:
        """The source for loading checkpoints block by block. Training output uses its own checkpoint store."""
        workspace = Workspace(self.spark, self.folder)
        fs, table_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/checkpoint_saves.parquet"
        )
        is_training_output = not fs.exists(table_path) and workspace.source_folder()
        return (
            workspace.checkpoints
            if is_training_output
            else TableCheckpoints(*self.checkpoints)
        )

    @cached_property
    def datasets(self) -> DataFrame:
        """One row per valid dataset; see `catalog.get_valid_datasets`."""
        return checkpoint_small_table(catalog.get_valid_datasets(self["dataset_files"]))

    @cached_property
    def plans(self) -> DataFrame:
        """One row per valid plan; see `catalog.get_valid_plans`."""
        return checkpoint_small_table(
            catalog.get_valid_plans(self["dataset_files"], self.datasets)
        )
