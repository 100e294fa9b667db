"""Manage a job's output directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import nullifzero, xxhash64
from pyspark.sql.types import StructType

from voxelmill.cluster import (
    resolve_hadoop_path,
    new_scratch_path,
    read_text,
    run_concurrently,
    write_text,
)
from voxelmill.sources.checkpoint_store import CheckpointStore
from voxelmill.sources.schemas import SCHEMAS
from voxelmill.sources.segmentations import SegmentationStore
from voxelmill.sources.store import TableStore
from voxelmill.sources.tile_store import TileStore

RUN_SCHEMA = """
    run_id bigint, dataset_name string, channels int, heads int, fold string, plans_name string,
    configuration string, patch_size array<int>, save_probabilities boolean"""
OUTCOME_SCHEMA = """
    action string, loaded_tag string, first_epoch int, status string, epochs_trained int, validated_tag string,
    train_cases bigint, train_voxels bigint, val_cases bigint, val_voxels bigint,
    num_epochs int, save_every int, workers int, disable_checkpointing boolean, submitted_at timestamp_ntz"""

_SOURCE_MARKER = "_trained_from"


class Workspace:
    """A collection of named stores under `root`, which must be accessible from every executor.

    If `root` is omitted, the workspace uses a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "workspace")
            if root is None
            else str(root).rstrip("/")
        )

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = (), **options
    ) -> TableStore:
        """Return the store for the named table."""
        return TableStore(self.spark, f"{self.root}/{name}", schema, key, **options)

    def read(self, name: str) -> DataFrame:
        """Read an existing table from this workspace."""
        return (
            self.tiles
            if name == "case_tiles"
            else TableStore.open(self.spark, f"{self.root}/{name}")
        ).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def publish_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Publish multiple tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )

    def note_source(self, source_dir: str) -> None:
        """Record the input directory that this workspace's runs are trained from."""
        fs, path = resolve_hadoop_path(self.spark, source_dir)
        write_text(
            self.spark,
            f"{self.root}/{_SOURCE_MARKER}",
            fs.makeQualified(path).toString(),
        )

    def source_folder(self) -> str | None:
        return read_text(self.spark, f"{self.root}/{_SOURCE_MARKER}")

    def as_input(self, name: str) -> DataFrame:
        """Return this workspace's training output, converted to the schema of the named input table."""
        match name:
            case "training_runs":
                renamed_df = self.runs.read().withColumnsRenamed(
                    {"dataset_name": "dataset_ref", "workers": "num_gpus"}
                )
                df = renamed_df.selectExpr(
                    "*",
                    "1 AS num_nodes",
                    "'cpu' AS device",
                    "false AS use_compressed",
                    "action = 'resume' AS continue_training",
                    "action = 'validate' AS validation_only",
                    "validated_tag <=> 'best' AS val_best",
                    "IF(action = 'warm_start', loaded_tag, NULL) AS pretrained_tag",
                )
            case "metric_log":
                id_column = {
                    "entry_id": xxhash64("run_id", "epoch", "metric", "class_no")
                }
                df = self.metric_log.read().withColumns(
                    id_column | {"class_no": nullifzero("class_no")}
                )
            case "checkpoint_saves":
                df = self.checkpoints.saves()
            case "checkpoint_params":
                return self.checkpoints.params()
            case "predicted_tiles":
                df = self.segmentations.read()
            case "window_scores":
                df = self.segmentations.read_scores()
            case _:
                raise FileNotFoundError(
                    f"trainings write no {name}, so {self.root} has none"
                )
        return df.to(StructType.fromDDL(SCHEMAS[name]))

    @cached_property
    def runs(self) -> TableStore:
        """The outcome of each run's latest launch."""
        return self.table("runs", f"{RUN_SCHEMA}, {OUTCOME_SCHEMA}", ["run_id"])

    @cached_property
    def tiles(self) -> TileStore:
        return TileStore(self.spark, f"{self.root}/case_tiles")

    @cached_property
    def metric_log(self) -> TableStore:
        """Metrics per run and epoch. Logging an epoch replaces all its entries."""
        schema = (
            "run_id bigint, epoch int, metric string, class_no int, metric_value double"
        )
        return self.table("metric_log", schema, ["run_id", "epoch"])

    @cached_property
    def checkpoints(self) -> CheckpointStore:
        return CheckpointStore(self.spark, f"{self.root}/checkpoints")

    @cached_property
    def segmentations(self) -> SegmentationStore:
        return SegmentationStore(self.spark, f"{self.root}/segmentations")
