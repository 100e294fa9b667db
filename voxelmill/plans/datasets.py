"""Ingest datasets and cases, and validate them before training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from voxelmill.cluster import materialize, run_concurrently
from voxelmill.functions.geometry import BOX
from voxelmill.operators import folds, tiles
from voxelmill.sources import case_files, case_folders, catalog
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def import_folders(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Create the `dataset_files` and `case_files` tables from the JSON and npz files in the dataset folders.

    Returns the number of case files per dataset. Fails if either table already exists.
    """
    catalog.read_dataset_folders(spark, root).write.parquet(
        f"{data_dir}/dataset_files.parquet"
    )
    case_files.read_case_folders(spark, root).write.parquet(
        f"{data_dir}/case_files.parquet"
    )
    return (
        InputTables(spark, data_dir)["case_files"]
        .groupBy("dataset_name")
        .agg(count("*").alias("files"))
    )


def unpack_folders(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Incrementally sync `dataset_files` and the `case_tiles` store with the dataset folders under `root`.

    Files of any size are streamed from their source location. Only cases with a file added, removed or modified
    since the last run are processed, as tracked by the `unpacked_files` ledger, so rerun this after every delivery
    or interruption. Cases with no valid file are left unchanged. Invalid files go to `quarantine/case_files`; a file
    modified while being read is quarantined until the next run.

    Returns one row per npz file with its outcome: current, superseded or rejected.
    """
    workspace = Workspace(spark, data_dir)
    ledger = workspace.table("unpacked_files", case_folders.LEDGER_SCHEMA, ["case_id"])
    publish_dataset_files = partial(
        workspace.publish, "dataset_files", catalog.read_dataset_folders(spark, root)
    )
    source_files, _ = run_concurrently(
        spark, partial(case_folders.list_cases, spark, root), publish_dataset_files
    )
    pending_files = (
        materialize(case_folders.due_files(source_files, ledger.read()), "due_files")
        if ledger.exists()
        else source_files
    )
    if not (ledger.exists() and pending_files.isEmpty()):
        file_statuses = workspace.tiles.unpack(
            case_folders.decoded(root, pending_files), case_folders.verdicts_among
        )
        # Update the ledger last, so an interruption only causes these files to be decoded again.
        ledger.write(
            file_statuses.join(
                pending_files.select("file_id", "file_path", "size"), "file_id"
            )
        )
    existing_files = materialize(
        ledger.read().join(source_files, "file_id", "left_semi"), "present_files"
    )
    workspace.publish(
        "quarantine/case_files", case_files.get_invalid_files(existing_files)
    )
    return case_folders.get_file_outcomes(existing_files, pending_files)


def catalog_folders(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Build a catalog from the description and plans of every dataset folder under `root`.

    Writes `catalog`. Rejected files and configurations go to `quarantine/dataset_files`.
    """
    files = materialize(catalog.read_dataset_folders(spark, root), "dataset_files")
    outputs = {
        "catalog": catalog.build_catalog(files),
        "quarantine/dataset_files": catalog.get_rejected_entries(files),
    }
    return Workspace(spark, out).publish_all(outputs)[0]


def dataset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes and regions for which each dataset reports Dice."""
    return catalog.describe_classes(InputTables(spark, data_dir).datasets)


def scan_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each case's current compressed file into a table of voxels, skipping invalid files."""
    return case_files.decode_current_voxels(InputTables(spark, data_dir)["case_files"])


def _ingest_case_files(
    workspace: Workspace, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Ingest each case's current file, and return the stored tiles and the validation status of every file."""
    file_statuses = workspace.tiles.unpack(
        case_files.decoded(files), case_files.verdicts_among
    )
    publish_quarantine = partial(
        workspace.publish,
        "quarantine/case_files",
        case_files.get_invalid_files(file_statuses),
    )
    return (
        run_concurrently(workspace.spark, workspace.tiles.read, publish_quarantine)[0],
        file_statuses,
    )


def unpack_cases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decompress each case's current file once into the `case_tiles` store, and return the stored tiles.

    Invalid files go to `quarantine/case_files`. The job is idempotent, even after an interruption. If `out`
    is `data_dir`, all other jobs read their images from this store.
    """
    stored_tiles, _ = _ingest_case_files(
        Workspace(spark, out), InputTables(spark, data_dir)["case_files"]
    )
    return stored_tiles.select(*case_files.FILE, *BOX, "channels", "intensity", "seg")


def upsert_cases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming cases into the `case_tiles` store, seeding a new store from the `case_tiles` input table.

    An incoming case fully replaces its previous version, and all cases are committed atomically. Returns one
    row per case in the merged store with its outcome: inserted, replaced or kept.
    """
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, out)
    if not workspace.tiles.exists():
        workspace.tiles.write(tiles.deduplicate_tiles(tables["case_tiles"]))
    existing_cases = (
        workspace.tiles.read()
        .select("case_id", lit(True).alias("was_stored"))
        .distinct()
    )
    merged_tiles, file_statuses = _ingest_case_files(workspace, tables["case_files"])
    outcome_expr = "CASE WHEN file_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS outcome"
    return (
        tiles.case_totals(merged_tiles)
        .join(existing_cases, "case_id", "left")
        .join(
            case_files.get_latest_valid_versions(file_statuses).select(
                "case_id", "file_id"
            ),
            "case_id",
            "left",
        )
        .selectExpr(
            "case_id",
            "dataset_name",
            outcome_expr,
            "file_id",
            "tiles",
            "voxels",
            "foreground_voxels",
        )
    )


def verify_cases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check every stored case against its dataset. Writes `case_report` and `quarantine/case_tiles`."""
    tables = InputTables(spark, data_dir)
    tile_checks = materialize(
        tiles.inspect_tiles(tables["case_tiles"], tables.datasets), "tile_findings"
    )
    outputs = {
        "case_report": tiles.verify_cases(tile_checks),
        "quarantine/case_tiles": tiles.bad_tiles(tile_checks),
    }
    return Workspace(spark, out).publish_all(outputs)[0]


def split_folds(
    spark: SparkSession, data_dir: str, fold: int | str | None = None
) -> DataFrame:
    """Assign whole cases to the training or validation split of `fold`, or by default of every fold and `all`."""
    cases = tiles.list_stored_cases(InputTables(spark, data_dir)["case_tiles"])
    return (
        folds.split_folds(cases) if fold is None else folds.split_folds(cases, [fold])
    )


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's distribution across folds, to find folds that cannot train on or evaluate it."""
    tables = InputTables(spark, data_dir)
    return folds.class_balance(tables["case_tiles"], tables.datasets)
