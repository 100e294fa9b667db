"""Tests for block-based checkpoint storage: contents, disk usage and loading weights in tasks."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import awkward
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_store import with_write_failure
from voxelmill.functions.kernels import create_local_df
from voxelmill.operators.checkpoints import STATE_COLUMNS
from voxelmill.plans import checkpoints, checkpoints_sql
from voxelmill.sources import blocks, checkpoint_store
from voxelmill.sources.blocks import block_schema, read_weights, to_blocks, to_params
from voxelmill.sources.checkpoint_store import CheckpointStore, TableCheckpoints
from voxelmill.sources.schemas import SCHEMAS
from voxelmill.sources.store import TableStore


def make_saves_df(spark, *saves: tuple, param_count: int = 2):
    """Build checkpoint saves for run 1 from (checkpoint_id, tag) pairs, with timestamps in ID order."""
    rows = [
        (
            checkpoint_id,
            1,
            tag,
            0,
            0,
            "softmax",
            param_count,
            awkward.START + timedelta(seconds=checkpoint_id),
            tag == "final",
        )
        for checkpoint_id, tag in saves
    ]
    return create_local_df(
        spark, rows, f"{SCHEMAS['checkpoint_saves']}, drops_latest boolean"
    )


def make_params_df(spark, *saves: tuple):
    """Build two parameter blocks per save, using the checkpoint ID as the weight."""
    return create_local_df(
        spark,
        [(i, first_param, [i], [0], [0]) for i, _ in saves for first_param in (0, 1)],
        block_schema(),
    )


def read_checkpoint_ids(out: str) -> list[int]:
    files = Path(out).glob("**/blocks/**/*.parquet")
    return sorted(
        checkpoint_id
        for file in files
        for checkpoint_id in pq.read_table(file)["checkpoint_id"].to_pylist()
    )


def test_block_round_trip_handles_duplicate_and_missing_params(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_PARAMS", 4)
    rows = [
        (id_, param_index, id_ + param_index / 8, 0.5, 0.25)
        for id_ in (1, 2, 11)
        for param_index in range(id_)
        if param_index != 5
    ]
    blocks_df = to_blocks(
        spark.createDataFrame(rows * 3, SCHEMAS["checkpoint_params"]).repartition(5)
    )
    expected_sizes = [(1, 0, 1), (2, 0, 2), (11, 0, 4), (11, 4, 4), (11, 8, 3)]
    assert_same_rows(
        blocks_df.selectExpr("checkpoint_id", "first_param", "size(weight)"),
        expected_sizes,
    )
    assert_same_rows(to_params(blocks_df), rows)


def test_retains_blocks_only_for_current_tags_after_many_saves(spark, out):
    store, latest_id_by_tag = CheckpointStore(spark, out), {}
    tags = ["imported", *["latest", "best", "latest"] * 20, *["latest"] * 38, "final"]
    for start in range(0, 100, 10):
        saves = list(enumerate(tags))[start : start + 10]
        store.write(make_saves_df(spark, *saves), make_params_df(spark, *saves))
        latest_id_by_tag |= {tag: checkpoint_id for checkpoint_id, tag in saves}
        retained_ids = [
            checkpoint_id
            for tag, checkpoint_id in latest_id_by_tag.items()
            if tag != "latest" or "final" not in latest_id_by_tag
        ]
        assert (
            read_checkpoint_ids(out) == sorted(retained_ids * 2)
            and len(list(Path(out, "blocks").iterdir())) <= 3
        )
    assert_same_rows(
        store.load().select("tag", "weight"),
        [("imported", 0.0), ("best", 59.0), ("final", 99.0)] * 2,
    )
    assert store.history().count() == 100


def test_failed_block_or_metadata_write_leaves_only_previous_checkpoint(spark, out):
    store = CheckpointStore(spark, out)
    old_save = (1, "best")
    new_save = (2, "best")
    store.write(make_saves_df(spark, old_save), make_params_df(spark, old_save))
    saves_df = make_saves_df(spark, new_save)
    params_df = make_params_df(spark, new_save)
    for args in (
        (saves_df, with_write_failure(params_df)),
        (with_write_failure(saves_df), params_df),
    ):
        with pytest.raises(PySparkException):
            store.write(*args)
        assert (
            read_checkpoint_ids(out) == [1, 1]
            and len(list(Path(out, "blocks").iterdir())) == 1
        )
    assert_same_rows(
        store.whole(make_saves_df(spark, old_save, new_save)).select("checkpoint_id"),
        [(1,)],
    )


def test_unused_folders_from_another_process_are_reported_but_not_deleted(
    spark, out, monkeypatch
):
    CheckpointStore(spark, out).write(
        make_saves_df(spark, (1, "best")), make_params_df(spark, (1, "best"))
    )
    (previous_folder,) = Path(out, "blocks").iterdir()
    monkeypatch.setattr(
        checkpoint_store, "_own_folders", type(checkpoint_store._own_folders)(set)
    )
    store = CheckpointStore(spark, out)
    assert store.unused_folders() == []
    store.write(make_saves_df(spark, (2, "best")), make_params_df(spark, (2, "best")))
    assert read_checkpoint_ids(out) == [1, 1, 2, 2] and store.unused_folders() == [
        str(previous_folder)
    ]
    assert_same_rows(store.load().select("weight"), [(2.0,)] * 2)


def test_rotation_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, out, monkeypatch
):
    original_write, calls = TableStore.write, []

    def fail_on_second_write(store, df):
        calls.append(df)
        original_write(store, with_write_failure(df) if len(calls) == 2 else df)

    monkeypatch.setattr(TableStore, "write", fail_on_second_write)
    with pytest.raises(PySparkException):
        checkpoints.rotate_checkpoints(spark, awkward_dir, out)
    for _ in range(2):
        report_df = checkpoints.rotate_checkpoints(spark, awkward_dir, out)
        assert_matches_sql(report_df, checkpoints_sql.ROTATE_CHECKPOINTS, awkward_dir)
    assert_same_rows(
        report_df.filter("outcome = 'kept'").select("checkpoint_id"),
        zip(read_checkpoint_ids(out)),
    )


def test_tasks_read_weights_from_store_or_from_copy_without_optimizer_moments(
    spark, tmp_path
):
    store = CheckpointStore(spark, f"{tmp_path}/a störe")
    saves_df = make_saves_df(spark, (3, "best"), (4, "final"))
    store.write(saves_df, make_params_df(spark, (3, "best"), (4, "final")))
    store_row, copy_row = (
        source.located(saves_df).sort("tag").first()
        for source in (store, TableCheckpoints(saves_df, store.params()))
    )
    assert all("/blocks/" in file for file in store_row.block_files)
    assert [
        read_weights(row.stored_id, row.block_files).tolist()
        for row in (store_row, copy_row)
    ] == [[3, 3]] * 2
    assert spark.read.parquet(*copy_row.block_files).columns == [
        "checkpoint_id",
        "first_param",
        "weight",
    ]
