"""Tests for stores, including their consistency after an interrupted write."""

from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, rand

from tests import awkward, brute
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from voxelmill.cluster import materialize, scratch_scope, run_concurrently
from voxelmill.functions.kernels import create_local_df
from voxelmill.plans import (
    checkpoints,
    checkpoints_sql,
    epochs,
    epochs_sql,
    inference,
    inference_sql,
    optimizer,
)
from voxelmill.sources.blocks import to_blocks
from voxelmill.sources.schemas import SCHEMAS
from voxelmill.sources.store import TableStore
from voxelmill.sources.workspace import Workspace

SCHEMA = "name string, part int"


def with_write_failure(df):
    """Return the DataFrame with an injected failure that is raised while it is being written."""
    return df.filter(assert_true(rand() > 1).isNull())


@pytest.mark.parametrize("streaming", [False, True])
def test_write_replaces_all_rows_with_matching_keys(spark, out, streaming):
    store, expected = TableStore(spark, out, SCHEMA, ["name"], max_layers=3), {}
    assert not store.exists() and store.read().isEmpty()
    batches = [
        {"a": [1, 2, 3], "b": [1]},
        {"a": [7]},
        {"c": [1, 1]},
        {"b": [5, 6]},
        {},
        {"a": [8]},
    ]
    for batch_id, batch in enumerate(batches):
        df = create_local_df(
            spark, [(name, part) for name in batch for part in batch[name]], SCHEMA
        )
        if streaming:
            store.write_batch(df, batch_id)
        else:
            store.write(df)
        expected |= batch
        assert_same_rows(
            TableStore.open(spark, out).read(),
            [(name, part) for name in expected for part in expected[name]],
        )
    assert len(list(Path(out).glob("*-whole-*"))) == streaming


def test_compaction_bounds_folder_count(spark, out, monkeypatch):
    monkeypatch.setattr("voxelmill.sources.store.MERGED_AT_ONCE", 4)
    store, other_writer, expected = (
        TableStore(spark, out, SCHEMA, ["name"]),
        TableStore(spark, out, SCHEMA, ["name"]),
        {},
    )
    for i in range(100):
        store.write(create_local_df(spark, [(f"key {i % 70}", i)], SCHEMA))
        expected[f"key {i % 70}"] = i
        if i == 81:
            other_writer.write(create_local_df(spark, [("key 10", -1)], SCHEMA))
            other_writer.erase(
                create_local_df(spark, [("key 11", None), ("key 50", None)], SCHEMA)
            )
            expected = {
                name: part
                for name, part in expected.items()
                if name not in ("key 11", "key 50")
            }
            expected["key 10"] = -1
        assert (
            len(list(Path(out).glob("*/_COMMITTED"))) <= 16
            and len(list(Path(out).iterdir())) <= 28
        )
    assert_same_rows(TableStore.open(spark, out).read(), expected.items())


def test_scratch_folders_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized_df = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inner")
        )[0]
        scratch_dir = Path(urlsplit(materialized_df.inputFiles()[0]).path).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_batch_writes_are_atomic_and_idempotent(spark, out):
    store = TableStore(spark, out, SCHEMA)
    store.write_batch(create_local_df(spark, [("a", 1)], SCHEMA), 0)
    with pytest.raises(PySparkException):
        store.write_batch(
            with_write_failure(create_local_df(spark, [("b", 1)], SCHEMA)), 1
        )
    for batch_id in (0, 1, 1):
        store.write_batch(create_local_df(spark, [("c", batch_id)], SCHEMA), batch_id)
    assert_same_rows(store.read(), [("a", 1), ("c", 1)])


def test_concurrent_writes_preserve_all_rows(spark, out):
    rows = [(name, 1) for name in "abcd"]
    writes = (
        partial(
            TableStore(spark, out, SCHEMA, ["name"]).write,
            create_local_df(spark, [row], SCHEMA),
        )
        for row in rows
    )
    run_concurrently(spark, *writes)
    assert_same_rows(TableStore.open(spark, out).read(), rows)


def test_special_partition_values_round_trip(spark, out):
    rows = [("", 1), ("007", 2), ("a/b=c d", 3)]
    store = TableStore(spark, out, SCHEMA, partition_by=["name"])
    for row in rows:
        store.write(create_local_df(spark, [row], SCHEMA))
    assert_same_rows(store.read(), rows)


def test_uncommitted_save_leaves_previous_checkpoint_loadable(spark, out):
    def make_checkpoint(checkpoint_id):
        save_row = (
            checkpoint_id,
            1,
            "latest",
            checkpoint_id,
            0,
            "softmax",
            1,
            awkward.START,
        )
        params_df = create_local_df(
            spark,
            [(checkpoint_id, 0, checkpoint_id, 0, 0)],
            SCHEMAS["checkpoint_params"],
        )
        return (
            create_local_df(spark, [save_row], SCHEMAS["checkpoint_saves"]),
            params_df,
        )

    store, (saves_df, params_df) = Workspace(spark, out).checkpoints, make_checkpoint(2)
    store.save(*make_checkpoint(1))
    with pytest.raises(PySparkException):
        store.write(with_write_failure(saves_df), to_blocks(params_df))
    assert_same_rows(store.load().select("weight"), [(1.0,)])
    store.save(saves_df, params_df)
    assert_same_rows(store.load().select("weight"), [(2.0,)])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (checkpoints.save_checkpoint, checkpoints_sql.SAVE_CHECKPOINT),
        (epochs.log_metrics, epochs_sql.LOG_METRICS),
        (inference.export_predictions, inference_sql.EXPORT_PREDICTIONS),
    ],
    ids=["checkpoints", "metric_log", "exports"],
)
def test_write_jobs_are_idempotent(spark, awkward_dir, out, job, statement):
    job(spark, awkward_dir, out)
    assert_matches_sql(job(spark, awkward_dir, out), statement, awkward_dir)


def test_score_files_are_standard_npz(spark, tmp_path, out):
    run = (
        1,
        "1",
        None,
        "3d",
        "0",
        1,
        1,
        1,
        1,
        "cpu",
        False,
        True,
        *[False] * 4,
        None,
        awkward.START,
    )
    window = 1, 9, 16, 0, 0, 1, 1, 2, 2, [0.25, 1.0, 0.75, 0.0]
    inference.export_predictions(
        spark,
        awkward.write_tables(tmp_path, training_runs=[run], window_scores=[window]),
        out,
    )
    (score_file,) = Path(out).glob("segmentations/scores/run_1/case_9-*.npz")
    np.testing.assert_allclose(
        np.load(score_file)["16_0_0"], [[[[0.25, 1.0]]], [[[0.75, 0.0]]]]
    )


def test_best_exports_do_not_overwrite_final_exports(spark, awkward_dir, out):
    workspace = Workspace(spark, out)
    inference.validate_only(spark, awkward_dir, out)
    final_rows = collect_rows(workspace.segmentations.read())
    inference.validate_best(spark, awkward_dir, out)
    assert_same_rows(workspace.segmentations.read().filter("tag = 'final'"), final_rows)
    assert not workspace.segmentations.read().filter("tag = 'best'").isEmpty()
    assert (
        not workspace.read("not_finished").isEmpty()
        and not workspace.read("quarantine/best_validations").isEmpty()
    )


def test_replayed_state_is_saved_as_latest_checkpoint(spark, awkward_dir, out):
    columns = ["run_id", "param_no", "step", "weight", "m", "v"]
    replayed_df = optimizer.adamw_replay(spark, awkward_dir, out).select(columns)
    assert_same_rows(
        Workspace(spark, out)
        .checkpoints.load()
        .filter("tag = 'latest'")
        .select(columns),
        replayed_df,
    )


def test_every_checkpoint_is_either_retained_or_marked_for_deletion(
    spark, awkward_dir, out
):
    retained_df = checkpoints.retain_checkpoints(spark, awkward_dir, out).select(
        "checkpoint_id"
    )
    combined_df = retained_df.union(
        Workspace(spark, out).read("saves_to_delete").select("checkpoint_id")
    )
    assert_same_rows(
        combined_df,
        brute.query(awkward_dir, "SELECT checkpoint_id FROM checkpoint_saves"),
    )
