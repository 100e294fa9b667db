"""Streaming jobs produce the same tables regardless of input order, batching and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, brute
from tests.comparing import assert_matches_sql, assert_same_rows
from voxelmill.plans import inference_sql
from voxelmill.sources.store import TableStore
from voxelmill.sources.workspace import Workspace
from voxelmill.streaming import monitoring, monitoring_sql, segmenting, segmenting_sql


def make_sql_check(statement: str):
    return lambda frame, folder: assert_matches_sql(frame, statement, folder)


def assert_current_files_are_segmented(frame, folder: str) -> None:
    models = brute.query(
        folder,
        f"SELECT dataset_name, channels, checkpoint_id, heads, weights FROM {inference_sql.DATASET_MODELS}",
    )
    expected = []
    for case_id, (dataset_name, file_id, data, _) in brute.load_current_files(
        folder
    ).items():
        for checkpoint_id, heads, weights in brute.group_by_key(models, 2)[
            dataset_name, len(data)
        ]:
            voxels = brute.Voxels(
                [], data.reshape(len(data), -1).T.astype(float), [], heads
            )
            pred = voxels.scores(weights).argmax(axis=1)
            expected.append(
                (
                    case_id,
                    dataset_name,
                    file_id,
                    checkpoint_id,
                    np.bincount(pred, minlength=heads).tolist(),
                )
            )
    assert_same_rows(frame, expected)


parametrize_streams = pytest.mark.parametrize(
    ("job", "source", "check"),
    [
        (
            monitoring.stream_epoch_metrics,
            "step_outputs",
            make_sql_check(monitoring_sql.EPOCH_METRICS),
        ),
        (
            monitoring.stream_best_epoch,
            "metric_log",
            make_sql_check(monitoring_sql.BEST_EPOCH),
        ),
        (
            monitoring.stream_step_throughput,
            "step_outputs",
            make_sql_check(monitoring_sql.STEP_THROUGHPUT),
        ),
        (
            monitoring.stream_run_sessions,
            "step_outputs",
            make_sql_check(monitoring_sql.RUN_SESSIONS),
        ),
        (
            segmenting.stream_case_inference,
            "case_files",
            assert_current_files_are_segmented,
        ),
        (
            segmenting.stream_stitch_windows,
            "window_scores",
            make_sql_check(segmenting_sql.STITCHED_LABELS),
        ),
        (
            segmenting.stream_validation_dice,
            "predicted_tiles",
            make_sql_check(segmenting_sql.VALIDATION_DICE),
        ),
    ],
)


def inbox(tables_dir: str, source: str, tmp_path: Path) -> tuple[str, Path]:
    """Copy the tables, replacing `source` with an empty stream input directory, and return both paths."""
    folder = shutil.copytree(
        tables_dir,
        tmp_path / "tables",
        ignore=shutil.ignore_patterns(f"{source}.parquet"),
    )
    (folder / f"{source}.parquet").mkdir()
    return str(folder), folder / f"{source}.parquet"


@parametrize_streams
def test_single_batch_matches_reference(spark, sample_dir, job, source, check):
    check(job(spark, sample_dir), sample_dir)


@parametrize_streams
def test_recovers_from_crash_between_writes_with_out_of_order_rows(
    spark, awkward_dir, tmp_path, out, monkeypatch, job, source, check
):
    folder, source_dir = inbox(awkward_dir, source, tmp_path)
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    original_write = TableStore.write_batch

    def write_then_crash(store, *args):
        original_write(store, *args)
        raise OSError("made-up loss of the cluster")

    for batch_index in range(3):
        pq.write_table(
            rows.take(np.arange(batch_index, len(rows), 3)),
            source_dir / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up loss"
            ):
                patch.setattr(TableStore, "write_batch", write_then_crash)
                job(spark, folder, out)
        else:
            result = job(spark, folder, out)
    check(result, awkward_dir)


def test_nan_correction_removes_run_from_status_table(
    spark, awkward_dir, tmp_path, out
):
    folder, source_dir = inbox(awkward_dir, "metric_log", tmp_path)
    for entry_id, value, expected_runs in ((1, 0.5, 1), (2, awkward.NAN, 0)):
        entry = entry_id, 7, 0, "mean_fg_dice", None, value, awkward.START
        pq.write_table(
            awkward.to_arrow_table("metric_log", [entry]),
            source_dir / f"{entry_id}.parquet",
        )
        assert monitoring.stream_best_epoch(spark, folder, out).count() == expected_runs


def test_newer_file_without_matching_model_retracts_segmentation(
    spark, awkward_dir, tmp_path, out
):
    folder, source_dir = inbox(awkward_dir, "case_files", tmp_path)
    for channels, expected_cases in ((1, 1), (2, 0)):
        content = awkward.to_npz_bytes(data=np.ones((channels, 2, 3, 9), np.float32))
        file_row = channels, 7, "Dataset001_Plain", awkward.START, content
        pq.write_table(
            awkward.to_arrow_table("case_files", [file_row]),
            source_dir / f"{channels}.parquet",
        )
        assert (
            segmenting.stream_case_inference(spark, folder, out).count()
            == expected_cases
        )
        assert (
            Workspace(spark, out).read("delivered_tiles").dropna(subset="pred").count()
            == 2 * expected_cases
        )
