"""Tests for the side output tables that jobs write in addition to their main result."""

import pytest

from tests import brute
from tests.comparing import assert_same_rows
from voxelmill.plans import (
    checkpoints,
    checkpoints_sql,
    common_sql,
    datasets,
    epochs,
    epochs_sql,
    evaluation,
    inference,
    launches,
    launches_sql,
)
from voxelmill.sources.workspace import Workspace
from voxelmill.streaming import segmenting

BAD_WINDOWS = f"""
    SELECT DISTINCT run_id, case_id, z0, y0, x0,
           CASE WHEN scores IS NULL THEN 'no_scores' WHEN len(scores) != heads * dz * dy * dx THEN 'wrong_length'
                WHEN NOT {common_sql.all_finite("scores")} THEN 'non_finite_score' END AS reason
    FROM window_scores WHERE reason IS NOT NULL"""
BAD_PREDICTIONS = """
    SELECT DISTINCT run_id, tag, case_id, z0, y0, x0,
           CASE WHEN pred IS NULL THEN 'no_prediction' WHEN len(pred) != dz * dy * dx THEN 'wrong_length'
                WHEN len(list_filter(pred, lambda p: p >= 0)) < len(pred) THEN 'bad_label' END AS reason
    FROM predicted_tiles WHERE reason IS NOT NULL
    UNION SELECT run_id, tag, case_id, NULL, NULL, NULL, 'unknown_case'
    FROM predicted_tiles ANTI JOIN case_tiles USING (case_id)"""
DUE_SAVES = f"""
    WITH closed AS ({epochs_sql.CLOSE_EPOCHS})
    SELECT run_id, epoch, 'latest' AS tag FROM closed WHERE save_latest
    UNION ALL SELECT run_id, epoch, 'best' FROM closed WHERE save_best"""
PRUNED_SAVES = f"""
    SELECT checkpoint_id, run_id, tag, saved_at FROM checkpoint_saves
    WHERE tag != 'latest' OR run_id NOT IN (SELECT run_id FROM ({epochs_sql.FINISH_RUNS}) WHERE latest_to_drop > 0)"""
VALIDATION_LOG = f"""
    WITH closed AS ({epochs_sql.CLOSE_VALIDATION_EPOCHS})
    SELECT run_id, epoch, 'val_losses' AS metric, 0 AS class_no, val_loss AS metric_value FROM closed
    UNION ALL SELECT run_id, epoch, 'mean_fg_dice', 0, mean_fg_dice FROM closed
    UNION ALL SELECT run_id, epoch, 'dice_per_class_or_region', generate_subscripts(dice, 1), unnest(dice)
    FROM closed"""
REJECTED_LAUNCHES = f"SELECT run_id, error FROM ({launches_sql.CHECK_LAUNCH_ARGUMENTS}) WHERE error IS NOT NULL"
INVALID_TILES = (
    f"SELECT dataset_name, case_id, z0, y0, x0 FROM {common_sql.TILES} WHERE NOT sound"
)
REJECTED_SAVES = f"""
    SELECT checkpoint_id, run_id, tag FROM ({checkpoints_sql.CHECKPOINT_AUDIT})
    WHERE status NOT IN ('whole', 'unlisted')"""
INVALID_START_CHECKPOINTS = f"""
    SELECT run_id, action, tag, checkpoint_id FROM ({checkpoints_sql.SELECT_CHECKPOINT})
    WHERE checkpoint_id IN (SELECT checkpoint_id FROM ({REJECTED_SAVES}))"""

SIDE_OUTPUTS = {
    "due_saves": (epochs.close_epochs, DUE_SAVES),
    "checkpoint_saves": (epochs.finish_runs, PRUNED_SAVES),
    "metric_log": (epochs.close_validation_epochs, VALIDATION_LOG),
    "broken_starts": (checkpoints.load_checkpoint, INVALID_START_CHECKPOINTS),
    "quarantine/checkpoints": (checkpoints.save_checkpoint, REJECTED_SAVES),
    "quarantine/launches": (launches.check_launch_arguments, REJECTED_LAUNCHES),
    "quarantine/case_tiles": (datasets.verify_cases, INVALID_TILES),
    "quarantine/predicted_tiles": (evaluation.validate_cases, BAD_PREDICTIONS),
    "quarantine/window_scores": (inference.export_predictions, BAD_WINDOWS),
    "quarantine/arriving_windows": (segmenting.stream_stitch_windows, BAD_WINDOWS),
    "quarantine/arriving_tiles": (segmenting.stream_validation_dice, BAD_PREDICTIONS),
}


@pytest.mark.parametrize("name", SIDE_OUTPUTS)
def test_side_output_matches_sql(spark, awkward_dir, out, name):
    job, statement = SIDE_OUTPUTS[name]
    job(spark, awkward_dir, out)
    columns = [
        column for column, *_ in brute.query(awkward_dir, f"DESCRIBE {statement}")
    ]
    assert brute.query(awkward_dir, statement)
    assert_same_rows(
        Workspace(spark, out).read(name).select(columns),
        brute.query(awkward_dir, statement),
    )


def test_stream_quarantines_undecodable_files(spark, awkward_dir, out):
    segmenting.stream_case_inference(spark, awkward_dir, out)
    files = brute.query(
        awkward_dir, "SELECT case_id, file_id, file_bytes FROM case_files"
    )
    quarantined_df = (
        Workspace(spark, out)
        .read("quarantine/delivered_files")
        .filter("reason IS NOT NULL")
    )
    assert_same_rows(
        quarantined_df.select("case_id", "file_id"),
        [row[:2] for row in files if not brute.decode(row[2])],
    )
