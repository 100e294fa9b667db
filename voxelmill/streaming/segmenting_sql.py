"""DuckDB reference queries for the `segmenting` job results after all input has been processed."""

from voxelmill.plans.common_sql import CLASS_COUNTS, CLASSES, DICE
from voxelmill.plans.evaluation_sql import COMPARED_VOXELS
from voxelmill.plans.inference_sql import STITCH_PREDICTIONS

STITCHED_LABELS = f"""
    SELECT run_id, case_id, pred, count(*) AS voxels, avg(score) AS mean_score
    FROM ({STITCH_PREDICTIONS}) GROUP BY ALL"""

VALIDATION_DICE = f"""
    SELECT run_id, tag, dataset_name, class_name, count(DISTINCT case_id) AS cases, {CLASS_COUNTS}, {DICE} AS dice
    FROM {COMPARED_VOXELS} JOIN {CLASSES} USING (dataset_name) GROUP BY run_id, tag, dataset_name, class_name"""
