"""DuckDB reference queries for the jobs in `evaluation`."""

from voxelmill.plans.common_sql import (
    CASE_FOLD,
    CASES,
    CLASS_COUNTS,
    CLASSES,
    DICE,
    POOLED_DICE,
    VOXEL_COORDINATES,
    RUNS,
    VOXELS,
)

PREDICTED_VOXELS = f"""(
    SELECT run_id, tag, case_id, {VOXEL_COORDINATES}, pred[i + 1] AS pred
    FROM (SELECT *, unnest(range(len(pred))) AS i FROM (SELECT DISTINCT * FROM predicted_tiles)
          WHERE len(pred) = dz * dy * dx AND len(list_filter(pred, lambda p: p >= 0)) = len(pred)))"""

COMPARED_VOXELS = f"""(
    SELECT run_id, tag, case_id, dataset_name, z, y, x, label, pred
    FROM {PREDICTED_VOXELS} JOIN {VOXELS} USING (case_id, z, y, x) WHERE label >= 0)"""

VALIDATE_CASES = f"""
    SELECT run_id, tag, case_id, dataset_name, class_name, {CLASS_COUNTS}, {DICE} AS dice
    FROM {COMPARED_VOXELS} JOIN {CLASSES} USING (dataset_name)
    GROUP BY run_id, tag, case_id, dataset_name, class_name"""

VALIDATION_SUMMARY = f"""
    SELECT *, avg(mean_dice) OVER (PARTITION BY run_id, tag, dataset_name) AS foreground_mean
    FROM (SELECT run_id, tag, dataset_name, class_name, count(*) AS cases, count(dice) AS scored_cases,
                 avg(dice) AS mean_dice, {POOLED_DICE} AS pooled_dice
          FROM ({VALIDATE_CASES}) GROUP BY ALL)"""

CROSS_VALIDATION_SUMMARY = f"""
    SELECT dataset_name, configuration, class_name, count(DISTINCT fold)::INT AS folds, count(*) AS cases,
           avg(dice) AS mean_dice, {POOLED_DICE} AS pooled_dice
    FROM (SELECT * FROM ({VALIDATE_CASES}) JOIN {RUNS} USING (run_id, dataset_name)
          WHERE tag = 'final' AND configuration IS NOT NULL AND fold = {CASE_FOLD}::VARCHAR
          QUALIFY rank() OVER (PARTITION BY case_id, configuration ORDER BY submitted_at DESC, run_id DESC) = 1)
    GROUP BY ALL"""

BEST_VERSUS_FINAL = f"""
    WITH scored AS (SELECT * FROM ({VALIDATE_CASES}) WHERE dice IS NOT NULL)
    SELECT run_id, dataset_name, class_name, count(*) AS cases, avg(b.dice) AS best_dice, avg(f.dice) AS final_dice,
           count(*) FILTER (b.dice > f.dice) AS best_wins, count(*) FILTER (b.dice < f.dice) AS final_wins,
           count(*) FILTER (b.dice = f.dice) AS ties
    FROM scored b JOIN scored f USING (run_id, dataset_name, case_id, class_name)
    WHERE b.tag = 'best' AND f.tag = 'final' GROUP BY ALL"""

WORST_CASES = f"""
    SELECT run_id, tag, dataset_name, class_name, row_number() OVER worst_first::INT AS place, case_id, dice,
           fp + fn AS wrong_voxels
    FROM ({VALIDATE_CASES}) WHERE dice IS NOT NULL
    WINDOW worst_first AS (PARTITION BY run_id, tag, dataset_name, class_name ORDER BY dice, fp + fn DESC, case_id)
    QUALIFY place <= 5"""

LABEL_CONFUSION = f"""
    SELECT *, voxels / sum(voxels) OVER (PARTITION BY run_id, tag, label) AS share
    FROM (SELECT run_id, tag, label, pred, count(*) AS voxels, count(DISTINCT case_id) AS cases
          FROM {COMPARED_VOXELS} GROUP BY ALL)"""

EXPORT_COVERAGE = f"""
    SELECT run_id, tag, len(due) AS expected, len(sent) AS exported,
           len(list_filter(due, lambda c: NOT list_contains(sent, c))) AS missing,
           len(list_filter(sent, lambda c: list_contains(stored, c) AND NOT list_contains(due, c))) AS leaked,
           len(list_filter(sent, lambda c: NOT list_contains(stored, c))) AS unknown_cases
    FROM (SELECT run_id, tag, list(DISTINCT case_id) AS sent FROM predicted_tiles GROUP BY ALL)
    JOIN (SELECT run_id, coalesce(list(case_id) FILTER (case_id IS NOT NULL), []) AS stored,
                 coalesce(list(case_id) FILTER (case_id IS NOT NULL AND fold IN ('all', case_fold::VARCHAR)), []) AS due
          FROM {RUNS} LEFT JOIN {CASES} USING (dataset_name)
          WHERE dataset_name IS NOT NULL AND fold IS NOT NULL GROUP BY run_id) USING (run_id)"""
