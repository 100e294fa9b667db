"""DuckDB reference queries for the jobs in `datasets`."""

from voxelmill.plans.common_sql import (
    CASES,
    CLASSES,
    DATASETS,
    PLANS,
    TILES,
    VALID_VOXELS,
    VOXELS,
)

CATALOG = f"""
    SELECT dataset_name, dataset_id, plans_name, configuration, patch_size, architecture, channels, heads, classes
    FROM {PLANS} JOIN {DATASETS} USING (dataset_name)"""

DATASET_CLASSES = f"""
    WITH classes AS {CLASSES}
    SELECT *, len(members) > 1 AS is_region,
           EXISTS (SELECT 1 FROM classes other
                   WHERE other.dataset_name = one.dataset_name AND other.class_name != one.class_name
                     AND list_has_any(other.members, one.members)) AS "overlaps"
    FROM classes one"""

VERIFY_CASES = f"""
    WITH tiles AS (
        SELECT case_id, dataset_name, channels AS own_channels, count(*) AS tiles, sum(copies)::BIGINT AS copies,
               count(*) FILTER (NOT sound) AS bad_tiles
        FROM {TILES} GROUP BY ALL),
    voxels AS (
        SELECT case_id, (max(z) + 1)::BIGINT * (max(y) + 1) * (max(x) + 1) - count(*) AS missing,
               count(*) FILTER (label >= heads) AS stray, count(*) FILTER (label >= 0) AS labelled
        FROM {VOXELS} LEFT JOIN {DATASETS} USING (dataset_name) GROUP BY case_id)
    SELECT case_id, dataset_name, tiles, copies, bad_tiles, coalesce(missing, 0) AS missing_voxels,
           CASE WHEN heads IS NOT NULL THEN coalesce(stray, 0) END AS stray_voxels,
           CASE WHEN heads IS NULL THEN 'unknown_dataset' WHEN own_channels != channels THEN 'wrong_channels'
                WHEN bad_tiles > 0 THEN 'bad_tiles' WHEN missing > 0 THEN 'missing_voxels'
                WHEN stray > 0 THEN 'stray_labels' WHEN labelled = 0 THEN 'unlabelled' ELSE 'ok' END AS status
    FROM tiles LEFT JOIN voxels USING (case_id) LEFT JOIN {DATASETS} USING (dataset_name)"""

SPLIT_FOLDS = f"""
    SELECT dataset_name, case_id, case_fold, number::VARCHAR AS fold,
           CASE WHEN number = case_fold THEN 'val' ELSE 'train' END AS split
    FROM (SELECT *, unnest(range(5)) AS number FROM {CASES})
    UNION ALL SELECT *, 'all', unnest(['train', 'val']) FROM {CASES}"""

FOLD_CLASS_BALANCE = f"""
    WITH voxels AS (SELECT dataset_name, case_id, case_fold AS fold, label FROM {VALID_VOXELS}),
    folds AS (
        SELECT dataset_name, fold::INT AS fold, class_name, count(DISTINCT case_id) AS cases,
               count(DISTINCT case_id) FILTER (list_contains(members, label)) AS class_cases,
               count(*) FILTER (list_contains(members, label)) AS class_voxels,
               class_voxels / nullif(count(label), 0) AS share
        FROM (SELECT *, unnest(range(5)) AS fold FROM {CLASSES}
              WHERE dataset_name IN (SELECT dataset_name FROM voxels))
        LEFT JOIN voxels USING (dataset_name, fold) GROUP BY dataset_name, fold, class_name)
    SELECT *, (sum(class_cases) OVER (PARTITION BY dataset_name, class_name) - class_cases)::BIGINT
              AS train_class_cases
    FROM folds"""
