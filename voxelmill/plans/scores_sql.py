"""DuckDB reference queries for the `scores` jobs."""

from voxelmill.plans.common_sql import (
    CLASS_COUNTS,
    CLASSES,
    DICE,
    POOLED_DICE,
    RUNS,
    all_finite,
)

PATCH_VOXELS = f"""(
    SELECT *, list_position(by_head, list_max(by_head)) - 1 AS pred
    FROM (SELECT run_id, epoch, worker, batch_no, heads, seg[i + 1] AS label,
                 list_transform(range(heads), lambda h: scores[h * len(seg) + i + 1]::DOUBLE) AS by_head
          FROM (SELECT *, unnest(range(len(seg))) AS i FROM (SELECT DISTINCT * FROM val_patches)
                WHERE len(scores) = heads * len(seg) AND {all_finite("scores")})))"""

_FOREGROUND_HEADS = f"""(
    SELECT *, unnest(range(1, heads))::INT AS head, unnest(by_head[2:]) AS score FROM {PATCH_VOXELS})"""

CONFUSION_COUNTS = f"""
    SELECT run_id, epoch, worker, batch_no, class_name, {CLASS_COUNTS}
    FROM {PATCH_VOXELS} JOIN {RUNS} USING (run_id) JOIN {CLASSES} USING (dataset_name) GROUP BY ALL"""

DICE_PER_CLASS = f"""
    SELECT run_id, epoch, class_name, sum(tp + fn)::BIGINT AS true_voxels, sum(tp + fp)::BIGINT AS pred_voxels,
           {POOLED_DICE} AS dice
    FROM ({CONFUSION_COUNTS}) GROUP BY ALL"""

MEAN_FOREGROUND_DICE = f"""
    SELECT run_id, epoch, count({DICE})::INT AS scored_classes, avg({DICE}) AS mean_fg_dice
    FROM (SELECT run_id, epoch, head, {CLASS_COUNTS}
          FROM (SELECT *, [head] AS members FROM {_FOREGROUND_HEADS}) GROUP BY ALL)
    GROUP BY ALL"""

SEGMENTATION_LOSS = f"""
    SELECT run_id, epoch, worker, batch_no, max(voxels) AS voxels, max(ce) AS ce, avg(ratio) AS soft_dice,
           max(ce) + 1 - avg(ratio) AS loss
    FROM (SELECT run_id, epoch, worker, batch_no, head, count(*) AS voxels,
                 avg(-ln(greatest(by_head[label + 1], 1e-12))) AS ce,
                 2 * sum(score * (label = head)::INT) / nullif(sum(score) + count(*) FILTER (label = head), 0) AS ratio
          FROM {_FOREGROUND_HEADS} WHERE label BETWEEN 0 AND heads - 1 GROUP BY ALL)
    GROUP BY run_id, epoch, worker, batch_no"""

CONFIDENCE_QUANTILES = f"""
    SELECT run_id, correct, len(sorted) AS voxels, sorted[(voxels + 9) // 10] AS p10,
           sorted[(voxels + 1) // 2] AS p50, sorted[(9 * voxels + 9) // 10] AS p90
    FROM (SELECT run_id, label = pred AS correct, list_sort(list(list_max(by_head))) AS sorted
          FROM {PATCH_VOXELS} WHERE label >= 0 GROUP BY ALL)"""

CLASS_RANKING_AUC = f"""
    SELECT run_id, epoch, head, count(*) FILTER (label = head) AS positives,
           count(*) FILTER (label >= 0 AND label != head) AS negatives,
           (sum(midrank) FILTER (label = head) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank FROM {_FOREGROUND_HEADS}
          WINDOW by_score AS (PARTITION BY run_id, epoch, head, label >= 0 ORDER BY score))
    GROUP BY run_id, epoch, head"""

VALIDATED_CASE_COUNTS = """
    SELECT run_id, min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(DISTINCT case_id) AS cases
    FROM val_patches GROUP BY ALL"""
