"""DuckDB reference queries for the `inference` jobs."""

from voxelmill.plans.common_sql import (
    CLASS_COUNTS,
    CLASSES,
    DATASETS,
    DICE,
    ORDER_BY_LATEST_SAVE,
    POOLED_DICE,
    VOXEL_COORDINATES,
    RUNS,
    VALID_VOXELS,
    VOXELS,
    COMPLETE_CHECKPOINTS,
    all_finite,
)

_LOGITS = """list_transform(range(heads), lambda h: weights[(h + 1) * (channels + 1)] + list_sum(
    list_transform(range(channels), lambda c: weights[h * (channels + 1) + c + 1] * features[c + 1])))"""

_NEAR_BEST = "(list_position(list_transform(scores, lambda s: s >= list_max(scores) - 1e-9), true) - 1)::INT"


def _latest_models_sql(tag: str, partition_by: str, condition: str = "true") -> str:
    return f"""(
        SELECT checkpoint_id, run_id, dataset_name, channels, heads, fold, weights
        FROM {COMPLETE_CHECKPOINTS} JOIN {RUNS} USING (run_id)
        WHERE tag = '{tag}' AND architecture = 'softmax' AND param_count = heads * (channels + 1) AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} {ORDER_BY_LATEST_SAVE}) = 1)"""


def _validation_metrics_sql(tag: str, condition: str) -> str:
    model_filter = f"configuration IS NOT NULL AND fold IS NOT NULL AND {condition}"
    return f"""(
        SELECT checkpoint_id, run_id, dataset_name, case_id, class_name, {CLASS_COUNTS}, {DICE} AS dice
        FROM (SELECT *, list_position(logits, list_max(logits)) - 1 AS pred
              FROM (SELECT checkpoint_id, run_id, dataset_name, case_id, label, {_LOGITS} AS logits
                    FROM {VALID_VOXELS} JOIN {_latest_models_sql(tag, "dataset_name, configuration, fold", model_filter)}
                    USING (dataset_name, channels, heads) WHERE fold IN ('all', case_fold::VARCHAR)))
        JOIN {CLASSES} USING (dataset_name) GROUP BY checkpoint_id, run_id, dataset_name, case_id, class_name)"""


DATASET_MODELS = _latest_models_sql("final", "dataset_name")

PREDICT = f"""
    SELECT case_id, z0, y0, x0, checkpoint_id,
           list((list_position(logits, list_max(logits)) - 1)::INT ORDER BY z, y, x) AS pred,
           avg(1 / list_sum(list_transform(logits, lambda l: exp(l - list_max(logits))))) AS confidence
    FROM (SELECT *, {_LOGITS} AS logits FROM {VOXELS} JOIN {DATASET_MODELS} USING (dataset_name, channels))
    GROUP BY case_id, z0, y0, x0, checkpoint_id"""

VALIDATE_ONLY = f"SELECT * FROM {_validation_metrics_sql('final', 'true')}"

_FINISHED = "NOT disable_checkpointing AND run_id IN (SELECT run_id FROM checkpoint_saves WHERE tag = 'final')"

VALIDATE_BEST = f"""
    SELECT checkpoint_id, run_id, dataset_name, class_name, count(*) AS cases, avg(dice) AS mean_dice,
           {POOLED_DICE} AS pooled_dice
    FROM {_validation_metrics_sql("best", _FINISHED)} GROUP BY ALL"""

_GAUSSIAN = " * ".join(
    f"exp(-pow({a} - {a}0 - (d{a} - 1) / 2, 2) / (2 * pow(d{a} / 8, 2)))" for a in "zyx"
)

_BLENDED = f"""(
    SELECT run_id, case_id, z, y, x, head, count(*)::INT AS windows,
           sum(score * {_GAUSSIAN}) / sum({_GAUSSIAN}) AS score
    FROM (SELECT *, entry % (dz * dy * dx) AS i, entry // (dz * dy * dx) AS head, {VOXEL_COORDINATES}
          FROM (SELECT * EXCLUDE (scores), unnest(scores)::DOUBLE AS score, unnest(range(len(scores))) AS entry
                FROM (SELECT DISTINCT * FROM window_scores)
                WHERE len(scores) = heads * dz * dy * dx AND {all_finite("scores")}))
    GROUP BY run_id, case_id, z, y, x, head)"""

STITCH_PREDICTIONS = f"""
    SELECT run_id, case_id, z, y, x, windows, {_NEAR_BEST} AS pred, list_max(scores) AS score
    FROM (SELECT run_id, case_id, z, y, x, windows, list(score ORDER BY head) AS scores
          FROM {_BLENDED} GROUP BY ALL)"""

EXPORT_PREDICTIONS = f"""
    SELECT run_id, case_id, [max(z) + 1, max(y) + 1, max(x) + 1] AS image_size, count(*) AS voxels,
           count(*) FILTER (pred > 0) AS foreground_voxels, coalesce(bool_or(save_probabilities), false) AS has_scores,
           avg(score) FILTER (save_probabilities) AS mean_score
    FROM ({STITCH_PREDICTIONS}) LEFT JOIN training_runs USING (run_id) GROUP BY run_id, case_id"""

ENSEMBLE_PREDICTIONS = f"""
    SELECT case_id, z, y, x, runs, {_NEAR_BEST} AS pred, list_max(scores) AS score
    FROM (SELECT case_id, z, y, x, runs, list(score ORDER BY head) AS scores
          FROM (SELECT case_id, z, y, x, head, count(*)::INT AS runs, avg(score) AS score
                FROM {_BLENDED} GROUP BY ALL)
          GROUP BY ALL)"""

FIND_BEST_ENSEMBLE = f"""
    WITH chosen AS (
        SELECT case_id, z, y, x, head, score, configuration FROM {_BLENDED} JOIN training_runs USING (run_id)
        QUALIFY run_id = max(run_id) OVER (PARTITION BY case_id, configuration)),
    candidates AS (
        SELECT case_id, z, y, x, head, unnest(['2d', '3d', 'ensemble']) AS candidate,
               unnest([flat.score, deep.score, (flat.score + deep.score) / 2]) AS score
        FROM chosen flat JOIN chosen deep USING (case_id, z, y, x, head)
        WHERE flat.configuration = '2d' AND deep.configuration = '3d'),
    compared AS (
        SELECT dataset_name, case_id, candidate, label, {_NEAR_BEST} AS pred
        FROM (SELECT case_id, z, y, x, candidate, list(score ORDER BY head) AS scores FROM candidates GROUP BY ALL)
        JOIN {VOXELS} USING (case_id, z, y, x) JOIN {DATASETS} USING (dataset_name) WHERE label >= 0),
    per_class AS (
        SELECT dataset_name, candidate, class_name, avg({DICE}) AS dice
        FROM (SELECT dataset_name, candidate, class_name, case_id, {CLASS_COUNTS}
              FROM compared JOIN {CLASSES} USING (dataset_name) GROUP BY ALL)
        GROUP BY ALL),
    scored AS (
        SELECT *, mean_dice >= max(mean_dice) OVER (PARTITION BY dataset_name) - 1e-12 AS leads
        FROM (SELECT dataset_name, candidate, count(DISTINCT case_id) AS cases FROM compared GROUP BY ALL)
        LEFT JOIN (SELECT dataset_name, candidate, avg(dice) AS mean_dice FROM per_class GROUP BY ALL)
        USING (dataset_name, candidate))
    SELECT dataset_name, candidate, cases, mean_dice,
           candidate = coalesce(min(candidate) FILTER (leads) OVER (PARTITION BY dataset_name), '2d') AS is_best
    FROM scored"""
