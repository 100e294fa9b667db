"""Shared DuckDB subqueries that define the data model over views named after the input tables.

They favour readability, using one row per voxel, and share no logic with the jobs they verify.
"""

IS_INTEGER = "regexp_full_match({}, ' *[+-]?[0-9]+ *')"
CASE_FOLD = "(('0x' || substr(md5('42:' || case_id), 1, 8))::BIGINT % 5)::INT"
DICE = "2 * tp / nullif(2 * tp + fp + fn, 0)"
POOLED_DICE = "2 * sum(tp) / nullif(2 * sum(tp) + sum(fp) + sum(fn), 0)"
VOXEL_COORDINATES = "(z0 + i // (dy * dx))::INT AS z, (y0 + i // dx % dy)::INT AS y, (x0 + i % dx)::INT AS x"
STEP_SECONDS = "date_diff('microsecond', started_at, ended_at) / 1e6"
ELAPSED_SECONDS = "date_diff('microsecond', min(started_at), max(ended_at)) / 1e6"
ORDER_BY_LATEST_SAVE = "ORDER BY saved_at DESC, checkpoint_id DESC"
CLASS_COUNTS = """
    count(*) FILTER (list_contains(members, label) AND list_contains(members, pred)) AS tp,
    count(*) FILTER (label >= 0 AND NOT list_contains(members, label) AND list_contains(members, pred)) AS fp,
    count(*) FILTER (list_contains(members, label) AND NOT list_contains(members, pred)) AS fn"""


def all_finite(values: str) -> str:
    """Return a SQL predicate that checks whether a list contains only finite numbers."""
    return f"len(list_filter({values}, lambda v: isfinite(v))) = len({values})"


JSON_FILES = r"""(
    SELECT split_part(file_path, '/', 1) AS dataset_name,
           regexp_extract(file_path, '/(.*)\.json$', 1) AS file_name,
           CASE WHEN json_valid(file_text) THEN file_text END::JSON AS document
    FROM dataset_files)"""

LABELS = f"""(
    SELECT dataset_name, len(json_keys(document, '$.channel_names'))::INT AS channels, entry.key AS class_name,
           CASE WHEN regexp_full_match(entry.value::VARCHAR, '[0-9]+') THEN [entry.value::INT]
                WHEN regexp_full_match(entry.value::VARCHAR, '\\[[0-9]+(,[0-9]+)*\\]')
                THEN list_sort(list_distinct(entry.value::INT[])) END AS members
    FROM {JSON_FILES}, json_each(document, '$.labels') entry
    WHERE file_name = 'dataset' AND regexp_matches(dataset_name, '^Dataset[0-9]{{3}}_.')
      AND json_type(document, '$.labels') = 'OBJECT' AND len(json_keys(document, '$.channel_names')) > 0
    QUALIFY bool_and(members IS NOT NULL) OVER (PARTITION BY dataset_name))"""

CLASSES = f"(SELECT dataset_name, class_name, members FROM {LABELS} WHERE class_name != 'background')"

DATASETS = f"""(
    SELECT dataset_name, substr(dataset_name, 8, 3)::INT AS dataset_id, channels,
           max(list_max(members)) + 1 AS heads, (count(*) FILTER (class_name != 'background'))::INT AS classes
    FROM {LABELS} GROUP BY dataset_name, channels)"""

PLANS = f"""(
    SELECT dataset_name, file_name AS plans_name, entry.key AS configuration,
           try_cast(json_extract(entry.value, '$.patch_size') AS INT[]) AS patch_size,
           json_extract_string(entry.value, '$.architecture') AS architecture
    FROM {JSON_FILES}, json_each(document, '$.configurations') entry
    WHERE file_name != 'dataset' AND json_type(document, '$.configurations') = 'OBJECT'
      AND dataset_name IN (SELECT dataset_name FROM {DATASETS})
      AND regexp_full_match(json_extract(entry.value, '$.patch_size')::VARCHAR,
                            '\\[[1-9][0-9]*(,[1-9][0-9]*){{2}}\\]'))"""

RUNS = f"""(
    SELECT r.* REPLACE (
               coalesce(plans_name, 'basePlans') AS plans_name, coalesce(num_epochs, 1000) AS num_epochs,
               CASE WHEN fold = 'all' THEN fold
                    WHEN {IS_INTEGER.format("fold")} AND try_cast(trim(fold) AS INT) BETWEEN 0 AND 4
                    THEN try_cast(trim(fold) AS INT)::VARCHAR END AS fold),
           num_gpus::BIGINT * num_nodes AS workers, dataset_name, channels, heads
    FROM training_runs r
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY dataset_id) AS holders FROM {DATASETS})
      ON dataset_ref = dataset_name
      OR (holders = 1 AND {IS_INTEGER.format("dataset_ref")} AND try_cast(trim(dataset_ref) AS INT) = dataset_id))"""

TILES = f"""(
    SELECT *, coalesce(len(intensity) = channels * dz * dy * dx AND {all_finite("intensity")}
                       AND (seg IS NULL OR len(seg) = dz * dy * dx), false) AS sound
    FROM (SELECT *, count(*) - 1 AS copies FROM case_tiles GROUP BY ALL))"""

CASES = (
    f"(SELECT DISTINCT dataset_name, case_id, {CASE_FOLD} AS case_fold FROM case_tiles)"
)

VOXELS = f"""(
    SELECT dataset_name, case_id, channels, z0, y0, x0, {VOXEL_COORDINATES}, seg[i + 1] AS label,
           list_transform(range(channels), lambda c: intensity[c * dz * dy * dx + i + 1]::DOUBLE) AS features
    FROM (SELECT *, unnest(range(dz * dy * dx)) AS i FROM {TILES} WHERE sound))"""

VALID_VOXELS = f"""(
    SELECT *, {CASE_FOLD} AS case_fold FROM {VOXELS} JOIN {DATASETS} USING (dataset_name, channels)
    WHERE label BETWEEN 0 AND heads - 1)"""

STEPS = "(SELECT DISTINCT * FROM step_outputs)"
LATEST_ATTEMPT_STEPS = f"(SELECT * FROM {STEPS} QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, epoch))"

METRIC_ENTRIES = """(
    SELECT run_id, epoch, metric, class_no, metric_value,
           CASE WHEN isfinite(metric_value) THEN metric_value END AS finite_value
    FROM metric_log
    WHERE (metric = 'dice_per_class_or_region' AND class_no IS NOT NULL) OR (class_no IS NULL AND metric IN (
        'train_losses', 'val_losses', 'mean_fg_dice', 'epoch_start_timestamps', 'epoch_end_timestamps'))
    QUALIFY row_number() OVER (
        PARTITION BY run_id, epoch, metric, class_no ORDER BY logged_at DESC, entry_id DESC) = 1)"""


def with_best_epoch(epochs: str) -> str:
    """Add the exponential moving average and best epoch so far to a subquery of run_id, epoch and mean_fg_dice."""
    return f"""(
        WITH averaged AS (
            SELECT *, list_reduce(list(mean_fg_dice) OVER (PARTITION BY run_id ORDER BY epoch),
                                  lambda e, x: coalesce(0.9::DOUBLE * e + 0.1::DOUBLE * x, e, x)) AS ema_fg_dice
            FROM {epochs}),
        flagged AS (
            SELECT *, ema_fg_dice IS NOT NULL AND coalesce(ema_fg_dice - max(ema_fg_dice) OVER (
                PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1e-12,
                true) AS is_best
            FROM averaged)
        SELECT *, max(epoch) FILTER (is_best) OVER so_far AS best_epoch,
               max(ema_fg_dice) FILTER (is_best) OVER so_far AS best_ema
        FROM flagged WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch))"""


PARAMS = """(
    SELECT DISTINCT checkpoint_id, param_no, weight::DOUBLE AS weight, m::DOUBLE AS m, v::DOUBLE AS v,
           coalesce(isfinite(weight) AND isfinite(m) AND isfinite(v), false) AS finite
    FROM checkpoint_params)"""

COMPLETE_CHECKPOINTS = f"""(
    SELECT * FROM checkpoint_saves
    JOIN (SELECT checkpoint_id, list(param_no ORDER BY param_no) AS numbers,
                 list(weight ORDER BY param_no) AS weights
          FROM {PARAMS} GROUP BY checkpoint_id HAVING bool_and(finite)) USING (checkpoint_id)
    WHERE numbers = range(param_count))"""
