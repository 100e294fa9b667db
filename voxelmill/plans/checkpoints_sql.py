"""DuckDB reference queries for the jobs in `checkpoints`."""

from voxelmill.plans.common_sql import (
    ORDER_BY_LATEST_SAVE,
    PARAMS,
    COMPLETE_CHECKPOINTS,
)

_NEWEST_OF_TAG = (
    f"QUALIFY row_number() OVER (PARTITION BY run_id, tag {ORDER_BY_LATEST_SAVE}) = 1"
)

RETAIN_CHECKPOINTS = f"""
    SELECT run_id, tag, checkpoint_id, epoch, saved_at, count(*) OVER (PARTITION BY run_id, tag) - 1 AS superseded
    FROM checkpoint_saves
    WHERE tag != 'latest' OR run_id NOT IN (SELECT run_id FROM checkpoint_saves WHERE tag = 'final')
    {_NEWEST_OF_TAG}"""

SELECT_CHECKPOINT = f"""
    WITH requests AS (
        SELECT run_id, validation_only, continue_training, pretrained_tag, coalesce(listed, []) AS tags,
               CASE WHEN continue_training AND validation_only THEN 'continue_and_validate'
                    WHEN continue_training AND pretrained_tag IS NOT NULL THEN 'continue_and_pretrained'
                    WHEN continue_training THEN NULL
                    WHEN validation_only THEN CASE WHEN NOT list_contains(tags, 'final') THEN 'not_finished' END
                    WHEN NOT list_contains(tags, pretrained_tag) THEN 'missing_pretrained' END AS problem,
               CASE WHEN problem IS NOT NULL THEN NULL
                    WHEN continue_training
                    THEN list_filter(['final', 'latest', 'best'], lambda t: list_contains(listed, t))[1]
                    WHEN validation_only THEN 'final' ELSE pretrained_tag END AS tag
        FROM training_runs
        LEFT JOIN (SELECT run_id, list(tag) AS listed FROM checkpoint_saves GROUP BY ALL) USING (run_id))
    SELECT run_id,
           CASE WHEN problem IS NOT NULL THEN 'error' WHEN tag IS NULL THEN 'fresh'
                WHEN continue_training THEN 'resume' WHEN validation_only THEN 'validate'
                ELSE 'warm_start' END AS action,
           tag, checkpoint_id, continue_training AND problem IS NULL AND tag IS NULL AS warned, problem AS error
    FROM requests LEFT JOIN (SELECT * FROM checkpoint_saves {_NEWEST_OF_TAG}) USING (run_id, tag)"""

LOAD_CHECKPOINT = f"""
    WITH stored AS (
        SELECT * FROM ({SELECT_CHECKPOINT}) JOIN {COMPLETE_CHECKPOINTS} USING (run_id, checkpoint_id)
        JOIN {PARAMS} USING (checkpoint_id))
    SELECT run_id, param_no, action, checkpoint_id, weight, m, v, step, epoch + 1 AS next_epoch
    FROM stored WHERE action != 'warm_start'
    UNION ALL
    SELECT run_id, param_no, action, checkpoint_id, weight, 0, 0, 0, 0 FROM stored WHERE action = 'warm_start'"""

SAVE_CHECKPOINT = f"""
    SELECT run_id, tag, param_no, checkpoint_id, epoch, step, weight, m, v
    FROM (SELECT * FROM {COMPLETE_CHECKPOINTS} {_NEWEST_OF_TAG}) JOIN {PARAMS} USING (checkpoint_id)"""

ROTATE_CHECKPOINTS = f"""
    WITH whole AS (FROM {COMPLETE_CHECKPOINTS}),
    applied AS (
        SELECT s.checkpoint_id, s.weights, later.checkpoint_id AS removed_by, later.tag AS next_tag
        FROM whole s LEFT JOIN whole later
          ON later.run_id = s.run_id AND (later.saved_at, later.checkpoint_id) > (s.saved_at, s.checkpoint_id)
         AND (later.tag = s.tag OR (s.tag = 'latest' AND later.tag = 'final'))
        QUALIFY row_number() OVER (PARTITION BY s.checkpoint_id ORDER BY later.saved_at, later.checkpoint_id) = 1)
    SELECT checkpoint_id, run_id, tag,
           CASE WHEN weights IS NULL THEN 'refused' WHEN removed_by IS NULL THEN 'kept'
                WHEN next_tag = tag THEN 'replaced' ELSE 'deleted' END AS outcome,
           removed_by, CASE WHEN outcome = 'kept' THEN param_count::BIGINT ELSE 0 END AS stored_params,
           CASE WHEN outcome = 'kept' THEN sqrt(list_sum(list_transform(weights, lambda w: w * w))) END AS weight_norm
    FROM checkpoint_saves LEFT JOIN applied USING (checkpoint_id)"""

CHECKPOINT_AUDIT = f"""
    SELECT checkpoint_id, run_id, tag, count(param_no) AS params,
           param_count - count(*) FILTER (param_no BETWEEN 0 AND param_count - 1) AS missing_params,
           count(*) FILTER (NOT finite) AS bad_params,
           CASE WHEN run_id IS NULL THEN 'unlisted' WHEN missing_params > 0 OR params > param_count THEN 'wrong_params'
                WHEN bad_params > 0 THEN 'bad_values' ELSE 'whole' END AS status
    FROM checkpoint_saves FULL JOIN {PARAMS} USING (checkpoint_id) GROUP BY checkpoint_id, run_id, tag, param_count"""
