"""DuckDB reference queries for the `optimizer` jobs."""

from voxelmill.plans.common_sql import (
    ORDER_BY_LATEST_SAVE,
    PARAMS,
    COMPLETE_CHECKPOINTS,
)

AVERAGE_GRADIENTS = """
    SELECT run_id, step, param_no, count(*) FILTER (isfinite(grad)) AS reports, count(*) - reports AS skipped,
           avg(grad::DOUBLE) FILTER (isfinite(grad)) AS grad
    FROM (SELECT DISTINCT * FROM worker_gradients) GROUP BY run_id, step, param_no"""

CLIP_GRADIENTS = f"""
    SELECT run_id, step, param_no, CASE WHEN norm > 0.3 THEN grad * 0.3 / norm ELSE grad END AS grad, norm,
           norm > 0.3 AS clipped
    FROM (SELECT *, sqrt(sum(grad * grad) OVER (PARTITION BY run_id, step)) AS norm
          FROM ({AVERAGE_GRADIENTS}) WHERE reports > 0)"""

CLIPPING_REPORT = f"""
    SELECT run_id, count(norm) AS steps, count(*) FILTER (clipped) AS clipped_steps, avg(norm) AS mean_norm,
           max(norm) AS max_norm, avg(0.3 / greatest(norm, 0.3)) FILTER (norm IS NOT NULL) AS mean_scale,
           bad_reports, first_bad_step
    FROM (SELECT run_id, sum(skipped)::BIGINT AS bad_reports, min(step) FILTER (skipped > 0) AS first_bad_step
          FROM ({AVERAGE_GRADIENTS}) GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT run_id, step, norm, clipped FROM ({CLIP_GRADIENTS})) USING (run_id)
    GROUP BY run_id, bad_reports, first_bad_step"""

# The recursive CTE `states` holds every parameter's state after each of its run's first `{last}` pending steps.
_REPLAY = f"""
    WITH RECURSIVE starts AS (
        SELECT run_id, checkpoint_id, step AS done FROM {COMPLETE_CHECKPOINTS}
        QUALIFY row_number() OVER (PARTITION BY run_id {ORDER_BY_LATEST_SAVE}) = 1),
    pending AS MATERIALIZED (
        SELECT run_id, step, param_no, grad, dense_rank() OVER (PARTITION BY run_id ORDER BY step) AS steps
        FROM ({CLIP_GRADIENTS}) LEFT JOIN starts USING (run_id) WHERE step > coalesce(done, 0)
        QUALIFY steps <= {{last}}),
    states AS (
        SELECT run_id, param_no, 0::BIGINT AS steps, 0::BIGINT AS step, 0::DOUBLE AS rate, 0::DOUBLE AS delta,
               coalesce(weight, 0) AS weight, coalesce(m, 0) AS m, coalesce(v, 0) AS v
        FROM (SELECT * FROM starts JOIN {PARAMS} USING (checkpoint_id))
        FULL JOIN (SELECT DISTINCT run_id, param_no FROM pending) USING (run_id, param_no)
        UNION ALL
        SELECT run_id, param_no, number, t, new_rate, delta + change, weight + change, new_m, new_v
        FROM (SELECT old.*, due.steps AS number, due.step AS t, 2e-4 * least(t / 100, 1) AS new_rate,
                     0.9 * m + 0.1 * coalesce(grad, 0) AS new_m, 0.999 * v + 0.001 * coalesce(grad * grad, 0) AS new_v,
                     -new_rate * (new_m / (1 - pow(0.9, t))) / (sqrt(new_v / (1 - pow(0.999, t))) + 1e-8) AS change
              FROM states old
              JOIN (SELECT DISTINCT run_id, step, steps FROM pending) due
                ON due.run_id = old.run_id AND due.steps = old.steps + 1
              LEFT JOIN pending g ON g.run_id = old.run_id AND g.step = due.step AND g.param_no = old.param_no))"""

ADAMW_STEP = f"""{_REPLAY.format(last=1)}
    SELECT run_id, param_no, step, rate, delta, weight, m, v FROM states WHERE steps = 1"""

ADAMW_REPLAY = f"""{_REPLAY.format(last="steps")}
    SELECT run_id, param_no, steps, step, delta, weight, m, v FROM states WHERE steps > 0
    QUALIFY steps = max(steps) OVER (PARTITION BY run_id)"""
