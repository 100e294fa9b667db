"""DuckDB reference queries for the `monitoring` tables after all input has been processed."""

from voxelmill.plans.common_sql import STEP_SECONDS, STEPS
from voxelmill.plans.epochs_sql import EPOCHS
from voxelmill.plans.history_sql import SMOOTHED

EPOCH_METRICS = f"SELECT run_id, epoch, attempt, steps AS batches, train_loss, val_loss, mean_fg_dice FROM {EPOCHS}"

BEST_EPOCH = f"""
    SELECT run_id, count(*) OVER run AS epochs, epoch AS last_epoch, ema_fg_dice, best_epoch, best_ema
    FROM {SMOOTHED} WHERE mean_fg_dice IS NOT NULL WINDOW run AS (PARTITION BY run_id)
    QUALIFY epoch = max(epoch) OVER run"""

STEP_THROUGHPUT = f"""
    SELECT date_trunc('hour', started_at) AS hour_start, phase, count(*) AS batches, count(DISTINCT run_id) AS runs,
           sum(greatest({STEP_SECONDS}, 0)) AS busy_seconds,
           count(*) FILTER (logged_at > started_at + INTERVAL 1 HOUR) AS late_batches
    FROM {STEPS} GROUP BY ALL"""

RUN_SESSIONS = f"""
    WITH starts AS (
        SELECT run_id, started_at,
               started_at > lag(started_at) OVER (PARTITION BY run_id ORDER BY started_at) + INTERVAL 30 MINUTE AS opens
        FROM (SELECT DISTINCT run_id, started_at FROM step_outputs)),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY started_at) AS number FROM starts)
    SELECT run_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS batches,
           min(epoch) AS min_epoch, max(epoch) AS max_epoch
    FROM {STEPS} JOIN numbered USING (run_id, started_at) GROUP BY run_id, number"""
