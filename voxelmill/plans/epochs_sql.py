"""DuckDB reference queries for the jobs in `epochs`."""

from voxelmill.plans.common_sql import (
    LATEST_ATTEMPT_STEPS,
    DICE,
    ELAPSED_SECONDS,
    METRIC_ENTRIES,
    RUNS,
    STEP_SECONDS,
    STEPS,
    with_best_epoch,
)

REDUCE_COUNTS = f"""
    SELECT run_id, epoch, class_no::INT AS class_no, count(DISTINCT worker) AS workers, count(*) AS batches,
           coalesce(sum(tp_hard[class_no]), 0)::BIGINT AS tp, coalesce(sum(fp_hard[class_no]), 0)::BIGINT AS fp,
           coalesce(sum(fn_hard[class_no]), 0)::BIGINT AS fn
    FROM (SELECT *, unnest(generate_series(1, greatest(len(tp_hard), len(fp_hard), len(fn_hard)))) AS class_no
          FROM {LATEST_ATTEMPT_STEPS} WHERE phase = 'val')
    GROUP BY run_id, epoch, class_no"""

EPOCH_LOSS = f"""
    SELECT run_id, epoch, count(loss) FILTER (phase = 'train') AS train_batches,
           count(loss) FILTER (phase = 'val') AS val_batches, avg(loss) FILTER (phase = 'train') AS train_loss,
           avg(loss) FILTER (phase = 'val') AS val_loss
    FROM {LATEST_ATTEMPT_STEPS} GROUP BY ALL"""

EPOCHS = f"""(
    SELECT * REPLACE (coalesce(dice, []) AS dice)
    FROM (SELECT run_id, epoch, attempt, count(*) AS steps, count(*) FILTER (phase = 'val') AS val_steps,
                 count(DISTINCT worker) FILTER (phase = 'val') AS val_workers, min(started_at) AS first_start,
                 max(ended_at) AS last_end, {ELAPSED_SECONDS} AS seconds
          FROM {LATEST_ATTEMPT_STEPS} GROUP BY ALL)
    JOIN ({EPOCH_LOSS}) USING (run_id, epoch)
    LEFT JOIN (SELECT run_id, epoch, list({DICE} ORDER BY class_no) AS dice, avg({DICE}) AS mean_fg_dice
               FROM ({REDUCE_COUNTS}) GROUP BY ALL) USING (run_id, epoch))"""

CLOSE_VALIDATION_EPOCHS = f"""
    SELECT run_id, epoch, val_workers AS workers, val_steps AS batches, dice, mean_fg_dice, val_loss
    FROM {EPOCHS} WHERE val_steps > 0"""

CLOSE_EPOCHS = f"""
    SELECT run_id, epoch, train_loss, val_loss, mean_fg_dice, ema_fg_dice, seconds,
           coalesce(NOT disable_checkpointing AND save_every >= 1 AND (epoch + 1) % nullif(save_every, 0) = 0
                    AND epoch != num_epochs - 1, false) AS save_latest,
           is_best AND NOT disable_checkpointing AS save_best
    FROM {with_best_epoch(f"(SELECT * FROM {EPOCHS} WHERE val_steps > 0)")} JOIN {RUNS} USING (run_id)"""

FINISH_RUNS = f"""
    SELECT run_id, last_epoch,
           CASE WHEN last_epoch IS NULL OR last_epoch < num_epochs - 1 THEN 'unfinished'
                WHEN disable_checkpointing THEN 'checkpointing_disabled'
                WHEN finals > 0 THEN 'final_saved' ELSE 'final_due' END AS outcome,
           CASE WHEN outcome LIKE 'final%' THEN num_epochs - 1 END AS final_epoch,
           CASE WHEN outcome = 'final_saved' THEN latests ELSE 0 END AS latest_to_drop, seconds
    FROM {RUNS} JOIN (SELECT run_id, {ELAPSED_SECONDS} AS seconds FROM step_outputs GROUP BY ALL) USING (run_id)
    LEFT JOIN (SELECT run_id, max(epoch) AS last_epoch FROM {LATEST_ATTEMPT_STEPS} WHERE phase = 'val' GROUP BY ALL)
    USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) FILTER (tag = 'final') AS finals, count(*) FILTER (tag = 'latest') AS latests
               FROM checkpoint_saves GROUP BY ALL) USING (run_id)"""

LOG_METRICS = f"""
    WITH epochs AS {EPOCHS}
    SELECT run_id, epoch, metric, coalesce(class_no, 0) AS class_no, metric_value
    FROM {METRIC_ENTRIES} ANTI JOIN epochs USING (run_id, epoch)
    UNION ALL
    SELECT run_id, epoch,
           unnest(['train_losses', 'val_losses', 'mean_fg_dice', 'epoch_start_timestamps', 'epoch_end_timestamps']), 0,
           unnest([train_loss, val_loss, mean_fg_dice, epoch_us(first_start) / 1e6, epoch_us(last_end) / 1e6])
    FROM epochs
    UNION ALL
    SELECT run_id, epoch, 'dice_per_class_or_region', unnest(generate_series(1, len(dice)))::INT, unnest(dice)
    FROM epochs"""

DURATIONS = f"""
    SELECT run_id, epoch, first_start AS started_at, last_end AS ended_at, seconds, run_seconds
    FROM {EPOCHS} JOIN (SELECT run_id, {ELAPSED_SECONDS} AS run_seconds FROM {LATEST_ATTEMPT_STEPS} GROUP BY ALL) USING (run_id)"""

TIME_BREAKDOWN = f"""
    WITH timed AS (SELECT * FROM step_outputs WHERE ended_at >= started_at)
    SELECT run_id, attempt, count(*) FILTER (phase = 'train') AS epochs, seconds,
           coalesce(sum(part) FILTER (phase = 'train'), 0) AS train_seconds,
           coalesce(sum(part) FILTER (phase = 'val'), 0) AS val_seconds,
           greatest(round(seconds - sum(part), 6), 0) AS other_seconds,
           train_seconds / nullif(seconds, 0) AS train_share
    FROM (SELECT run_id, attempt, epoch, phase, {ELAPSED_SECONDS} AS part FROM timed GROUP BY ALL)
    JOIN (SELECT run_id, attempt, {ELAPSED_SECONDS} AS seconds FROM timed GROUP BY ALL) USING (run_id, attempt)
    GROUP BY run_id, attempt, seconds"""

INCOMPLETE_EPOCHS = f"""
    SELECT run_id, epoch, phase, num_gpus::BIGINT * num_nodes AS expected_workers, count(worker) AS workers,
           coalesce(min(batches), 0) AS min_batches, coalesce(max(batches), 0) AS max_batches
    FROM (SELECT DISTINCT run_id, epoch, unnest(['train', 'val']) AS phase FROM step_outputs)
    JOIN training_runs USING (run_id)
    LEFT JOIN (SELECT run_id, epoch, phase, worker, count(*) AS batches FROM {LATEST_ATTEMPT_STEPS} GROUP BY ALL)
    USING (run_id, epoch, phase)
    GROUP BY run_id, epoch, phase, expected_workers
    HAVING workers != expected_workers OR min_batches != max_batches"""

STRAGGLER_WORKERS = f"""
    SELECT run_id, worker, count(*) AS rounds, avg(seconds) AS mean_seconds,
           count(*) FILTER (seconds = longest) AS slowest_rounds, sum(longest - seconds) AS wait_seconds
    FROM (SELECT run_id, worker, {STEP_SECONDS} AS seconds, max(seconds) OVER together AS longest
          FROM {STEPS} WHERE phase = 'train' AND ended_at >= started_at
          WINDOW together AS (PARTITION BY run_id, attempt, epoch, batch_no) QUALIFY count(*) OVER together > 1)
    GROUP BY ALL"""

RESTART_COST = f"""
    SELECT run_id, count(DISTINCT attempt) AS attempts, count(*) AS batches,
           count(DISTINCT epoch) FILTER (lost) AS repeated_epochs, count(*) FILTER (lost) AS lost_batches,
           coalesce(sum({STEP_SECONDS}) FILTER (lost AND ended_at > started_at), 0) AS lost_seconds
    FROM (SELECT *, attempt < max(attempt) OVER (PARTITION BY run_id, epoch) AS lost FROM {STEPS}) GROUP BY ALL"""

DIVERGED_RUNS = f"""
    WITH training AS (SELECT * FROM {LATEST_ATTEMPT_STEPS} WHERE phase = 'train')
    SELECT *,
           EXISTS (SELECT 1 FROM training t
                   WHERE t.run_id = bad.run_id AND t.epoch > last_bad_epoch AND isfinite(loss)) AS recovered,
           (SELECT checkpoint_id FROM checkpoint_saves s WHERE s.run_id = bad.run_id AND s.epoch < first_bad_epoch
            ORDER BY s.epoch DESC, checkpoint_id DESC LIMIT 1) AS checkpoint_id
    FROM (SELECT run_id, count(*) AS bad_batches, min(epoch) AS first_bad_epoch, max(epoch) AS last_bad_epoch
          FROM training WHERE NOT isfinite(loss) GROUP BY ALL) bad"""
