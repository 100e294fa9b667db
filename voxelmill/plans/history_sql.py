"""DuckDB reference queries for the jobs in `history`."""

from voxelmill.plans.common_sql import METRIC_ENTRIES, RUNS, with_best_epoch

_DICE = f"(SELECT run_id, epoch, finite_value AS mean_fg_dice FROM {METRIC_ENTRIES} WHERE metric = 'mean_fg_dice')"

SMOOTHED = with_best_epoch(_DICE)

_WIDE = f"""(
    SELECT * EXCLUDE (numbers, scores), ended - started AS seconds,
           list_transform(generate_series(1, list_max(numbers)), lambda n: scores[list_position(numbers, n)]) AS dice
    FROM (SELECT run_id, epoch, any_value(metric_value) FILTER (metric = 'train_losses') AS train_loss,
                 any_value(metric_value) FILTER (metric = 'val_losses') AS val_loss,
                 any_value(finite_value) FILTER (metric = 'mean_fg_dice') AS mean_fg_dice,
                 any_value(finite_value) FILTER (metric = 'epoch_start_timestamps') AS started,
                 any_value(finite_value) FILTER (metric = 'epoch_end_timestamps') AS ended,
                 list(class_no ORDER BY class_no) AS numbers, list(finite_value ORDER BY class_no) AS scores
          FROM {METRIC_ENTRIES} GROUP BY ALL))"""

PROGRESS_TABLE = f"SELECT run_id, epoch, train_loss, val_loss, mean_fg_dice, dice, seconds FROM {_WIDE}"

LATEST_EPOCH_REPORT = f"""
    SELECT run_id, epoch, round_even(train_loss * 1e4, 0) / 1e4 AS train_loss,
           round_even(val_loss * 1e4, 0) / 1e4 AS val_loss,
           list_transform(dice, lambda d: round_even(d * 1e4, 0) / 1e4) AS dice,
           round_even(seconds * 1e2, 0) / 1e2 AS seconds
    FROM {_WIDE} WHERE ended IS NOT NULL QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)"""

EMA_DICE = f"SELECT run_id, epoch, mean_fg_dice, ema_fg_dice FROM {SMOOTHED}"

BEST_EPOCHS = f"SELECT run_id, epoch, is_best, best_epoch, best_ema FROM {SMOOTHED}"

CHECKPOINT_EVENTS = f"""
    SELECT run_id, epoch, tag, ema_fg_dice
    FROM (SELECT *, unnest(['latest', 'best', 'final']) AS tag FROM {SMOOTHED}) JOIN {RUNS} USING (run_id)
    WHERE NOT disable_checkpointing AND epoch < num_epochs AND CASE tag
        WHEN 'latest' THEN save_every >= 1 AND (epoch + 1) % nullif(save_every, 0) = 0 AND epoch != num_epochs - 1
        WHEN 'best' THEN is_best ELSE epoch = num_epochs - 1 END"""

RUN_LEADERBOARD = f"""
    SELECT dataset_name, fold,
           row_number() OVER (PARTITION BY dataset_name, fold ORDER BY round(best_ema, 9) DESC, run_id)::INT AS place,
           run_id, configuration, best_epoch, best_ema
    FROM (SELECT * FROM {SMOOTHED} QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)) JOIN {RUNS} USING (run_id)
    WHERE dataset_name IS NOT NULL AND fold IS NOT NULL AND best_ema IS NOT NULL QUALIFY place <= 10"""

LEARNING_CURVES = f"""
    SELECT dataset_name, configuration, epoch, count(*) AS runs, avg(mean_fg_dice) AS mean_dice,
           stddev_samp(mean_fg_dice) AS std_dice, min(mean_fg_dice) AS min_dice, max(mean_fg_dice) AS max_dice
    FROM {_DICE} JOIN {RUNS} USING (run_id)
    WHERE mean_fg_dice IS NOT NULL AND dataset_name IS NOT NULL AND configuration IS NOT NULL GROUP BY ALL"""
