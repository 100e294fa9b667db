"""DuckDB reference queries for the `launches` jobs."""

from voxelmill.plans.common_sql import CASES, IS_INTEGER, PLANS, RUNS

_PLANNED_RUNS = f"(SELECT * FROM {RUNS} LEFT JOIN {PLANS} USING (dataset_name, plans_name, configuration))"

_LOOKUP_ERRORS = f"""
    WHEN dataset_ref IS NULL OR NOT (dataset_ref LIKE 'Dataset%' OR {IS_INTEGER.format("dataset_ref")})
    THEN 'malformed_dataset'
    WHEN dataset_name IS NULL THEN 'unknown_dataset'
    WHEN patch_size IS NULL THEN 'unknown_plan'"""

CHECK_LAUNCH_ARGUMENTS = f"""
    SELECT run_id, dataset_name, fold, num_epochs AS epochs, workers,
           CASE WHEN device NOT IN ('cpu', 'cuda', 'mps') THEN 'bad_device'
                WHEN fold IS NULL THEN 'bad_fold'
                WHEN val_best AND disable_checkpointing THEN 'best_without_checkpoints'
                {_LOOKUP_ERRORS}
                WHEN continue_training AND validation_only THEN 'continue_and_validate'
                WHEN continue_training AND pretrained_tag IS NOT NULL THEN 'continue_and_pretrained' END AS error
    FROM {_PLANNED_RUNS}"""

ATTACH_PLANS = f"""
    SELECT run_id, dataset_name, channels, heads,
           CASE WHEN dataset_name IS NOT NULL THEN coalesce(cases, 0) END AS cases,
           patch_size, architecture, CASE {_LOOKUP_ERRORS} END AS error
    FROM {_PLANNED_RUNS}
    LEFT JOIN (SELECT dataset_name, count(*) AS cases FROM {CASES} GROUP BY ALL) USING (dataset_name)"""
