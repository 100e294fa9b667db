"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from tests.comparing import assert_matches_sql
from voxelmill.plans import (
    checkpoints,
    checkpoints_sql,
    datasets,
    datasets_sql,
    epochs,
    epochs_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    inference,
    inference_sql,
    launches,
    launches_sql,
    optimizer,
    optimizer_sql,
    sampling,
    sampling_sql,
    scores,
    scores_sql,
)

SQL_MODULE_BY_JOB_MODULE = {
    checkpoints: checkpoints_sql,
    datasets: datasets_sql,
    epochs: epochs_sql,
    evaluation: evaluation_sql,
    history: history_sql,
    inference: inference_sql,
    launches: launches_sql,
    optimizer: optimizer_sql,
    sampling: sampling_sql,
    scores: scores_sql,
}

JOB_SQL_CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in SQL_MODULE_BY_JOB_MODULE.items()
    for name, job in inspect.getmembers(job_module, inspect.isfunction)
    if job.__module__ == job_module.__name__ and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("job", "statement"), JOB_SQL_CASES)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)
