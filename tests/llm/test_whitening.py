import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import lit

from voxelmill.llm.whitening import (
    PANEL_SIZE,
    fit_whitening,
    max_covariance_error,
    read_whitening,
    whiten,
    write_whitening,
)


def table(spark, vectors):
    rows = list(
        enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    )
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def whitened(df, model) -> list:
    return [row.whitened for row in whiten(df, model).sort("vec_id").collect()]


def make_vectors_with_stds(stds: np.ndarray, count: int = 400) -> np.ndarray:
    """Return zero-mean vectors with exactly the given standard deviations along random orthogonal axes."""
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(count, len(stds)))
    scores = np.linalg.qr(scores - scores.mean(axis=0)).Q
    axes = np.linalg.qr(rng.normal(size=[len(stds)] * 2)).Q
    return scores * stds * math.sqrt(count) @ axes


def test_components_match_covariance_eigenvectors_with_large_mean_offset(spark):
    base_vectors = np.rint(make_vectors_with_stds(np.linspace(30, 5, 12)))
    df = table(spark, base_vectors + 1e12)
    model = fit_whitening(df, n_components=5)
    variances, axes = (
        values[..., ::-1]
        for values in np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    )
    axes = axes[:, :5] * np.sign((axes[:, :5] * model.components.T).sum(axis=0))
    assert model.explained == pytest.approx(variances[:5] / variances.sum(), rel=1e-12)
    expected = (
        (base_vectors - base_vectors.mean(axis=0)) @ axes / np.sqrt(variances[:5])
    )
    assert np.array(whitened(df, model)) == pytest.approx(expected, abs=1e-10)
    assert fit_whitening(df.repartition(3), n_components=5).components == pytest.approx(
        model.components
    )


@pytest.mark.parametrize(
    "dimensions", [10, 2 * PANEL_SIZE + 7], ids=["one panel", "three panels"]
)
def test_fit_is_accurate_when_squared_condition_number_exceeds_double_precision(
    spark, dimensions
):
    stds = np.logspace(0, -11, dimensions)
    vectors = make_vectors_with_stds(stds)
    assert np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[0] != pytest.approx(
        stds[-1] ** 2, rel=0.5, abs=0
    )
    model = fit_whitening(table(spark, vectors))
    assert model.variances == pytest.approx(stds**2, rel=1e-4, abs=0)
    assert max_covariance_error(table(spark, vectors), model) < 1e-4


def test_drops_zero_variance_directions(spark):
    independent_columns = np.rint(make_vectors_with_stds(np.array([40.0, 20, 9])))
    df = table(
        spark,
        np.column_stack(
            [
                independent_columns,
                independent_columns[:, 0] - independent_columns[:, 1],
                np.full(len(independent_columns), 7),
            ]
        )
        + 1e6,
    )
    model = fit_whitening(df)
    assert len(model.components) == 3 and model.explained.sum() == pytest.approx(1)
    assert max_covariance_error(df, model) < 1e-9
    assert len(fit_whitening(table(spark, np.eye(9)[:3])).components) == 2


def test_excludes_invalid_vectors_and_counts_duplicates(spark):
    valid = [[1.0, 0.0], [1.0, 0.0], [-1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = table(spark, valid + invalid).withColumns(
        {"whitened": lit("old"), "vector": lit(None)}
    )
    model = fit_whitening(df)
    assert (model.count, *model.variances) == pytest.approx((6, 8 / 6, 4 / 6))
    result = whitened(df, model)
    assert result[6:] == [None] * len(invalid)
    assert np.array(result[:6]) == pytest.approx(
        np.array(valid)[:, ::-1] / np.sqrt(model.variances)
    )


def test_handles_tied_variances_and_detects_drift(spark):
    vectors = np.vstack([np.eye(4), -np.eye(4)])
    model = fit_whitening(table(spark, vectors))
    assert max_covariance_error(table(spark, vectors), model) < 1e-12
    assert max_covariance_error(table(spark, 2 * vectors + 5), model) == pytest.approx(
        3
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None], [None]), ([[0.1, 2.0]], [[]]), ([[0.1, 2.0]] * 7, [[]] * 7)],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors, expected):
    df = table(spark, vectors)
    model = fit_whitening(df)
    assert (
        whitened(df, model) == expected
        and max_covariance_error(df, model) == 0
        and not len(model.explained)
    )


@pytest.mark.parametrize(
    "vectors",
    [make_vectors_with_stds(np.array([3.0, 2.0, 1.0])) + 1e9, []],
    ids=["fitted", "empty"],
)
def test_model_write_read_round_trip_is_exact(spark, vectors, out):
    model = fit_whitening(table(spark, vectors), n_components=2)
    write_whitening(spark, model, out)
    assert all(map(np.array_equal, astuple(read_whitening(spark, out)), astuple(model)))
