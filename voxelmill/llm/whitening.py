"""Whiten embeddings with shifted CholeskyQR (Fukaya et al., 2020), which avoids squaring the condition number.

Each pass preconditions the rows with the triangular factors found so far and accumulates the Gram matrix of the result.
Its Cholesky factor, shifted to prevent breakdown from rounding errors, becomes the next factor. Once the result is
orthonormal, the product R of the factors has the same singular values and right singular vectors as the centred data.
Input rows are never shuffled or persisted; only a square matrix of the embedding dimension is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    struct,
)

from voxelmill.cluster import BATCH_SIZES, set_defaults
from voxelmill.functions.kernels import create_local_df, map_partitions
from voxelmill.llm.frames import add_columns, quoted_col

# Each shifted pass reduces the condition number by about five orders of magnitude; double precision has 16 digits.
MAX_PASSES = 4

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-13

# Number of columns per panel in blocked triangular solves, so that matrix multiplication does nearly all the work.
PANEL_SIZE = 32

_STORAGE_SCHEMA = (
    "part string, number int, vector array<double>, variance double, n long"
)


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening transform fitted to `count` vectors.

    The rows of `components` are unit-length principal axes, in descending order of `variances` (population variances).
    The mean is stored as `origin` plus a small correction, `offset`, for more precision than a single double offers.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.offset) @ (
            self.components.T / np.sqrt(self.variances)
        )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and all of its entries are finite."""
    finite = (
        ~array_contains(vector, math.nan)
        & (array_min(vector) > -math.inf)
        & (array_max(vector) < math.inf)
    )
    return coalesce(finite, lit(False))


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with up to `n_components` components to the valid vectors in `vector_col`.

    Vectors that are null, empty, or contain a null, NaN or infinite entry are skipped, as are vectors whose dimension
    is not the most common one (the largest wins ties). Rows are not deduplicated, and other columns are ignored.
    Zero-variance directions are dropped, so fewer than two distinct vectors yield no components. Each component's
    largest-magnitude entry is positive; components with equal variance form an arbitrary basis of their subspace.
    """
    vectors = df.select(quoted_col(vector_col).cast("array<double>").alias("vector"))
    dim_counts = (
        vectors.filter(is_valid_vector(col("vector")))
        .groupBy(size("vector").alias("length"))
        .count()
    )
    count, dim = dim_counts.select(F.max(struct("count", "length"))).first()[0] or (
        0,
        0,
    )
    if not count:
        return WhiteningModel(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )

    origin = (
        _sum_block_matrices(
            vectors, dim, lambda block: block.sum(axis=0, keepdims=True)
        )[0]
        / count
    )
    # Append a column of ones so the first Gram matrix includes the residual sums, which correct rounding in the mean.
    moments = _sum_block_matrices(
        vectors,
        dim,
        lambda block: _gram(np.column_stack([block - origin, np.ones(len(block))])),
    )
    offset = moments[-1, :-1] / count
    gram = moments[:-1, :-1] - count * np.outer(offset, offset)
    factors = []
    if np.trace(gram) <= RANK_TOLERANCE * np.trace(moments[:-1, :-1]):
        return WhiteningModel(
            count, origin, offset, np.zeros((0, dim)), np.zeros(0), 0.0
        )

    factors.append(_shifted_cholesky(gram, count))
    while len(factors) < MAX_PASSES:
        gram = _sum_block_matrices(
            vectors, dim, partial(_preconditioned_gram, origin, offset, tuple(factors))
        )
        if np.linalg.norm(gram - np.eye(dim), 2) < 0.5:
            factors.append(np.linalg.cholesky(gram, upper=True))
            break
        factors.append(_shifted_cholesky(gram, count))

    _, sigma, axes = np.linalg.svd(
        reduce(lambda product, factor: factor @ product, factors)
    )
    axes *= np.sign(axes[np.arange(dim), np.abs(axes).argmax(axis=1)])[:, None]
    variances = sigma**2 / count
    selected = np.flatnonzero(sigma > RANK_TOLERANCE * sigma[0])[:n_components]
    return WhiteningModel(
        count,
        origin,
        offset,
        axes[selected],
        variances[selected],
        float(variances.sum()),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add `whitened`, the centred vector projected onto each component and scaled to unit variance.

    The result is null for vectors that `fit_whitening` would skip. Each input row produces one output row. Other
    columns pass through, except that an existing `whitened` column is replaced. Empty input produces empty output.
    """

    def project(vectors: pa.Array) -> tuple:
        block, is_valid = _stack_valid_vectors(vectors, len(model.origin))
        bounds = np.append(0, np.cumsum(is_valid)) * len(model.components)
        return (
            pa.ListArray.from_arrays(
                bounds, model.apply(block).ravel(), mask=pa.array(~is_valid)
            ),
        )

    return add_columns(
        df,
        project,
        "whitened array<double>",
        quoted_col(vector_col).cast("array<double>"),
    )


def max_covariance_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance matrix and the identity.

    This measures rounding error on the training data and distribution drift on other data. Returns 0 if there are no
    valid vectors or no components.
    """
    if not len(model.components):
        return 0.0

    def compute_moments(block: np.ndarray) -> np.ndarray:
        return _gram(np.column_stack([model.apply(block), np.ones(len(block))]))

    moments = _sum_block_matrices(
        df.select(quoted_col(vector_col).cast("array<double>")),
        len(model.origin),
        compute_moments,
    )
    if not moments[-1, -1]:
        return 0.0
    moments /= moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model as Parquet in a new directory, so that future vectors can be mapped into the same space."""
    rows = [
        ("origin", 0, model.origin, model.total_variance),
        ("offset", 0, model.offset, None),
    ]
    rows += [
        ("component", i, *pair)
        for i, pair in enumerate(zip(model.components, model.variances), 1)
    ]
    create_local_df(
        spark, [(*row, model.count) for row in rows], _STORAGE_SCHEMA
    ).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by `write_whitening`. The round trip is lossless."""
    rows = spark.read.schema(_STORAGE_SCHEMA).parquet(path).collect()
    offset, origin, *axes = sorted(rows, key=attrgetter("number", "part"))
    components = np.array([axis.vector for axis in axes]).reshape(
        len(axes), len(origin.vector)
    )
    variances = np.array([axis.variance for axis in axes])
    return WhiteningModel(
        origin.n,
        np.array(origin.vector),
        np.array(offset.vector),
        components,
        variances,
        origin.variance,
    )


def _shifted_cholesky(gram: np.ndarray, count: int) -> np.ndarray:
    """Return the upper Cholesky factor of a Gram matrix after adding a diagonal shift above its rounding error."""
    dim = len(gram)
    eigenvalues = np.linalg.eigvalsh(gram)
    error_bound = (
        11 * dim * (math.sqrt(count) + dim + 1) * np.finfo(float).eps * eigenvalues[-1]
    )
    return np.linalg.cholesky(
        gram + max(error_bound, -2 * eigenvalues[0]) * np.eye(dim), upper=True
    )


def _preconditioned_gram(
    origin: np.ndarray, offset: np.ndarray, factors: Sequence, block: np.ndarray
) -> np.ndarray:
    columns = np.ascontiguousarray((block - origin - offset).T)
    for factor in factors:
        for start in range(0, len(factor), PANEL_SIZE):
            panel = slice(start, start + PANEL_SIZE)
            rhs = columns[panel] - factor[:start, panel].T @ columns[:start]
            # Reversing the order makes the system upper triangular, so NumPy's solver reduces to back substitution.
            columns[panel] = np.linalg.solve(
                factor[panel, panel].T[::-1, ::-1], rhs[::-1]
            )[::-1]
    return _gram(columns.T)


def _gram(block: np.ndarray) -> np.ndarray:
    return block.T @ block


def _stack_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors of dimension `dim` as matrix rows, and a boolean mask of which inputs were valid."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    block = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dim)
    )
    is_finite = np.isfinite(block).all(axis=1)
    is_valid[is_valid] = is_finite
    return block[is_finite], is_valid


def _sum_block_matrices(
    vectors: DataFrame, dim: int, matrix_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `matrix_fn` over all blocks of valid vectors, first per partition and then across partitions by row index."""
    total = matrix_fn(np.zeros((0, dim)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(
            matrix_fn(_stack_valid_vectors(batch[0], dim)[0]) for batch in batches
        )
        if np.ndim(subtotal):
            yield pa.record_batch(
                {
                    "number": np.arange(len(subtotal)),
                    "entries": [row.tobytes() for row in subtotal],
                }
            )

    def merge_partials(rows: Iterator) -> Iterator[tuple]:
        for row_index, group in groupby(rows, attrgetter("number")):
            yield row_index, sum(np.frombuffer(row.entries) for row in group)

    set_defaults(vectors.sparkSession, BATCH_SIZES)
    schema = "number long, entries binary"
    partials = (
        vectors.mapInArrow(sum_partition, schema)
        .repartition("number")
        .sortWithinPartitions("number", "entries")
    )
    for row_index, entries in map_partitions(
        partials, merge_partials, schema
    ).collect():
        total[row_index] = np.frombuffer(entries)
    return total
