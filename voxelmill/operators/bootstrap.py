"""Bootstrap confidence intervals for the means of arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from voxelmill.cluster import materialize, salted_join
from voxelmill.functions.kernels import map_partitions, map_rows
from voxelmill.operators.groups import hash_bucket, with_offsets


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    value_col: str,
    confidence: float = 0.95,
    replicates: int = 1000,
    min_size: int = 10,
    seed: int = 42,
    chunk_size: int = 2048,
) -> DataFrame:
    """Return the `size` and `mean` of each group's non-null values, and a percentile interval from `low` to `high`.

    `id_col` uniquely identifies a row within its group. Groups smaller than `min_size` get a null interval.

    Each group is split into chunks. Each replicate's draws are allocated across the chunks, every chunk resamples
    its own values, and the partial sums are combined. This is the standard bootstrap, not an approximation.
    """
    samples = materialize(
        df.select(*keys, id_col, col(value_col).alias("value")).filter(
            "value IS NOT NULL"
        ),
        "samples",
    )
    means = samples.groupBy(*keys).agg(
        count("*").alias("size"), avg("value").alias("mean")
    )
    eligible_samples = salted_join(
        samples, means.filter(col("size") >= min_size), keys, [id_col], "left_semi"
    )
    chunks = (
        with_offsets(eligible_samples, keys, hash_bucket(id_col), [id_col])
        .groupBy(*keys, "total", expr(f"offset div {chunk_size}").alias("chunk"))
        .agg(sort_array(collect_list("value")).alias("values"))
        .withColumn("seed", shiftrightunsigned(xxhash64(lit(seed), *keys), 1))
    )

    def resample_chunk(chunk) -> Iterator[tuple]:
        draw_counts = _chunk_draw_counts(
            chunk.chunk, chunk.total, chunk_size, replicates, chunk.seed
        )
        resampled = np.random.default_rng(
            [chunk.seed, chunk.chunk, chunk.chunk + 1]
        ).choice(chunk.values, draw_counts.sum())
        yield (
            np.bincount(
                np.repeat(np.arange(replicates), draw_counts), resampled, replicates
            ),
        )

    def compute_intervals(rows: Iterator) -> Iterator[tuple]:
        tail_prob = (1 - confidence) / 2
        for (*key, size), partials in groupby(rows, lambda row: row[:-1]):
            replicate_means = sum(partial.sums for partial in partials) / size
            yield *key, *np.quantile(
                replicate_means, [tail_prob, 1 - tail_prob], method="inverted_cdf"
            )

    partial_sums = map_rows(
        chunks, resample_chunk, "sums array<double>", [*keys, "total", "chunk"]
    )
    sorted_sums = (
        partial_sums.repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
        .drop("chunk")
    )
    return means.join(
        map_partitions(sorted_sums, compute_intervals, "low double, high double", keys),
        list(keys),
        "left",
    )


def _chunk_draw_counts(
    chunk_idx: int, group_size: int, chunk_size: int, replicates: int, seed: int
) -> np.ndarray:
    """Return how many of each replicate's `group_size` draws are allocated to the given chunk.

    The chunk range is repeatedly bisected with binomial splits seeded by the range bounds, so all chunks
    derive consistent counts without communicating.
    """
    start = 0
    end = -(-group_size // chunk_size)
    draw_counts = np.full(replicates, group_size)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start)
            * chunk_size
            / (min(end * chunk_size, group_size) - start * chunk_size)
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            draw_counts, left_prob
        )
        start, end, draw_counts = (
            (start, mid, left_counts)
            if chunk_idx < mid
            else (mid, end, draw_counts - left_counts)
        )
    return draw_counts
