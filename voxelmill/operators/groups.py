"""Skew-resistant group operations that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from voxelmill.cluster import salted_join

NUM_BUCKETS = 4096


def hash_bucket(*columns: Column | str) -> Column:
    """Hash the columns deterministically into one of `NUM_BUCKETS` buckets."""
    return pmod(xxhash64(*columns), lit(NUM_BUCKETS))


def _filter_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a self-join's implied not-null filter up front, so that both sides have it and reuse the same shuffles."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add `offset`, the cumulative weight of the group's preceding rows, and `total`, the group's total weight.

    Rows are ordered by `bucket`, then by `order_by`. The default weight of 1 gives zero-based row numbers.
    Each bucket is summed independently; only the bucket totals go through a group-wide window.
    """
    df = df.withColumns(
        {"_bucket": bucket, "_weight": lit(1) if weight is None else weight}
    )
    df = _filter_non_null_keys(df, [*keys, "_bucket"])
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_size").over(group_window.orderBy("_bucket")) - col("_size")).alias(
                "_base"
            ),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_before", F.sum("_weight").over(running_window) - col("_weight"))
        .join(bucket_offsets, [*keys, "_bucket"])
        .withColumn("offset", expr("_base + _before"))
        .drop("_bucket", "_weight", "_base", "_before")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of `with_offsets` ordered by `value_col`."""
    return expr(f"max(IF(100 * offset < {percent} * total, {value_col}, NULL))")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, the salted join can split a large group across tasks."""
    df = _filter_non_null_keys(df, keys)
    aggregated = df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return salted_join(df, aggregated, keys, [spread_by])


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, so that heavily duplicated keys do not skew a later shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row that a stream delivers for each key.

    Spark would shuffle all of a key's duplicates to one task before dropping them, so each batch is
    deduplicated map-side first.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group, with their rank as `place`. Spark limits each group before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def last_per_group(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row of each group with the largest values of the `order_by` columns."""
    return top_n_per_group(df, keys, [desc(name) for name in order_by], 1).drop("place")
