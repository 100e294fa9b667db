"""Shared Spark utilities for the text operators: Arrow batch kernels, per-worker caching and skew-aware joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    ceil,
    col,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxelmill.cluster import (
    BATCH_SIZES,
    materialize,
    set_defaults,
    split_by_candidate_keys,
    split_join,
)

MAX_BROADCAST_BYTES = 8 << 20
MAX_ROWS_PER_KEY = 2_000
MAX_HOT_KEYS = 10_000
SIEVE_WORDS = 1 << 21

Kernel = Callable[..., Sequence]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def row_key() -> tuple[Column, Column]:
    """Return the key (`doc_id`, `text_hash`). Rows with equal keys get the same result, even with null or duplicate ids."""
    return col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's changes to rows and text without adding columns or overwriting any others."""
    temp_names = [
        name if name in ("doc_id", "text", "lang") else unique_column_name()
        for name in docs.columns
    ]
    return operator(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def add_columns(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column | str,
    batch_bytes: int = 0,
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same name.

    `kernel` receives one Arrow array per input, in batches of a few megabytes, and returns one array per output
    column. For kernels with high per-call overhead, consecutive batches are coalesced up to `batch_bytes`.
    """
    set_defaults(rows.sparkSession, BATCH_SIZES)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    def run_coalesced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            run(*pa.concat_arrays(group).flatten())
            for group in _neighbours(batches, batch_bytes)
        )

    result = (
        arrow_udf(run_coalesced, struct)(F.struct(*inputs))
        if batch_bytes
        else arrow_udf(run, struct)(*inputs)
    )
    passthrough_cols = [
        quoted_col(name) for name in rows.columns if name.lower() not in struct.names
    ]
    # Wrap the UDF in a generator expression so that a filter on its output does not evaluate the kernel twice.
    return rows.select(*passthrough_cols, inline(array(result)))


def map_batches(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column | str,
    batch_bytes: int = 0,
) -> DataFrame:
    """Like `add_columns`, but the kernel maps each batch to any number of new rows."""
    set_defaults(rows.sparkSession, BATCH_SIZES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_bytes:
            batches = map(pa.concat_batches, _neighbours(batches, batch_bytes))
        return (
            _to_record_batch(kernel(*batch.columns), arrow_schema) for batch in batches
        )

    return rows.select(*inputs).mapInArrow(run, schema)


def _neighbours(batches: Iterator, max_bytes: int) -> Iterator[list]:
    """Group consecutive Arrow batches up to `max_bytes`, with at least one batch per group."""
    pending, n_bytes = [], 0
    for batch in batches:
        if pending and n_bytes + batch.nbytes > max_bytes:
            yield pending
            pending, n_bytes = [], 0
        pending.append(batch)
        n_bytes += batch.nbytes
    if pending:
        yield pending


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes `build(*arguments)` once per Python worker and caches it.

    The arguments are broadcast, so they must be plain data and the caller must bound their size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get


def build_bloom_filter(
    digests: DataFrame, n_words: int = SIEVE_WORDS
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the 64-bit `digest` column and return a membership test for use in tasks.

    Each digest sets three bits in one of `n_words` words, so the filter's size is independent of the corpus. There
    are no false negatives; the false positive rate rises as the number of digests exceeds `n_words`.
    """
    shifts = (0, 6, 12)

    def build_bitset(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        words = np.zeros(n_words, np.int64)
        words[indices] = values
        return words

    def might_contain(queries: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce([1 << (queries >> shift & 63) for shift in shifts])
        return get_bitset()[(queries >> 18) % n_words] & masks == masks

    bits = expr(
        " | ".join(f"shiftleft(1L, int(digest >> {shift} & 63))" for shift in shifts)
    )
    nonzero_words = (
        digests.groupBy(pmod(shiftright("digest", 18), lit(n_words)))
        .agg(bit_or(bits))
        .toArrow()
    )
    get_bitset = cache_per_worker(
        digests.sparkSession,
        build_bitset,
        *(column.to_numpy() for column in nonzero_words.columns),
    )
    return might_contain


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once, in a single shuffle. `key` must be a non-null 64-bit hash.

    Only the first row per key in each batch is co-partitioned with that key's rows from other batches. The rest are
    known duplicates and are salted across partitions to avoid hot keys.
    """
    set_defaults(rows.sparkSession, BATCH_SIZES)
    column_names = rows.columns
    salt_col = unique_column_name()

    def add_salt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices, counts = np.unique(
                batch[key].to_numpy(), return_index=True, return_counts=True
            )
            salts = np.arange(2, len(batch) + 2, dtype=np.int32)
            salts[first_indices] = counts > 1
            yield batch.append_column(salt_col, pa.array(salts))

    def select_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer a batch's last row if it is not yet a known duplicate, since the next batch may start with the same key.
        last_key = pending = None
        for batch in batches:
            keys = batch[key].to_numpy()
            is_duplicate = batch[salt_col].to_numpy() > 0
            if keys[0] == last_key:
                is_duplicate[0] = True
                yield from pending
            is_duplicate[1:] |= keys[1:] == keys[:-1]
            is_duplicate[:-1] |= keys[1:] == keys[:-1]
            batch = batch.select(column_names)
            last_key = keys[-1]
            pending = [] if is_duplicate[-1] else [batch[-1:]]
            yield batch.filter(is_duplicate)

    salted = rows.mapInArrow(
        add_salt, StructType([*rows.schema]).add(salt_col, "integer")
    )
    partitioned = salted.repartition(
        key, greatest(salt_col, lit(1))
    ).sortWithinPartitions(key)
    return partitioned.mapInArrow(select_duplicates, rows.schema)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column,
    how: str = "left",
    extra_bytes: Column | int = 0,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `rows` to a materialized `lookup` table with one row per key, handling key skew in `rows`.

    The lookup's `uses` column counts the rows with each key, and `extra_bytes` is the size of a lookup row's strings
    and arrays. A lookup whose measured size is small enough may be broadcast. Otherwise each hot key is salted by
    `spread_by` into as many buckets as it needs; the threshold guarantees at most `MAX_HOT_KEYS` hot keys.
    """
    n_bytes = F.sum(lit(8 * len(lookup.columns)) + extra_bytes)
    n_bytes, total_uses, max_uses = (
        value or 0
        for value in lookup.select(n_bytes, F.sum("uses"), F.max("uses")).first()
    )
    if may_broadcast and n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup.drop("uses")), key, how)
    skew_threshold = max(MAX_ROWS_PER_KEY, total_uses / MAX_HOT_KEYS)
    if max_uses <= skew_threshold:
        return rows.join(lookup.drop("uses").hint("merge"), key, how)
    hot_keys = lookup.where(col("uses") > skew_threshold).select(
        key, ceil(col("uses") / skew_threshold).alias("parts")
    )
    return split_join(rows, lookup.drop("uses"), [key], hot_keys, spread_by, how)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    extra_bytes: Column | int = 0,
    may_broadcast: bool = True,
) -> tuple[DataFrame, str]:
    """Left-join the `finding` column of a materialized table with one row per `row_key` onto the documents.

    Returns the joined DataFrame and the unique name of the new column, which is null for unmatched documents. If
    the findings are too large to broadcast, or broadcasting is disabled, only documents that may match are shuffled.
    """
    key = unique_column_name()
    result_col = unique_column_name()
    keyed = docs.withColumn(key, F.struct(*row_key()))
    lookup = findings.select(
        F.struct("doc_id", "text_hash").alias(key), col("finding").alias(result_col)
    )
    if (
        may_broadcast
        and (findings.select(F.sum(lit(24) + extra_bytes)).first()[0] or 0)
        <= MAX_BROADCAST_BYTES
    ):
        return keyed.join(broadcast(lookup), key, "left").drop(key), result_col
    candidates, unmatched = split_by_candidate_keys(keyed, lookup, [key])
    joined = candidates.join(lookup.hint("merge"), key, "left").drop(key)
    return (
        joined.union(
            unmatched.drop(key).withColumn(
                result_col, lit(None).cast(lookup.schema[result_col].dataType)
            )
        ),
        result_col,
    )


def keep_group_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate by keeping one unchanged row per group, plus all ungrouped rows.

    `members` holds the `row_key` of every grouped row, and in `leader` the key of its group's representative.
    """
    is_leader = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("text_hash") == col("leader.text_hash")
    )
    duplicate_keys = (
        members.groupBy("doc_id", "text_hash", is_leader.alias("leads"))
        .count()
        .where("NOT leads OR count > 1")
    )
    duplicates = materialize(
        duplicate_keys.withColumn("finding", F.struct("doc_id", "text_hash", "leads")),
        "duplicates",
    )
    docs, duplicate_col = join_findings(docs, duplicates, 24)
    deduplicated = docs.where(isnull(duplicate_col))
    if not duplicates.where("leads").isEmpty():
        deduplicated = deduplicated.union(
            docs.where(col(duplicate_col)["leads"]).dropDuplicates([duplicate_col])
        )
    return deduplicated.drop(duplicate_col)
