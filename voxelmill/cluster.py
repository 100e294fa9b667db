"""Cluster utilities: shared storage, size-checked broadcasts, skew-aware joins and Bloom filters."""

from __future__ import annotations

import math
import re
import string
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

MAX_BROADCAST_VALUES = 8_000_000
SALTS = 4
SIEVE_WORDS = 1 << 21

# Up to this load factor, the Bloom filter's false positive rate stays below 1%.
KEYS_PER_WORD = 4

# A row can hold a whole block or patch, and Spark reads up to a row group at once. Row groups are therefore
# kept small, and their size is checked from the first row on.
PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}

# Spark's default batch sizes suit narrow rows. With image data, batches exceed the CPU caches or the heap.
BATCH_SIZES = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="voxelmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint_small_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a small table, so it is computed once and downstream plans do not include its expressions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/voxelmill/{name}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, text: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    path = spark._jvm.org.apache.hadoop.fs.Path(text)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as source:
        return bytes(source.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as sink:
        sink.write(text.encode())


def to_qualified_uri(spark: SparkSession, text: str) -> str:
    """Convert a path to a fully qualified URI that resolves identically on every node."""
    fs, path = resolve_hadoop_path(spark, text)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `to_qualified_uri` result, for use inside a Python task."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back. This truncates lineage and survives executor loss."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows, name))


def write_scratch(rows: DataFrame, name: str) -> str:
    """Write `rows` to a new folder and return its path. It is deleted when `scratch_scope` or the application exits."""
    path = new_scratch_path(rows.sparkSession, name)
    if (scope_paths := _scratch_folders.get()) is not None:
        scope_paths.append(path)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    if scope_paths is None:
        fs, own_folder = resolve_hadoop_path(rows.sparkSession, path)
        fs.deleteOnExit(own_folder)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders of everything materialized inside the `with` block."""
    created_paths = []
    token = _scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in created_paths:
            remove_scratch_folder(spark, path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, then delete the staging folder."""
    path = new_scratch_path(spark, name)
    try:
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        remove_scratch_folder(spark, path)


def remove_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Only for folders that this library named and created in this process."""
    fs, path = resolve_hadoop_path(spark, own_folder)
    fs.delete(path, True)


def collect_and_cleanup_shuffles(rows: DataFrame) -> list[Row]:
    """Collect a small result and delete its shuffle files, except those upstream of a cached table.

    Spark normally cleans them up only after a driver garbage collection, which a job with large shuffles and small
    results may not trigger for half an hour.
    """
    rdd = rows.rdd
    try:
        return rdd.collect()
    finally:
        rdd.cleanShuffleDependencies(blocking=True)


def is_broadcastable(rows: DataFrame, list_entries: Column | None = None) -> bool:
    """Return whether `rows` holds few enough values to broadcast.

    Spark's size estimate ignores exploded rows and long arrays, so this counts the values instead. `rows` should
    be cheap to read twice. `list_entries` is the number of array elements in a row, if it has any.
    """
    num_columns = lit(len(rows.columns))
    num_values = rows.select(
        F.sum(num_columns if list_entries is None else num_columns + list_entries)
    ).first()[0]
    return (num_values or 0) <= MAX_BROADCAST_VALUES


def broadcast_if_small(
    rows: DataFrame, list_entries: Column | None = None
) -> DataFrame:
    """Add a broadcast hint if `rows` passes `is_broadcastable`, and a sort-merge join hint otherwise."""
    return (
        F.broadcast(rows)
        if is_broadcastable(rows, list_entries)
        else rows.hint("merge")
    )


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a small `value` and return a getter for tasks. Each worker fetches and deserializes it only once."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value():
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    return get_value


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a lookup table with few rows per key.

    The salt splits each key into a few buckets by the `spread_by` columns. It also lets adaptive query execution
    split a hot key as far as needed, which Spark will not do when an aggregation adjacent to the join shares its
    partitioning.
    """
    salted_df = rows.withColumn("_salt", F.hash(*spread_by).bitwiseAND(SALTS - 1))
    replicated_df = lookup.withColumn(
        "_salt", explode(expr(f"sequence(0, {SALTS - 1})"))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def split_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Like `salted_join`, for a lookup too large to replicate: salt only `hot_keys`, each into `parts` buckets.

    `hot_keys` is broadcast, so the caller must bound its size.
    """
    keys = list(keys)
    salt_col = f"_{uuid.uuid4().hex}"
    hot_keys = F.broadcast(hot_keys.select(*keys, col("parts").alias(salt_col)))
    num_salts = coalesce(salt_col, lit(1))
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup.join(hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table to `rows`: broadcast it if small to avoid a shuffle, otherwise use `salted_join`."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup.hint("merge"), keys, spread_by, how)


def split_by_candidate_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose keys may be in `keys_df` and those whose keys are not.

    Each key sets three bits in one word of a Bloom filter. Key types must match on both sides. The filter has at most
    `SIEVE_WORDS` words, so it can always be broadcast, but its false positive rate rises with tens of millions of
    keys. `sifted` does not have this limitation.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"({hash_sql} >>> 18) % {SIEVE_WORDS}")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >>> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    index_col, bits_col = temp_cols = [f"_{uuid.uuid4().hex}" for _ in range(2)]
    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    joined_df = rows.join(F.broadcast(bloom_df), word_index == col(index_col), "left")
    is_candidate = col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(is_candidate).drop(*temp_cols), joined_df.filter(
        ~is_candidate
    ).drop(*temp_cols)


def sifted(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `rows` to the keys in `keys_df`, with a false positive rate of about 1% for any number of keys.

    Keys that would overload one Bloom filter are range-partitioned into shards with one filter each. These are applied
    sequentially, so only one is in memory at a time. Each range predicate is pushed down to the scan, so data sorted
    by the first key is read only once in total. `rows` is never shuffled.
    """
    spark = rows.sparkSession
    distinct_keys = keys_df.select(*keys).distinct()
    num_shards = math.ceil(distinct_keys.count() / (KEYS_PER_WORD * SIEVE_WORDS))
    if num_shards <= 1:
        return split_by_candidate_keys(rows, keys_df, keys)[0]

    key_struct, shard_paths = struct(*keys), []
    partitioned_keys = distinct_keys.repartitionByRange(num_shards, *keys).withColumn(
        "_shard", spark_partition_id()
    )
    with staged(spark, partitioned_keys, "wanted_keys") as sharded_keys:
        for shard, low, high in (
            sharded_keys.groupBy("_shard")
            .agg(F.min(key_struct), F.max(key_struct))
            .collect()
        ):
            bounds = (
                struct(*(lit(value).alias(name) for name, value in zip(keys, bound)))
                for bound in (low, high)
            )
            in_range_df = rows.filter(
                col(keys[0]).between(low[0], high[0]) & key_struct.between(*bounds)
            )
            shard_paths.append(
                write_scratch(
                    split_by_candidate_keys(
                        in_range_df, sharded_keys.filter(f"_shard = {shard}"), keys
                    )[0],
                    "sifted",
                )
            )
    return spark.read.schema(rows.schema).parquet(*shard_paths)


def count_task_slots(spark: SparkSession) -> int:
    """Return how many tasks the cluster runs at once. With dynamic allocation, set `spark.default.parallelism`."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so straggler tasks in one do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
