"""Versioned Parquet tables with atomic commits.

Each write creates its own directory (a layer), which becomes visible only once it contains a commit marker.
A job that fails mid-write therefore leaves the table unchanged.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from voxelmill.cluster import (
    PARQUET_OPTIONS,
    broadcast_if_small,
    resolve_hadoop_path,
    read_text,
    salted_join,
    write_text,
)

_LAYOUT_FILE = "_layout.json"
_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 8

MERGED_AT_ONCE = 8


class TableStore:
    """A merge-on-read table at `path`, where each write replaces all existing rows with the same `key`.

    Without a key, writes append. Write cost is proportional to the rows written, and superseded rows are filtered
    out at read time. Multiple jobs may write disjoint keys concurrently. Each file is sorted by `sort_by` to
    enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        max_layers: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.max_layers = max_layers
        self._last_written: str | None = None
        self._own_layers: dict[int, list[str]] = defaultdict(list)
        self._retired: dict[int, list[str]] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TableStore:
        """Open an existing table using the schema and key recorded by its latest commit."""
        layers = cls(spark, path, StructType())._layers()
        if not layers:
            raise FileNotFoundError(f"nothing has been written to {path}")
        layout = json.loads(read_text(spark, f"{layers[-1]}/{_LAYOUT_FILE}"))
        return cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)

    def write(self, df: DataFrame) -> None:
        """Upsert `df` by key, or append it if the table has no key.

        A writer compacts its own layers in tiers, so n writes leave O(log n) layers. A failure during compaction
        can leave duplicates in a table without a key.
        """
        level = 0
        while len(self._own_layers[level]) == MERGED_AT_ONCE:
            self._merge(level)
            level += 1
        self._own_layers[0].append(
            self._commit(df, _next_version(self._layers()), "part")
        )

    def erase(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys by writing tombstones."""
        self._commit(
            keys_df.select(self.key).distinct(), _next_version(self._layers()), "erased"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df, _next_version(self._layers()), "whole")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping replayed batches. The stream must be the only writer.

        Streams read their tables on every batch, so a keyed table is fully compacted after `max_layers` writes.
        """
        layers = self._layers()
        if batch_id < _next_version(layers):
            return
        if self.key and len(layers) >= self.max_layers:
            unchanged_df = self._join(
                self.read(), df.select(self.key).distinct(), self.key, "left_anti"
            )
            self._commit(
                df.to(self.schema).unionByName(unchanged_df), batch_id, "whole"
            )
        else:
            self._commit(df, batch_id, "part")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._layers())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. It ignores later writes but becomes unreadable after two compactions."""
        return self._current(self._scan)

    def read_matching(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the current rows that match `keys_df` on `columns`, a subset of the key."""
        if not self.exists():
            return self.read()
        lookup_df = broadcast_if_small(keys_df.select(*columns).distinct())
        return self._current(
            lambda layers: self._join(
                self._scan(layers), lookup_df, columns, "left_semi"
            )
        )

    def read_last_write(self) -> DataFrame:
        """Return a superset of the rows this job wrote last, avoiding a full table scan where possible."""
        return self._scan([self._last_written or self._layers()[-1]]).select(
            self.schema.names
        )

    def _current(
        self, scan: Callable[[list[str]], DataFrame], source_layers: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows of `source_layers` (default: all layers) that no later layer supersedes."""
        layers = [
            layer
            for layer in self._layers()
            if not source_layers or layer >= source_layers[0]
        ]
        data_layers = source_layers or [
            layer for layer in layers if "-erased-" not in posixpath.basename(layer)
        ]
        if not data_layers:
            return self.spark.range(0).select().to(self.schema)
        df = scan(data_layers)
        if self.key and len(layers) > 1:
            latest_versions = (
                scan(layers[1:])
                .groupBy(self.key)
                .agg(F.max("_version").alias("_newest"))
            )
            df = self._join(df, latest_versions, self.key, "left").filter(
                "_newest IS NULL OR _version = _newest"
            )
        return df.select(self.schema.names)

    def _join(
        self,
        stored_df: DataFrame,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        how: str,
    ) -> DataFrame:
        non_array_columns = [
            field.name
            for field in self.schema
            if not isinstance(field.dataType, ArrayType)
        ]
        return salted_join(stored_df, lookup_df, join_keys, non_array_columns, how)

    def _scan(self, layers: list[str]) -> DataFrame:
        """Read the given layers, adding a `_version` column parsed from each directory name's prefix."""
        dir_name_expr = (
            f"substring_index(_metadata.file_path, '/', {-2 - len(self.partition_by)})"
        )
        columns = "*", f"int(left({dir_name_expr}, {_VERSION_DIGITS})) AS _version"
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(*layers).selectExpr(*columns)
        # Spark reads only one partitioned directory at a time, and reads empty partition values as null.
        scans = (reader.parquet(layer).selectExpr(*columns) for layer in layers)
        return reduce(DataFrame.union, scans).fillna("", self.partition_by)

    def _commit(self, df: DataFrame, version: int, layer_type: str) -> str:
        fs, path = resolve_hadoop_path(
            self.spark,
            f"{self.path}/{version:0{_VERSION_DIGITS}d}-{layer_type}-{uuid.uuid4().hex}",
        )
        layer = fs.makeQualified(path).toString()
        df = df.to(self.schema)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.options(**PARQUET_OPTIONS).partitionBy(self.partition_by).parquet(
            layer
        )
        layout = {
            "key": self.key,
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
        }
        write_text(
            self.spark,
            f"{layer}/{_LAYOUT_FILE}",
            json.dumps({"schema": self.schema.jsonValue()} | layout),
        )
        write_text(self.spark, f"{layer}/{_COMMIT_MARKER}", "")
        self._last_written = layer
        return layer

    def _merge(self, level: int) -> None:
        """Compact this instance's layers at `level` into one.

        The old files are retained for in-flight readers until the next compaction at that level.
        """
        if active_layers := sorted(set(self._own_layers[level]) & set(self._layers())):
            compacted_df = self._current(self._scan, active_layers).hint(
                "rebalance", *self.partition_by
            )
            self._own_layers[level + 1].append(
                self._commit(compacted_df, _next_version(self._layers()), "part")
            )
        for stale_path in [
            f"{layer}/{_COMMIT_MARKER}" for layer in active_layers
        ] + self._retired.get(level, []):
            fs, path = resolve_hadoop_path(self.spark, stale_path)
            fs.delete(path, True)
        self._retired[level] = self._own_layers.pop(level)

    def _layers(self) -> list[str]:
        """List the committed layers in version order, starting from the latest full snapshot."""
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        layers = sorted(
            marker.getPath().getParent().toString()
            for marker in fs.globStatus(pattern) or ()
        )
        snapshot_indices = [
            i
            for i, layer in enumerate(layers)
            if "-whole-" in posixpath.basename(layer)
        ]
        return layers[max(snapshot_indices, default=0) :]


def _next_version(layers: list[str]) -> int:
    return int(posixpath.basename(layers[-1])[:_VERSION_DIGITS]) + 1 if layers else 0
