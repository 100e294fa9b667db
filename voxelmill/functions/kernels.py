"""Run NumPy kernels on the image arrays of a DataFrame, in Arrow batches.

A kernel receives rows as named tuples. A numeric list is passed as a read-only view of the Arrow buffer,
with -1 for null integers and NaN for null floats, and a list of structs as a list of named tuples.
A kernel yields plain tuples. For a numeric list it provides an array of any shape, which is flattened,
and for a list of structs one array per field. An array for a binary column is serialized as raw bytes,
which Spark transfers much faster than a list.
"""

from __future__ import annotations

import gc
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

VALUES_PER_BATCH = 250_000


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator], Iterable[tuple]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stream each partition through `kernel`.

    The `keep` columns come first in both its input and output rows; `schema` describes the remaining output columns.
    """
    input_schema = rows.schema
    passthrough_fields = [
        StructField(name, input_schema[name].dataType) for name in keep
    ]
    output_schema = StructType(
        passthrough_fields + _parse_schema(schema).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        records = (
            record
            for batch in batches
            for record in _records(batch.schema.names, batch.columns)
        )
        return _batches(kernel(records), arrow_schema)

    if keep:
        rows = rows.select(
            *keep, *(name for name in input_schema.names if name not in keep)
        )
    return rows.mapInArrow(process_batches, output_schema)


def map_rows(
    rows: DataFrame,
    kernel: Callable[[tuple], Iterable[tuple]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each row through `kernel`, prepending its `keep` columns to every output row."""
    num_passthrough = len(keep)

    def apply_kernel(records: Iterator) -> Iterator[tuple]:
        return (
            record[:num_passthrough] + result
            for record in records
            for result in kernel(record)
        )

    return map_partitions(rows, apply_kernel, schema, keep)


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group items in order, emitting each batch as soon as its total size reaches `limit`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, tasks: int = 1
) -> DataFrame:
    """Create a small DataFrame from tuples in kernel output format. Increase `tasks` if rows are costly to process."""
    spark_schema = _parse_schema(schema)
    table = pa.Table.from_batches(
        [_to_record_batch(list(rows), to_arrow_schema(spark_schema))]
    )
    return spark.createDataFrame(table, spark_schema).coalesce(max(tasks, 1))


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _freeze_gc() -> None:
    """Freeze existing objects: workers run a full GC after each task, and scanning imports is slower than a small task."""
    if gc.get_freeze_count() < 10_000:
        gc.freeze()


def _records(names: Sequence[str], columns: Sequence[pa.Array]) -> list:
    return list(map(namedtuple("Record", names)._make, zip(*map(_from_arrow, columns))))


def _from_arrow(array: pa.Array) -> list:
    if pa.types.is_struct(array.type):
        return _records([field.name for field in array.type], array.flatten())
    if pa.types.is_list(array.type):
        entries = _list_values_from_arrow(array.values)
        lists = [
            entries[start:stop]
            for start, stop in pairwise(array.offsets.to_numpy().tolist())
        ]
        for null_index in np.flatnonzero(array.is_null()) if array.null_count else ():
            lists[null_index] = None
        return lists
    if array.null_count or pa.types.is_temporal(array.type):
        return array.to_pylist()
    return array.to_numpy(zero_copy_only=False).tolist()


def _list_values_from_arrow(entries: pa.Array) -> np.ndarray | list:
    if pa.types.is_integer(entries.type):
        return (entries.fill_null(-1) if entries.null_count else entries).to_numpy()
    if pa.types.is_floating(entries.type):
        return entries.to_numpy(zero_copy_only=False)
    return _from_arrow(entries)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield record batches of bounded size, however many rows a kernel produces for a single input row."""
    var_length_indices = [
        i
        for i, kind in enumerate(schema.types)
        if pa.types.is_list(kind) or pa.types.is_binary(kind)
    ]
    buffer = []
    num_values = 0
    num_columns = len(schema)
    for row in rows:
        buffer.append(row)
        num_values += num_columns
        for i in var_length_indices:
            num_values += _length_or_zero(row[i])
        if num_values >= VALUES_PER_BATCH:
            yield _to_record_batch(buffer, schema)
            buffer, num_values = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [_to_arrow(*pair) for pair in zip(columns, schema.types, strict=True)],
        schema=schema,
    )


def _length_or_zero(value) -> int:
    if isinstance(value, np.ndarray):
        return value.size
    if isinstance(value, tuple):
        return len(value[0])
    return 0 if value is None else len(value)


def _to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    if pa.types.is_binary(kind):
        return pa.array(
            [
                value.tobytes() if isinstance(value, np.ndarray) else value
                for value in values
            ],
            kind,
        )
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    non_null = [value for value in values if value is not None]
    if pa.types.is_struct(kind.value_type):
        fields = list(kind.value_type)
        columns = [
            _concat_to_arrow([value[i] for value in non_null], field.type)
            for i, field in enumerate(fields)
        ]
        entries = pa.StructArray.from_arrays(columns, fields=fields)
    else:
        entries = _concat_to_arrow(non_null, kind.value_type)
    offsets = np.cumsum([0, *map(_length_or_zero, values)], dtype=np.int32)
    null_mask = (
        pa.array([value is None for value in values])
        if len(non_null) < len(values)
        else None
    )
    return pa.ListArray.from_arrays(offsets, entries, kind, mask=null_mask)


def _concat_to_arrow(arrays: list, kind: pa.DataType) -> pa.Array:
    if not arrays:
        return pa.array([], kind)
    return pa.array(
        np.concatenate(
            arrays, axis=None, dtype=kind.to_pandas_dtype(), casting="unsafe"
        )
    )
