"""Store model parameters in bounded-size blocks, so that no row, group or message has to hold an entire model.

A block is a row with a checkpoint_id, the index of its `first_param`, and one array per value column. Blocks are
stored in Parquet files, which Spark can scan as a table and tasks can read directly, loading only the arrays they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_set, isnan, posexplode

from voxelmill.cluster import resolve_task_file_system
from voxelmill.functions.kernels import map_partitions, map_rows
from voxelmill.operators.checkpoints import STATE_COLUMNS

BLOCK_PARAMS = 1 << 16
BLOCK_KEY = ("checkpoint_id", "first_param")

# Columns that locate a model's weights: the checkpoint_id its blocks are stored under and the files containing them.
LOCATION = ("stored_id", "block_files")
LOCATION_SCHEMA = "stored_id bigint, block_files array<string>"

WEIGHTS_PER_TASK = 1 << 25


def block_schema(value_columns: Sequence[str] = STATE_COLUMNS) -> str:
    return ", ".join(
        [
            *(f"{name} bigint" for name in BLOCK_KEY),
            *(f"{name} array<double>" for name in value_columns),
        ]
    )


def get_block_slices(param_count: int) -> list[slice]:
    """Return the parameter slice for each block of a model."""
    return [
        slice(first, first + BLOCK_PARAMS)
        for first in range(0, param_count, BLOCK_PARAMS)
    ]


def to_blocks(
    params: DataFrame, value_columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Pack per-parameter rows into blocks, dropping duplicates and filling gaps within a block with NaN.

    Each Arrow batch is packed into partial blocks map-side, so the shuffle moves arrays rather than individual rows.
    """

    def pack_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            checkpoint_ids, param_indices, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            order = np.lexsort((param_indices, checkpoint_ids))
            order = order[
                _find_group_boundaries(checkpoint_ids[order], param_indices[order])
            ]
            positions = param_indices[order] % BLOCK_PARAMS
            keys = checkpoint_ids[order], param_indices[order] - positions
            block_starts = _find_group_boundaries(*keys)
            offsets = np.append(block_starts, len(order))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (*(column[order] for column in columns), positions)
            ]
            yield pa.record_batch(
                [*(key[block_starts] for key in keys), *list_arrays],
                [*BLOCK_KEY, *value_columns, "places"],
            )

    def merge_partial_blocks(partial_blocks: Iterator) -> Iterator[tuple]:
        for key, group in groupby(
            partial_blocks, lambda partial_block: partial_block[:2]
        ):
            block = np.empty((len(value_columns), 0))
            for partial_block in group:
                if (pad_width := partial_block.places[-1] + 1 - block.shape[1]) > 0:
                    block = np.hstack(
                        [block, np.full((len(value_columns), pad_width), np.nan)]
                    )
                block[:, partial_block.places] = partial_block[2:-1]
            yield *key, *block

    upcast_df = params.selectExpr(
        "checkpoint_id",
        "bigint(param_no)",
        *(f"double({name})" for name in value_columns),
    )
    partial_blocks_df = upcast_df.mapInArrow(
        pack_partial_blocks, f"{block_schema(value_columns)}, places array<bigint>"
    )
    partitioned_df = partial_blocks_df.repartition(*BLOCK_KEY).sortWithinPartitions(
        *BLOCK_KEY
    )
    return map_partitions(
        partitioned_df, merge_partial_blocks, block_schema(value_columns)
    )


def to_params(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per parameter, dropping NaN gaps."""
    exploded_df = blocks_df.select(
        *BLOCK_KEY, posexplode(arrays_zip(*STATE_COLUMNS)).alias("place", "entry")
    )
    params = exploded_df.selectExpr(
        "checkpoint_id", "int(first_param + place) AS param_no", "entry.*"
    )
    return params.filter(~isnan("weight"))


def with_location(
    models_df: DataFrame, blocks_df: DataFrame, id_column: str = "checkpoint_id"
) -> DataFrame:
    """Add each model's `LOCATION` columns from `blocks_df`, a scan of block files. Only the block keys are read."""
    locations_df = blocks_df.groupBy(col("checkpoint_id").alias("stored_id")).agg(
        collect_set(blocks_df.metadataColumn("_metadata")["file_path"]).alias(
            "block_files"
        )
    )
    return models_df.join(locations_df, col(id_column) == col("stored_id"))


def with_weights(models_df: DataFrame) -> DataFrame:
    """Add a `weight` array loaded from each model's `LOCATION`. Intended for reports on models small enough to print."""
    return map_rows(
        models_df,
        lambda row: [(read_weights(*_get_location(row)),)],
        "weight array<double>",
        models_df.columns,
    )


def read_blocks(
    uri: str,
    checkpoint_id: int,
    value_columns: Sequence[str],
    first_param: int | None = None,
) -> Iterator[tuple]:
    """Yield first_param and the requested arrays for each of a checkpoint's blocks in a file.

    If `first_param` is given, only that block is returned. Runs on executors.
    """
    filesystem, path = resolve_task_file_system(uri)
    with pq.ParquetFile(path, filesystem=filesystem) as file:
        checkpoint_ids, first_params = (
            key.to_numpy() for key in file.read(BLOCK_KEY, use_threads=False).columns
        )
        row_indices = np.flatnonzero(
            (checkpoint_ids == checkpoint_id)
            & (first_param is None or first_params == first_param)
        )
        row_group_starts = np.cumsum(
            [
                0,
                *(
                    file.metadata.row_group(row_group).num_rows
                    for row_group in range(file.num_row_groups)
                ),
            ]
        )
        for row_group, group_rows in groupby(
            row_indices, lambda row: np.searchsorted(row_group_starts, row, "right") - 1
        ):
            columns = file.read_row_group(
                row_group, value_columns, use_threads=False
            ).columns
            for row in group_rows:
                yield int(first_params[row]), *(
                    column[row - row_group_starts[row_group]].values.to_numpy()
                    for column in columns
                )


def read_weights(checkpoint_id: int, uris: Iterable[str]) -> np.ndarray:
    """Read a model's weights, skipping the optimizer moment columns. Runs on executors."""
    blocks = dict(
        block
        for uri in set(uris)
        for block in read_blocks(uri, checkpoint_id, ["weight"])
    )
    return np.concatenate([blocks[first] for first in sorted(blocks)])


class WeightCache:
    """Executor-side cache of model weights, keyed by a row's `LOCATION` and cleared when over its size limit.

    If `prepare` is given, caches the result of calling it with the weights and any extra call arguments instead.
    """

    def __init__(self, prepare: Callable = lambda weights: weights):
        self._prepare = prepare
        self._held: dict[tuple, object] = {}
        self._params = 0

    def __call__(self, row, *arguments):
        if (key := (_get_location(row), arguments)) not in self._held:
            if self._params > WEIGHTS_PER_TASK:
                self._held, self._params = {}, 0
            weights = read_weights(*_get_location(row))
            self._held[key] = self._prepare(weights, *arguments)
            self._params += len(weights)
        return self._held[key]


class BlockWriter:
    """Executor-side writer of blocks to a new Parquet file in `folder`. The file is complete once the writer is closed.

    Retries are safe: each task attempt uses a unique file name, and only the successful attempt reports its file.
    """

    def __init__(self, folder: str, value_columns: Sequence[str] = STATE_COLUMNS):
        self._uri = f"{folder}/{uuid.uuid4().hex}.parquet"
        self._names = [*BLOCK_KEY, *value_columns]
        self._file: pq.ParquetWriter | None = None

    def add(self, checkpoint_id: int, first_param: int, *vectors: np.ndarray) -> str:
        """Write one block and return the file URI."""
        keys = (pa.array([key], pa.int64()) for key in (checkpoint_id, first_param))
        list_arrays = (
            pa.ListArray.from_arrays([0, len(vector)], pa.array(vector, pa.float64()))
            for vector in vectors
        )
        row = pa.table([*keys, *list_arrays], self._names)
        if self._file is None:
            filesystem, path = resolve_task_file_system(self._uri)
            filesystem.create_dir(path.rsplit("/", 1)[0])
            writer_options = {
                "compression": "none",
                "use_dictionary": False,
                "write_statistics": False,
            }
            self._file = pq.ParquetWriter(
                path, row.schema, filesystem, **writer_options
            )
        self._file.write_table(row)
        return self._uri

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _get_location(row) -> tuple[int, tuple[str, ...]]:
    return row.stored_id, tuple(row.block_files)


def _find_group_boundaries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal (first, second) pairs."""
    return np.flatnonzero(
        np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    )
