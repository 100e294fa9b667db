"""Storage for exported segmentations: tiles keyed by run, checkpoint tag and case, with optional scores."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, size

from voxelmill.cluster import (
    to_qualified_uri,
    lookup_join,
    resolve_task_file_system,
    count_task_slots,
)
from voxelmill.functions.geometry import (
    BOX,
    BOX_SCHEMA,
    ORIGIN,
    TILE,
    axis_columns,
    volume,
)
from voxelmill.functions.kernels import map_partitions, map_rows
from voxelmill.functions.volumes import grid_cells
from voxelmill.operators.evaluation import CONFUSION_TYPE, EXPORT_KEY
from voxelmill.sources.store import TableStore

SCHEMA = f"""
    run_id bigint, tag string, case_id bigint, dataset_name string, {BOX_SCHEMA}, pred array<int>,
    confusion {CONFUSION_TYPE}, scores array<float>, scores_file string"""

# Shape of the image region covered by one npz file.
FILE_BLOCK_SHAPE = (128, 256, 256)


class SegmentationStore(TableStore):
    """A table of rows like `predicted_tiles`. Re-exporting a run, tag and case overwrites all its tiles.

    The table is partitioned by run and tag, so reading one export does not scan the others.

    A voxel without a prediction has pred -1 and NaN scores. Scores, ordered by head and then voxel, are stored in
    either the `scores` column or the compressed npz file referenced by `scores_file`. Validation exports also store
    each tile's `confusion`, so metrics can be computed without rereading the images.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            f"{path}/tiles",
            SCHEMA,
            EXPORT_KEY,
            ["run_id", "tag"],
            sort_by=["case_id", *ORIGIN],
        )
        self._scores_folder = to_qualified_uri(spark, f"{path}/scores")

    def write_with_score_files(self, blocks: DataFrame) -> None:
        """Export each block's `pred` as tiles and write any non-null `scores` to npz files.

        A file has one array of shape (heads, dz, dy, dx) per block, named `z0_y0_x0`. Every task attempt
        uses unique file names, and only committed tiles reference files, so retries are safe.
        """
        folder = self._scores_folder

        def export_partition(rows: Iterator) -> Iterator[tuple]:
            for (run_id, tag, case_id, _, has_scores), group in groupby(
                rows, lambda row: row[:5]
            ):
                if has_scores:
                    name = f"run_{run_id}/case_{case_id}-{uuid.uuid4().hex}.npz"
                    group = _archive_scores(group, folder, name)
                for block in group:
                    yield from (
                        (run_id, tag, case_id, *tile, name if has_scores else None)
                        for tile in _tiles(block)
                    )

        part = concat_ws(
            "_", *axis_columns("{a}0 div {size}", size=FILE_BLOCK_SHAPE)
        ).alias("part")
        keyed_blocks = blocks.select(
            *EXPORT_KEY,
            part,
            isnotnull("scores").alias("scored"),
            *BOX,
            "pred",
            "scores",
        )
        by_file = keyed_blocks.repartition(*EXPORT_KEY, "part").sortWithinPartitions(
            *EXPORT_KEY, "part", *ORIGIN
        )
        self.write(
            map_partitions(
                by_file,
                export_partition,
                f"{BOX_SCHEMA}, pred array<int>, scores_file string",
                EXPORT_KEY,
            )
        )

    def read_scores(self) -> DataFrame:
        """Read each run's exported scores, whether stored inline or in npz files, as rows like `window_scores`.

        If a run has scored a case under several tags, prefer `final`, then the first tag alphabetically.
        """
        scored = self.read().filter("scores IS NOT NULL OR scores_file IS NOT NULL")
        preferred_tags = scored.groupBy("run_id", "case_id").agg(
            expr("min(struct(tag != 'final', tag)).tag").alias("tag")
        )
        columns = *EXPORT_KEY, *BOX, col("scores").cast("array<float>")
        boxes = (
            scored.filter("scores IS NOT NULL")
            .select(*columns)
            .union(self.read_score_files().select(*columns))
        )
        heads = (size("scores") / volume()).cast("int")
        return lookup_join(
            boxes, preferred_tags, EXPORT_KEY, ORIGIN, "left_semi"
        ).withColumn("heads", heads)

    def read_score_files(self) -> DataFrame:
        """Read the npz files into one row per block: its box, its `scores`, and the per-voxel maximum as `score`."""
        folder = self._scores_folder

        def load_score_file(row) -> Iterator[tuple]:
            fs, root = resolve_task_file_system(folder)
            with fs.open_input_file(f"{root}/{row.scores_file}") as source, np.load(
                source
            ) as archive:
                for name, scores in archive.items():
                    yield *map(int, name.split("_")), *scores.shape[
                        1:
                    ], scores, scores.max(axis=0)

        score_files = (
            self.read()
            .select(*EXPORT_KEY, "scores_file")
            .dropna(subset="scores_file")
            .distinct()
        )
        repartitioned = score_files.repartition(
            count_task_slots(self.spark), "scores_file"
        )
        return map_rows(
            repartitioned,
            load_score_file,
            f"{BOX_SCHEMA}, scores array<double>, score array<double>",
            EXPORT_KEY,
        )


def _archive_scores(blocks: Iterator, folder: str, name: str) -> Iterator:
    """Yield the blocks unchanged while writing their scores to a single npz archive."""
    fs, root = resolve_task_file_system(folder)
    fs.create_dir(f"{root}/{name}".rsplit("/", 1)[0])
    with fs.open_output_stream(f"{root}/{name}") as sink:
        with zipfile.ZipFile(
            sink, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for block in blocks:
                buffer = io.BytesIO()
                np.save(buffer, block.scores.reshape(-1, block.dz, block.dy, block.dx))
                archive.writestr(
                    f"{block.z0}_{block.y0}_{block.x0}.npy", buffer.getbuffer()
                )
                yield block


def _tiles(block) -> Iterator[tuple]:
    pred = block.pred.reshape(block.dz, block.dy, block.dx)
    for (z, y, x), cell in grid_cells(pred.shape, TILE):
        if pred[cell].max() >= 0:
            yield block.z0 + z, block.y0 + y, block.x0 + x, *pred[cell].shape, pred[
                cell
            ]
