"""Tests for unpacking cases directly from dataset folders."""

import io
import os
import tracemalloc
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import awkward
from tests.comparing import assert_same_rows
from voxelmill.plans import datasets
from voxelmill.sources import case_folders, folders, npz
from voxelmill.sources.folders import PagedFile, StorageError
from voxelmill.sources.npz import InvalidCaseFileError, case_slabs
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace

DATASET_NAME = "Dataset001_Plain"


def image(seed: int, shape: tuple = (2, 21, 9, 10)) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.normal(size=shape).astype(np.float32), rng.integers(
        -1, 3, shape[1:]
    ).astype(np.int16)


def make_case_npz(seed: int, save_fn=np.savez_compressed, **image_kwargs) -> bytes:
    (data, seg), buffer = image(seed, **image_kwargs), io.BytesIO()
    save_fn(buffer, data=data, seg=seg[None])
    return buffer.getvalue()


def make_npz_with_bad_checksum(seed: int) -> bytes:
    """Return an NPZ file with its first value corrupted, which only the final checksum validation can detect."""
    return make_case_npz(seed, np.savez).replace(
        image(seed)[0].flat[0].tobytes(), np.float32(8).tobytes(), 1
    )


def write_file_with_mtime(
    root: Path, relative_path: str, content: bytes, mtime_offset: int = 0
) -> None:
    file = root / DATASET_NAME / relative_path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (1.7e9 + mtime_offset,) * 2)


@pytest.mark.parametrize("parts", [1, 2, 4, 9])
def test_paged_file_parts_yield_each_slab_exactly_once(parts, monkeypatch):
    monkeypatch.setattr(npz, "SLAB_BYTES", 1)
    monkeypatch.setattr(folders, "PAGE_BYTES", 97)
    slabs = [
        slab
        for part in range(parts)
        for slab in case_slabs(
            PagedFile(pa.BufferReader(make_case_npz(0))), part, parts
        )
    ]
    assert [slab.origin for slab in slabs] == [(z, 0, 0) for z in range(0, 21, 4)]
    assert np.array_equal(
        np.concatenate([slab.data for slab in slabs], axis=1), image(0)[0]
    )
    assert np.array_equal(np.concatenate([slab.seg for slab in slabs]), image(0)[1])


def test_streams_large_file_with_bounded_memory(tmp_path, monkeypatch):
    monkeypatch.setattr(npz, "SLAB_BYTES", 1 << 20)
    monkeypatch.setattr(folders, "PAGE_BYTES", 1 << 17)
    np.savez(tmp_path / "large.npz", data=np.ones((2, 512, 128, 128), np.float32))
    tracemalloc.start()
    try:
        with pa.OSFile(str(tmp_path / "large.npz")) as source:
            decoded_bytes = sum(
                slab.data.nbytes for slab in case_slabs(PagedFile(source))
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded_bytes == 64 << 20 and peak_bytes < 8 << 20


def test_distinguishes_storage_errors_from_corrupt_files():
    class FailingSource:
        def size(self):
            return 1_000

        def read_at(self, *_):
            raise OSError("a made-up outage")

    with pytest.raises(StorageError):
        list(case_slabs(PagedFile(FailingSource())))
    for corrupt_bytes in (b"P", make_case_npz(0)[:-30], make_case_npz(0)[500:]):
        with pytest.raises(InvalidCaseFileError, match="undecodable"):
            list(case_slabs(PagedFile(pa.BufferReader(corrupt_bytes))))


def test_range_partitions_cases_by_size_and_splits_large_files(spark):
    listing_df = spark.range(3_000).selectExpr(
        "xxhash64(id) >>> 1 AS case_id",
        "concat('Dataset00', id % 3) AS dataset_name",
        "id AS file_id",
        f"IF(id = 0, {case_folders.MAX_PARTS * case_folders.TASK_BYTES}, 700000) AS size",
    )
    parts = (
        case_folders.distribute_file_parts(listing_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    parts.sort(key=lambda row: (row.dataset_name, row.case_id, row.part))
    assert len(parts) == 2_999 + case_folders.MAX_PARTS and all(
        a.task <= b.task for a, b in pairwise(parts)
    )
    assert (
        len({row.task for row in parts if row.file_id == 0}) == case_folders.MAX_PARTS
    )
    bytes_per_task = np.bincount(
        [row.task for row in parts], [row.size / row.parts for row in parts]
    )
    assert bytes_per_task.max() <= 2 * case_folders.TASK_BYTES


def test_file_changed_after_listing_is_rejected_and_remains_pending(spark, tmp_path):
    for name in ("same", "rewritten", "gone"):
        write_file_with_mtime(tmp_path, f"{name}.npz", make_case_npz(0, np.savez))
    listing_df = case_folders.list_cases(spark, str(tmp_path))
    write_file_with_mtime(tmp_path, "rewritten.npz", make_case_npz(1, np.savez), 1)
    (tmp_path / DATASET_NAME / "gone.npz").unlink()
    decode_status_df = case_folders.verdicts_among(
        case_folders.decoded(str(tmp_path), listing_df)
    )
    pending_df = case_folders.due_files(
        listing_df,
        listing_df.join(decode_status_df.select("file_id", "reason"), "file_id"),
    )
    assert {Path(row.file_path).stem for row in pending_df.collect()} == {
        "rewritten",
        "gone",
    }


def test_incremental_unpack_decodes_only_changed_cases(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(npz, "SLAB_BYTES", 1)
    monkeypatch.setattr(case_folders, "TASK_BYTES", 9_000)
    monkeypatch.setattr(case_folders, "_OPENING_BYTES", 1)
    root = Path(awkward.write_dataset_folder(tmp_path / "pre processed", cases=0))

    def assert_unpack_result(seeds: dict[str, int], expected: dict[str, tuple]) -> None:
        report = datasets.unpack_folders(spark, out, str(root)).collect()
        rows_by_path = {
            row.file_path.removeprefix(f"{DATASET_NAME}/"): row for row in report
        }
        assert {
            path: (row.reason or row.outcome, row.decoded_now)
            for path, row in rows_by_path.items()
        } == expected
        tiles = {
            path: list(
                awkward.case_tiles(
                    rows_by_path[path].case_id, DATASET_NAME, *image(seeds[path])
                )
            )
            for path in seeds
        }
        assert all(
            (rows_by_path[path].tiles, rows_by_path[path].voxels)
            == (len(tiles[path]), 21 * 9 * 10)
            for path in seeds
        )
        assert_same_rows(InputTables(spark, out)["case_tiles"], sum(tiles.values(), []))

    write_file_with_mtime(root, "kept.npz", make_case_npz(1))
    write_file_with_mtime(root, "old/twice.npz", make_case_npz(2))
    write_file_with_mtime(root, "new/twice.npz", make_case_npz(3), 1)
    write_file_with_mtime(root, "_mended 12:30.npz", make_npz_with_bad_checksum(4))
    write_file_with_mtime(root, "empty.npz", b"")
    expected_first_run = {
        "kept.npz": ("current", True),
        "old/twice.npz": ("superseded", True),
        "new/twice.npz": ("current", True),
        "_mended 12:30.npz": ("undecodable", True),
        "empty.npz": ("empty_file", True),
    }
    assert_unpack_result({"kept.npz": 1, "new/twice.npz": 3}, expected_first_run)

    write_file_with_mtime(root, "_mended 12:30.npz", make_case_npz(4), 2)
    (root / DATASET_NAME / "new/twice.npz").unlink()
    expected_second_run = {
        "kept.npz": ("current", False),
        "old/twice.npz": ("current", True),
        "_mended 12:30.npz": ("current", True),
        "empty.npz": ("empty_file", False),
    }
    assert_unpack_result(
        {"kept.npz": 1, "old/twice.npz": 2, "_mended 12:30.npz": 4}, expected_second_run
    )
    assert [
        row.reason
        for row in Workspace(spark, out).read("quarantine/case_files").collect()
    ] == ["empty_file"]
    assert InputTables(spark, out)["dataset_files"].count() == 2


def test_folders_without_cases_produce_empty_store(spark, tmp_path, out):
    assert datasets.unpack_folders(
        spark, out, awkward.write_dataset_folder(tmp_path / "root", cases=0)
    ).isEmpty()
    assert InputTables(spark, out)["case_tiles"].isEmpty()
