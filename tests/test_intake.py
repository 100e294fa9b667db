"""Tests for ingesting dataset folders and compressed case files."""

import io
import pickle
import tracemalloc
import zipfile
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests import awkward, brute
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from voxelmill.plans import common_sql, datasets, datasets_sql
from voxelmill.sources import case_files, npz
from voxelmill.sources.npz import InvalidCaseFileError, case_slabs
from voxelmill.sources.tile_store import TileStore
from voxelmill.sources.workspace import Workspace


def test_catalog_folders_matches_sql(spark, data_dir, tmp_path, out):
    root = tmp_path / "pre processed"
    for path, text in brute.query(
        data_dir, "SELECT file_path, file_text FROM dataset_files"
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text or "")
    assert_matches_sql(
        datasets.catalog_folders(spark, str(root), out), datasets_sql.CATALOG, data_dir
    )
    reasons = {
        row.reason
        for row in Workspace(spark, out).read("quarantine/dataset_files").collect()
    }
    assert reasons >= {
        "invalid_json",
        "bad_folder_name",
        "bad_label",
        "no_labels",
        "bad_patch_size",
        "unusable_dataset",
    }


def test_every_file_is_either_used_or_quarantined(spark, tmp_path, out):
    plans_json = '{"configurations": {"3d": {"patch_size": [1, 2, 3]}}}'
    special_names = ["_old", "plans 12:30", ".hidden", "a*[b]{c}%20"]
    files = {path: text for path, text, _ in awkward.dataset_files()}
    files |= {
        f"Dataset001_Plain/{name}.json": plans_json
        for name in [*special_names, "deeper/plans"]
    }
    files |= {"Dataset001_Plain/empty.json": "", "stray.json": plans_json}
    for path, text in files.items():
        (tmp_path / "root" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "root" / path).write_text(text or "")

    catalog = datasets.catalog_folders(spark, str(tmp_path / "root"), out).collect()
    assert {row.plans_name for row in catalog if row.patch_size == [1, 2, 3]} == set(
        special_names
    )
    used_paths = {
        f"{row.dataset_name}/{name}.json"
        for row in catalog
        for name in ("dataset", row.plans_name)
    }
    reasons = {
        row.file_path: row.reason
        for row in Workspace(spark, out).read("quarantine/dataset_files").collect()
    }
    valid_without_plans = "Dataset005_TwinB/dataset.json"
    assert set(files) - used_paths - set(reasons) == {valid_without_plans}
    for empty_path in (
        "Dataset012_Null/dataset.json",
        "Dataset013_Empty/dataset.json",
        "Dataset001_Plain/empty.json",
    ):
        assert reasons[empty_path] == "invalid_json"
    assert (
        reasons["stray.json"]
        == reasons["Dataset001_Plain/deeper/plans.json"]
        == "misplaced_file"
    )


def test_scan_returns_all_voxels_of_current_files(spark, data_dir):
    expected = [
        (
            name,
            case_id,
            *pos,
            data[:, *pos].tolist(),
            None if seg is None or seg[pos] < 0 else int(seg[pos]),
        )
        for case_id, (name, _, data, seg) in brute.load_current_files(data_dir).items()
        for pos in np.ndindex(data.shape[1:])
    ]
    assert_same_rows(datasets.scan_cases(spark, data_dir), expected)


def test_unpack_cases_is_idempotent(spark, data_dir, out):
    files = brute.load_current_files(data_dir)
    expected = [
        (case_id, name, file_id, *tile[2:])
        for case_id, (name, file_id, data, seg) in files.items()
        for tile in awkward.case_tiles(case_id, name, data, seg)
    ]
    assert_same_rows(datasets.unpack_cases(spark, data_dir, out), expected)
    assert_same_rows(datasets.unpack_cases(spark, data_dir, out), expected)
    assert list(Path(out).glob("case_tiles/*/dataset_name=Dataset001_*"))

    input_files = brute.query(data_dir, "SELECT file_id, file_bytes FROM case_files")
    quarantined_df = Workspace(spark, out).read("quarantine/case_files")
    assert_same_rows(
        quarantined_df.select("file_id"),
        [(file_id,) for file_id, content in input_files if not brute.decode(content)],
    )


def test_upsert_replaces_all_tiles_of_incoming_cases(spark, data_dir, out):
    existing_rows = brute.query(
        data_dir,
        f"""SELECT case_id, dataset_name, 'kept', NULL, count(*), sum(sound::INT * dz * dy * dx),
                   coalesce(sum(sound::INT * len(list_filter(seg, lambda l: l > 0))), 0)
            FROM {common_sql.TILES} GROUP BY case_id, dataset_name""",
    )
    expected = {row[0]: row for row in existing_rows}
    for case_id, (name, file_id, data, seg) in brute.load_current_files(
        data_dir
    ).items():
        counts = (
            len(list(awkward.boxes(data.shape[1:]))),
            data[0].size,
            0 if seg is None else int((seg > 0).sum()),
        )
        expected[case_id] = (
            case_id,
            name,
            "replaced" if case_id in expected else "inserted",
            file_id,
            *counts,
        )
    assert_same_rows(
        datasets.upsert_cases(spark, data_dir, out), list(expected.values())
    )

    rows_after_first_upsert = collect_rows(Workspace(spark, out).tiles.read())
    datasets.upsert_cases(spark, data_dir, out)
    assert_same_rows(Workspace(spark, out).tiles.read(), rows_after_first_upsert)


@pytest.mark.parametrize("orders", ["CC", "FF", "CF", "FC"])
@pytest.mark.parametrize("shape", [(3, 18, 17, 19), (2, 1, 40, 9), (1, 2, 3, 4)])
def test_slabs_cover_image_exactly_once_in_any_memory_order(shape, orders, monkeypatch):
    monkeypatch.setattr(npz, "SLAB_BYTES", 1)
    rng = np.random.default_rng(0)
    data = rng.normal(size=shape).astype(">f4", order=orders[0])
    seg = rng.integers(-1, 5, (1, *shape[1:])).astype(np.int16, order=orders[1])
    coverage = np.zeros(shape[1:], int)
    for origin, image, mask in case_slabs(awkward.to_npz_bytes(data=data, seg=seg)):
        region = ..., *(
            slice(start, start + length) for start, length in zip(origin, mask.shape)
        )
        assert np.array_equal(image, data[region]) and np.array_equal(
            mask, seg[0][region]
        )
        assert (
            not np.any(np.mod(origin, (4, 8, 8)))
            and np.less_equal(mask.shape, (4, 8, 8)).any()
        )
        coverage[region] += 1
    assert (coverage == 1).all()


def test_decoding_peak_memory_is_bounded_by_slab_size(monkeypatch):
    monkeypatch.setattr(npz, "SLAB_BYTES", 1 << 20)
    shape = (512, 128, 128)
    content = awkward.to_npz_bytes(
        data=np.ones((2, *shape), np.float32), seg=np.ones((1, *shape), np.int16)
    )
    tracemalloc.start()
    try:
        decoded_bytes = sum(
            slab.data.nbytes + slab.seg.nbytes for slab in case_slabs(content)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded_bytes == 80 << 20 and peak_bytes < 6 << 20


def test_unpacks_only_fully_valid_files_in_one_pass_without_shuffle(
    spark, tmp_path, out, monkeypatch
):
    name = "Dataset001_Plain"
    image = np.arange(9 * 3 * 20, dtype=np.float32).reshape(1, 9, 3, 20)
    buffer = io.BytesIO()
    np.savez(buffer, data=np.tile(image, (1, 9, 1, 1)) + 7)
    # Synthetic corruption: a NaN in the last slab, and a modified value that only the final checksum detects.
    late_nan = awkward.to_npz_bytes(data=np.where(image == image.max(), np.nan, image))
    bad_checksum = buffer.getvalue().replace(
        np.float32(7).tobytes(), np.float32(8).tobytes(), 1
    )
    contents = [
        awkward.to_npz_bytes(data=-image),
        awkward.to_npz_bytes(data=image),
        late_nan,
        bad_checksum,
    ]
    files = [
        (i, 5, name, awkward.START + timedelta(seconds=i), content)
        for i, content in enumerate(contents)
    ]
    input_dir = awkward.write_tables(
        tmp_path / "tables", case_files=[*files, (9, 6, name, awkward.START, late_nan)]
    )

    decode_count = spark.sparkContext.accumulator(0)
    query_plans = []
    original_write = TileStore._write_folder

    def spy_case_slabs(content):
        decode_count.add(1)
        return case_slabs(content)

    def spy_write_folder(store, df):
        query_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(store, df)

    monkeypatch.setattr(npz, "SLAB_BYTES", 1)
    monkeypatch.setattr(case_files, "case_slabs", spy_case_slabs)
    monkeypatch.setattr(TileStore, "_write_folder", spy_write_folder)
    expected = [
        (5, name, 1, *tile[2:]) for tile in awkward.case_tiles(5, name, image, None)
    ]
    assert_same_rows(datasets.unpack_cases(spark, input_dir, out), expected)
    assert (
        decode_count.value == 5
        and len(query_plans) == 1
        and "Exchange" not in query_plans[0]
    )
    reasons_df = (
        Workspace(spark, out).read("quarantine/case_files").select("file_id", "reason")
    )
    assert_same_rows(
        reasons_df,
        [(2, "non_finite_image"), (3, "undecodable"), (9, "non_finite_image")],
    )

    expected_voxels = [
        (name, 5, *pos, [float(image[0][pos])], None)
        for pos in np.ndindex(image.shape[1:])
    ]
    assert_same_rows(datasets.scan_cases(spark, input_dir), expected_voxels)
    assert decode_count.value == 10


class _MaliciousPayload:
    """Test payload that creates a file if it is unpickled."""

    def __init__(self, path: Path):
        self.path = path

    def __reduce__(self):
        return Path.touch, (self.path,)


def test_decoding_never_unpickles(tmp_path):
    payload = _MaliciousPayload(tmp_path / "sprung")
    for content in (
        pickle.dumps(payload),
        awkward.to_npz_bytes(data=np.array([payload], object)),
    ):
        with pytest.raises(InvalidCaseFileError, match="undecodable"):
            list(case_slabs(content))
    assert not payload.path.exists()


def test_rejects_header_with_oversized_shape():
    # Build a deliberately corrupt archive whose header declares petabytes of data.
    buffer = io.BytesIO()
    with (
        zipfile.ZipFile(buffer, "w") as archive,
        archive.open("data.npy", "w") as member,
    ):
        np.lib.format.write_array_header_1_0(
            member, {"descr": "<f4", "fortran_order": False, "shape": (1, *[10**5] * 3)}
        )
    with pytest.raises(InvalidCaseFileError, match="undecodable"):
        list(case_slabs(buffer.getvalue()))


@pytest.mark.parametrize("fold", [5, -1, "ALL", "1.0", "", None])
def test_rejects_invalid_fold(spark, awkward_dir, fold):
    with pytest.raises(ValueError, match="fold must be"):
        datasets.split_folds(spark, awkward_dir, str(fold))
