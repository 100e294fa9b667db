"""Generators for small input tables that cover the edge cases the data model allows.

All data is synthetic, including the deliberately corrupted files and values.
"""

from __future__ import annotations

import io
import json
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from voxelmill.sources.schemas import SCHEMAS

NAN, INF = float("nan"), float("inf")

# 90 minutes before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 0, 30)

# (channel count, head count) for each dataset that has cases.
DATASET_CHANNELS_AND_HEADS = {
    "Dataset001_Plain": (1, 3),
    "Dataset002_Régions": (2, 4),
    "Dataset003_BackgroundOnly": (1, 1),
    "Dataset009_Torn": (1, 2),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        (field, _ARROW_TYPES.get(dtype) or pa.list_(_ARROW_TYPES[dtype[6:-1]]))
        for field, dtype in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **tables: list[tuple]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables that are not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def to_npz_bytes(**arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def boxes(shape, tile_shape=(4, 8, 8)):
    """Yield the bounding box (origin and extent) and array slices for each tile of an image."""
    for origin in product(
        *(range(0, length, step) for length, step in zip(shape, tile_shape))
    ):
        extent = [
            min(step, length - start)
            for step, length, start in zip(tile_shape, shape, origin)
        ]
        yield (*origin, *extent), (
            ...,
            *(slice(start, start + length) for start, length in zip(origin, extent)),
        )


def case_tiles(
    case_id: int, dataset: str, image: np.ndarray, seg: np.ndarray | None
) -> list[tuple]:
    return [
        (
            case_id,
            dataset,
            *box,
            len(image),
            flat(image[slices]),
            None if seg is None else flat(seg[slices]),
        )
        for box, slices in boxes(image.shape[1:])
    ]


def predicted_tiles(
    run_id: int, tag: str, case_id: int, pred: np.ndarray
) -> list[tuple]:
    return [
        (run_id, tag, case_id, *box, flat(pred[slices]))
        for box, slices in boxes(pred.shape)
    ]


def flat(array: np.ndarray) -> list:
    return array.ravel().tolist()


def make_blob_segmentation(rng: np.random.Generator, shape, heads: int) -> np.ndarray:
    seg = np.zeros(shape, int)
    for label in [*range(1, heads)] * (1 + seg.size // 3000):
        anchor = [rng.integers(length) for length in shape]
        seg[
            tuple(
                slice(max(coord - 3, 0), coord + rng.integers(1, 6)) for coord in anchor
            )
        ] = label
    return seg


def make_image(rng: np.random.Generator, seg: np.ndarray, channels: int) -> np.ndarray:
    """Generate an image with label-dependent intensities so that a model can learn the segmentation."""
    means = np.array([[0, 2, -2, 0], [0, 0, 0, 2.5], [1, 1, 1, 1]])[:channels]
    return (
        np.round((means[:, seg] + rng.normal(0, 0.45, (channels, *seg.shape))) * 64)
        / 64
    ).astype(np.float32)


def dataset_files() -> list[tuple]:
    def make_dataset_json(labels, channels=1) -> str:
        return json.dumps(
            {
                "labels": labels,
                "channel_names": {str(c): "scan" for c in range(channels)},
                "note": [1.5],
            }
        )

    def make_plans_json(architecture="softmax", **overrides) -> str:
        patch_sizes = {"3d": [3, 7, 6], "2d": [1, 8, 5]}
        valid_configs = {
            name: {"patch_size": size, "architecture": architecture}
            for name, size in patch_sizes.items()
        }
        return json.dumps({"configurations": valid_configs | overrides}, indent=1)

    invalid_sizes = {
        "two": [4, 4],
        "zero": [0, 4, 4],
        "real": [2.0, 4, 4],
        "text": ["2", 4, 4],
        "gap": [2, None, 4],
        "one": 4,
    }
    edge_case_configs = {
        name: {"patch_size": size} for name, size in invalid_sizes.items()
    } | {"bare": {"patch_size": [2, 2, 2]}}
    files = {
        "Dataset001_Plain/dataset.json": make_dataset_json(
            {"background": 0, "organ": 1, "Organ": 2}
        ),
        "Dataset001_Plain/basePlans.json": make_plans_json(
            **edge_case_configs, scalar=3, nothing=None
        ),
        "Dataset001_Plain/widePlans.json": make_plans_json("conv"),
        "Dataset001_Plain/cutPlans.json": make_plans_json()[:-9],
        "Dataset001_Plain/trailingPlans.json": make_plans_json() + " and more",
        "Dataset001_Plain/list.json": "[1, 2]",
        "Dataset002_Régions/dataset.json": make_dataset_json(
            {"all": [3, 1, 2, 1], "軟": [3], "not two": [0, 1, 3]}, 2
        ),
        "Dataset002_Régions/basePlans.json": make_plans_json(
            **{"3d": {"patch_size": [20, 9, 40], "architecture": "softmax"}}
        ),
        "Dataset003_BackgroundOnly/dataset.json": make_dataset_json({"background": 0}),
        "Dataset003_BackgroundOnly/basePlans.json": make_plans_json(),
        "Dataset005_TwinA/dataset.json": make_dataset_json({"background": 0, "a": 1}),
        "Dataset005_TwinA/basePlans.json": make_plans_json(),
        "Dataset005_TwinB/dataset.json": make_dataset_json({"background": 0, "b": 1}),
        "Dataset001_Unusable/dataset.json": make_dataset_json({"a": 1}, channels=0),
        "Dataset009_Torn/dataset.json": make_dataset_json({"background": 0, "a": 1})[
            :-4
        ],
        "Dataset009_Torn/basePlans.json": make_plans_json(),
        "Dataset010_/dataset.json": make_dataset_json({"a": 1}),
        "Dataset11_Short/dataset.json": make_dataset_json({"a": 1}),
        "Dataset012_Null/dataset.json": None,
        "Dataset013_Empty/dataset.json": "",
    }
    for i, labels in enumerate(
        [
            {},
            [1],
            {"a": -1},
            {"a": 1.0},
            {"a": "1"},
            {"a": True},
            {"a": []},
            {"a": [1, None]},
        ]
    ):
        files[f"Dataset{100 + i}_BadLabels/dataset.json"] = make_dataset_json(labels)
    return [(path, text, START) for path, text in files.items()]


def write_dataset_folder(root: Path, cases: int = 25) -> str:
    """Write one valid dataset as a directory of JSON and npz files under `root`."""
    rng = np.random.default_rng(0)
    (root / "Dataset001_Plain" / "cases").mkdir(parents=True)
    for path, text, _ in dataset_files()[:2]:
        (root / path).write_text(text)
    for i in range(cases):
        seg = make_blob_segmentation(rng, (5, 9, 9), 3)
        content = to_npz_bytes(
            data=make_image(rng, seg, 1), seg=seg[None].astype(np.int16)
        )
        (root / "Dataset001_Plain" / "cases" / f"organ_{i}.npz").write_bytes(content)
    return str(root)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = np.random.default_rng(seed)
    cases = _make_cases(rng)
    runs = _make_runs(rng)
    saves, params = _make_checkpoints(rng, runs)
    tables_allowing_duplicates = {
        "case_tiles": _make_stored_tiles(rng, cases),
        "step_outputs": _make_step_outputs(rng),
        "metric_log": _make_metric_log(rng),
        "checkpoint_params": params,
        "worker_gradients": _make_gradients(rng),
        "val_patches": _make_val_patches(rng),
        "window_scores": _make_window_scores(rng, cases),
        "predicted_tiles": _make_predictions(rng, cases),
    }
    tables = {
        name: rows + rows[::7] + rows[3:4] * 20
        for name, rows in tables_allowing_duplicates.items()
    }
    tables |= {
        "dataset_files": dataset_files(),
        "case_files": _make_case_files(rng, cases),
    }
    tables |= {"training_runs": runs, "checkpoint_saves": saves}
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def _random_choice(rng, *options):
    return options[rng.integers(len(options))]


def _maybe_replace(rng, default, *replacements, share=0.1):
    return _random_choice(rng, *replacements) if rng.random() < share else default


def _maybe_corrupt(rng, values: list, *invalid_values, share=0.06) -> list | None:
    corrupted_lists = ([invalid_value, *values[1:]] for invalid_value in invalid_values)
    return _maybe_replace(
        rng,
        values,
        None,
        [],
        values[:-1],
        values + values[:1],
        *corrupted_lists,
        share=share,
    )


def _make_cases(rng) -> dict[int, tuple[str, np.ndarray]]:
    dataset_names = [
        *DATASET_CHANNELS_AND_HEADS,
        *list(DATASET_CHANNELS_AND_HEADS)[:2] * 3,
    ]
    shapes = {0: (37, 41, 70), 1: (18, 9, 67), 4: (1, 1, 1), 5: (1, 35, 3)}
    cases = {}
    for case_id in range(-2, 70):
        dataset = dataset_names[case_id % len(dataset_names)]
        shape = shapes.get(case_id) or tuple(rng.integers([1, 4, 4], [9, 14, 14]))
        cases[case_id] = dataset, make_blob_segmentation(
            rng, shape, DATASET_CHANNELS_AND_HEADS[dataset][1]
        )
    return cases


def _make_stored_tiles(rng, cases) -> list[tuple]:
    rows = []
    for case_id, (dataset, seg) in cases.items():
        image = make_image(
            rng, seg, DATASET_CHANNELS_AND_HEADS[dataset][0] + (case_id % 23 == 20)
        )
        stored_seg = np.where(
            rng.random(seg.shape) < 0.02, _random_choice(rng, -1, -1, -5, 99), seg
        )
        stored_seg = {8: None, 9: np.full(seg.shape, -1), 10: np.zeros_like(seg)}.get(
            case_id % 29, stored_seg
        )
        for *metadata, intensity, labels in case_tiles(
            case_id, dataset, image, stored_seg
        ):
            if rng.random() > 0.03:
                intensity = _maybe_corrupt(rng, intensity, NAN, -INF, None)
                rows.append(
                    (
                        *metadata,
                        intensity,
                        labels and _maybe_corrupt(rng, labels, None, None),
                    )
                )
    return rows


def _make_case_files(rng, cases) -> list[tuple]:
    rows = []
    for file_id, case_id in enumerate([*range(55, 110), *range(60, 80), 1, 200]):
        dataset = cases[case_id % 70][0]
        channels, heads = DATASET_CHANNELS_AND_HEADS[dataset]
        seg = make_blob_segmentation(
            rng, (17, 9, 66) if case_id == 200 else rng.integers(1, [7, 12, 12]), heads
        )
        data, seg = make_image(rng, seg, channels + (rng.random() < 0.15)), seg[
            None
        ].astype(np.int16)
        seg[0, 0, 0, 0] = -1
        edge_case_files = to_npz_bytes(data=data), to_npz_bytes(
            seg=seg, data=np.asfortranarray(data), x=[1]
        )
        valid_file = _random_choice(
            rng, *[to_npz_bytes(data=data, seg=seg)] * 5, *edge_case_files
        )
        invalid_files = [
            None,
            b"",
            valid_file[:-30],
            b"not an archive",
            to_npz_bytes(seg=seg),
        ]
        invalid_files += [
            to_npz_bytes(data=image)
            for image in (data.astype(float), data[0], data[:, :0], data * NAN)
        ]
        invalid_files += [
            to_npz_bytes(data=data, seg=mask) for mask in (seg.astype(int), seg[0])
        ]
        content = (
            invalid_files[file_id // 5 % len(invalid_files)]
            if file_id % 5 == 2
            else valid_file
        )
        rows.append(
            (
                file_id,
                case_id,
                dataset,
                START + timedelta(seconds=int(rng.integers(2))),
                content,
            )
        )
    return rows


def _make_runs(rng) -> list[tuple]:
    valid_refs = ("Dataset002_Régions", "002"), (
        "Dataset001_Plain",
        " +1 ",
        "0" * 25 + "1",
    )
    malformed_ids = "1.0", "1\n", "\t1", "١", "-1", "9" * 30
    edge_case_refs = (
        None,
        "",
        "5",
        "Dataset005_TwinA",
        "9",
        "3",
        *malformed_ids,
        "Dataset",
        "plain",
    )
    edge_case_folds = None, "ALL", "5", "-0", " 03", "-1", "1.0", "all "
    rows = []
    for run_id in range(120):
        dataset_ref = _random_choice(rng, *valid_refs[run_id % 2])
        plans_name = _maybe_replace(
            rng, None, "basePlans", "widePlans", "cutPlans", share=0.3
        )
        configuration = _maybe_replace(
            rng, _random_choice(rng, "2d", "3d"), None, "3D", "bare", "real"
        )
        fold = _maybe_replace(
            rng, _random_choice(rng, *"01234", "all"), *edge_case_folds, share=0.2
        )
        schedule = _maybe_replace(
            rng, int(rng.integers(1, 7)), 0, -2, 25
        ), _random_choice(rng, None, 0, -1, 1, 2, 3)
        cluster_size = int(rng.integers(1, 3)), int(rng.integers(1, 3))
        device = _maybe_replace(rng, "cuda", "cpu", "mps", "CUDA")
        flags = (rng.random(6) < [0.5, 0.4, 0.15, 0.3, 0.2, 0.2]).tolist()
        tag = _maybe_replace(rng, None, "imported", "", "best", "Final", share=0.25)
        submitted_at = START + timedelta(hours=int(rng.integers(3)))
        dataset_ref = _maybe_replace(rng, dataset_ref, *edge_case_refs, share=0.25)
        rows.append(
            (
                run_id,
                dataset_ref,
                plans_name,
                configuration,
                fold,
                *schedule,
                *cluster_size,
                device,
                *flags,
                tag,
                submitted_at,
            )
        )
    rows.append(
        (500, "1", None, "3D", "0", None, 50, 1, 1, "cpu", *[False] * 6, None, START)
    )
    return rows


def _make_checkpoints(rng, runs) -> tuple[list, list]:
    saves, params = [], []
    for checkpoint_id in range(420):
        run_id = int(rng.integers(len(runs) + 3))
        n_params = _maybe_replace(rng, 6 if run_id % 2 else 12, 1, 2, 12)
        tag = _random_choice(
            rng, "final", "final", "best", "best", "latest", "imported", "", "Final"
        )
        progress = _maybe_replace(rng, int(rng.integers(6)), None), int(rng.integers(4))
        saved_at = START + timedelta(seconds=int(rng.integers(3)))
        if rng.random() > 0.03:
            saves.append(
                (
                    checkpoint_id,
                    run_id,
                    tag,
                    *progress,
                    _maybe_replace(rng, "softmax", "conv"),
                    n_params,
                    saved_at,
                )
            )
        scale = _maybe_replace(rng, 0.25, 0, 1e20)
        for param_index in _maybe_replace(
            rng,
            range(n_params),
            [],
            range(1, n_params),
            range(n_params + 1),
            range(-1, n_params - 1),
        ):
            values = (
                float(rng.integers(-8, 9) * scale),
                rng.normal(0, 0.02),
                rng.random() / 100,
            )
            corrupt_values = [
                (NAN, 0, 0),
                (INF, 0, 0),
                (1, None, 0),
                (1, 0, None),
                (1, -INF, 0),
            ]
            params.append(
                (
                    checkpoint_id,
                    param_index,
                    *_maybe_replace(rng, values, *corrupt_values, share=0.01),
                )
            )
    return saves, params


def _make_step_outputs(rng) -> list[tuple]:
    rows = []
    for run_id, attempt, epoch in product([*range(14), 999], (1, 2, 4), range(7)):
        if rng.random() < 0.5:
            continue
        epoch_start = START + timedelta(minutes=30 * int(rng.integers(12)))
        for phase in _maybe_replace(
            rng, ["train", "val"], ["train"], ["val"], share=0.3
        ):
            for worker, batch_no in product(range(1 + run_id % 3), range(2)):
                loss = _maybe_replace(
                    rng, rng.random(), None, None, NAN, INF, -INF, share=0.07
                )
                counts = [
                    [
                        int(rng.integers(50)) * (epoch > 0),
                        int(rng.integers(2)) * (epoch > 0),
                        0,
                    ]
                    for _ in "abc"
                ]
                count_arrays = [
                    (
                        _maybe_corrupt(rng, class_counts, None, share=0.2)
                        if phase == "val" or run_id == 3
                        else None
                    )
                    for class_counts in counts
                ]
                started_at = epoch_start + timedelta(
                    microseconds=_random_choice(rng, 0, 0, 0, 1, 2_500_001)
                )
                ended_at = _maybe_replace(
                    rng,
                    started_at + timedelta(milliseconds=int(rng.integers(-1, 4)) * 330),
                    None,
                )
                logged_at = started_at + timedelta(
                    hours=1, microseconds=_random_choice(rng, -5, 0, 1)
                )
                if rng.random() > 0.08:
                    count_arrays, ended_at = (
                        ([None] * 3, None) if run_id == 5 else (count_arrays, ended_at)
                    )
                    rows.append(
                        (
                            run_id,
                            attempt,
                            epoch,
                            phase,
                            worker,
                            batch_no,
                            loss,
                            *count_arrays,
                            started_at,
                            ended_at,
                            logged_at,
                        )
                    )
    return rows


def _make_metric_log(rng) -> list[tuple]:
    entries = [
        (500, epoch, "mean_fg_dice", None, min(epoch / 1500, 0.8) + rng.random() / 9)
        for epoch in range(2200)
    ]
    entries += [(41, epoch, "mean_fg_dice", None, 0.7) for epoch in range(5)]
    for run_id, epoch in product([*range(40), 999], range(7)):
        metrics = {
            "train_losses": 0.00015,
            "val_losses": 0.00305,
            "mean_fg_dice": rng.random(),
            "Mean_FG_Dice": 1.0,
        }
        metrics |= {
            "epoch_start_timestamps": 1.7e9,
            "epoch_end_timestamps": 1.7e9 + _random_choice(rng, 0.125, 2.675, 61.3),
        }
        series = [(name, None, value) for name, value in metrics.items()] + [
            ("mean_fg_dice", 1, 1.0)
        ]
        series += [
            ("dice_per_class_or_region", class_index, rng.random())
            for class_index in (None, 1, 3)
            if run_id % 4
        ]
        for name, class_index, value in series:
            for _ in range(_random_choice(rng, 0, 1, 1, 1, 2)):
                entries.append(
                    (
                        run_id,
                        epoch,
                        name,
                        class_index,
                        _maybe_replace(
                            rng, value, None, NAN, INF, share=0.2 + (run_id == 7)
                        ),
                    )
                )
    return [
        (entry_id, *entry, START + timedelta(seconds=int(rng.integers(2))))
        for entry_id, entry in enumerate(entries)
    ]


def _make_gradients(rng) -> list[tuple]:
    keys = product([*range(12), 999], (1, 2, 3, 7, 150), (0, 1), (0, 1), (0, 1, 5, 20))
    return [
        (
            run_id,
            step,
            *rest,
            _maybe_replace(
                rng, rng.normal(0, run_id % 3 / 8), None, NAN, INF, share=0.3
            ),
        )
        for run_id, step, *rest in keys
        if rng.random() < 0.4 and (step < 3 or run_id % 5)
    ]


def _make_scores(rng, heads: int, n_voxels: int) -> list | None:
    scores = np.round(rng.dirichlet([0.5] * heads, n_voxels).T * 16) / 16
    return _maybe_corrupt(
        rng,
        flat(_maybe_replace(rng, scores, np.eye(heads)[:, [0] * n_voxels])),
        NAN,
        INF,
        None,
    )


def _make_val_patches(rng) -> list[tuple]:
    rows = []
    for run_id, epoch, worker, slot in product(
        [*range(12), 999], range(3), range(2), range(2)
    ):
        heads, n_voxels = 2 + run_id % 3, _random_choice(rng, 1, 12, 30)
        labels = [
            _maybe_replace(
                rng, int(rng.integers(heads)), None, -1, -7, heads, 2**31 - 1
            )
            for _ in range(n_voxels)
        ]
        labels = {0: [-1] * n_voxels, 1: [0] * n_voxels}.get(
            (run_id + epoch) % 6, labels
        )
        case_id = None if run_id == 4 else _random_choice(rng, None, 1, 2, 3, 4)
        rows.append(
            (
                run_id,
                epoch,
                worker,
                0,
                slot,
                case_id,
                heads,
                _maybe_corrupt(rng, labels),
                _make_scores(rng, heads, n_voxels),
            )
        )
    return rows


def _make_window_scores(rng, cases) -> list[tuple]:
    rows = []
    for case_id in [*range(1, 14), 777]:
        dataset, seg = cases[case_id % 70]
        heads = max(DATASET_CHANNELS_AND_HEADS[dataset][1], 2)
        for run_id in rng.choice([*range(20), 999], 4, replace=False).tolist():
            extent = np.minimum(
                _random_choice(rng, (3, 7, 6), (17, 5, 35), (2, 8, 8)), seg.shape
            ).tolist()
            starts = (
                {*range(0, size - d, max(d * 2 // 3, 1)), size - d}
                for size, d in zip(seg.shape, extent)
            )
            for origin in product(*starts):
                if rng.random() > 0.1:
                    rows.append(
                        (
                            run_id,
                            case_id,
                            *origin,
                            *extent,
                            heads,
                            _make_scores(rng, heads, int(np.prod(extent))),
                        )
                    )
    return rows


def _make_predictions(rng, cases) -> list[tuple]:
    export_keys = {(1, "final", case_id) for case_id in cases} | {
        (1, "best", case_id) for case_id in range(2, 30)
    }
    export_keys |= {
        (
            int(rng.integers(122)),
            _random_choice(rng, "final", "final", "best", ""),
            1 + i % 75,
        )
        for i in range(260)
    }
    rows = []
    for run_id, tag, case_id in sorted(export_keys):
        seg = cases[case_id % 70][1]
        pred = np.where(
            rng.random(seg.shape) < _random_choice(rng, 0, 0.002, 0.3),
            rng.integers(5, size=seg.shape),
            seg,
        )
        pred = _maybe_replace(
            rng,
            pred,
            np.pad(pred, (0, 2), constant_values=1),
            pred[:, :3, :3],
            0 * pred,
            share=0.3 * (case_id > 1),
        )
        for *metadata, labels in predicted_tiles(run_id, tag, case_id, pred):
            if rng.random() > 0.03:
                rows.append((*metadata, _maybe_corrupt(rng, labels, None, -1)))
    return rows
