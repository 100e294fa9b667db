"""Batch inference with multiple models over tiled images.

A *models* table has one row per model: dataset_name, channels, heads, the `LOCATION` of its weights and the `fold`
whose validation cases it is applied to. A model that uses neighbouring voxels also needs a patch_size. To avoid
moving image data, images are joined only to these metadata rows, and each task reads the weights of each model it
needs once, directly from the block files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_set,
    expr,
    lit,
    pmod,
)

from voxelmill.cluster import lookup_join, materialize
from voxelmill.functions.geometry import BLOCK, BLOCK_ORIGIN, BOX, TILE, format_per_axis
from voxelmill.functions.kernels import batch_by_size, map_partitions, map_rows
from voxelmill.functions.loss import LOSS_SUM_NAMES, loss_sums
from voxelmill.functions.volumes import (
    UNLABELLED,
    confusion_counts,
    softmax,
    argmax_head,
)
from voxelmill.models import LOGIT_TOLERANCE, Model, Predictor, Softmax
from voxelmill.operators import checkpoints
from voxelmill.operators.evaluation import CONFUSION_TYPE
from voxelmill.operators.folds import ALL, case_fold, is_validation_case
from voxelmill.operators.patch_scores import loss_from_sums
from voxelmill.operators.stitching import (
    BlendAccumulator,
    blend_schema,
    gaussian_weights,
    merge_blends,
)
from voxelmill.operators.tiles import TILE_KEY, deduplicate_tiles
from voxelmill.operators.windows import AreaWindows, group_tiles_by_area
from voxelmill.sources.blocks import LOCATION, WeightCache
from voxelmill.sources.checkpoint_store import Checkpoints

TILES_PER_BATCH = 512
WINDOWS_PER_BATCH = 512
VOXELS_PER_BATCH = 1 << 13

# A model with a `predictor` has far more weights than fit in CPU cache, so it needs large batches to be efficient.
VOXELS_PER_LARGE_BATCH = 1 << 18

# A task builds its batches from a pool of areas holding this many values. A small area counts as `_MIN_AREA_VOXELS`.
VALUES_PER_POOL = 1 << 20
_MIN_AREA_VOXELS = 1 << 10

# Per-tile outputs of `segment` and their Spark types: each voxel's predicted head, the mean top score, all scores
# by head, and labelled voxel counts by label and prediction.
OUTPUT_TYPES = {
    "pred": "array<int>",
    "confidence": "double",
    "scores": "array<float>",
    "confusion": CONFUSION_TYPE,
}

_MODEL_COLUMNS = ("dataset_name", "channels", "heads", *LOCATION, "fold")


def get_compatible_saves(
    store: Checkpoints, runs: DataFrame, tag: str, model: Model
) -> DataFrame:
    """Return complete checkpoints with `tag` and the model's architecture and parameter count, joined to `runs`."""
    tagged = store.saves().filter(
        (col("tag") == tag) & (col("architecture") == model.architecture)
    )
    return store.whole(
        tagged.select(
            "checkpoint_id", "run_id", "tag", "architecture", "param_count", "saved_at"
        )
        .join(runs, "run_id")
        .filter(
            col("param_count")
            == model.param_count(col("channels").cast("long"), col("heads"))
        )
    )


def get_latest_models(
    store: Checkpoints,
    runs: DataFrame,
    tag: str,
    group_cols: Sequence[str],
    model: Model = Softmax(),
) -> DataFrame:
    """Build a models table, with the columns of `runs`, from the latest `get_compatible_saves` row per group."""
    compatible_saves = get_compatible_saves(
        store, runs.dropna(subset=list(group_cols)), tag, model
    )
    latest_saves = materialize(
        checkpoints.get_latest_saves(compatible_saves, group_cols), "chosen_saves"
    )
    return materialize(store.located(latest_saves), "models")


def segment(
    tiles: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    model: Model = Softmax(),
    outputs: Sequence[str] = ("pred",),
    carry: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Segment valid tiles with each model that matches their channel count. Duplicate tiles may yield duplicate rows.

    Each row has the `keys` that identify its model, dataset_name, case_id, the tile's box, the `carry` passthrough
    columns and the requested `outputs` (see `OUTPUT_TYPES`). `scores` is null for models without save_probabilities;
    `confusion` requires tiles without undeclared labels. Spark sizes tasks by input bytes, so for a compute-heavy
    model, set `tasks` to the number of partitions to distribute its windows across.
    """
    flag_cols = ["save_probabilities"] if "scores" in outputs else []
    if model.pointwise:
        segmented = _segment_by_tile(
            tiles,
            models.select(*_MODEL_COLUMNS, *keys, *flag_cols),
            keys,
            model,
            outputs,
            carry,
        )
    else:
        models = models.select(*_MODEL_COLUMNS, "patch_size", *keys, *flag_cols)
        blended = _segment_by_window(
            tiles, models, [*keys, *flag_cols], model, outputs, tasks
        )
        segmented = _join_stored_tiles(blended, tiles, outputs, carry)
    return segmented.select(*keys, "dataset_name", "case_id", *BOX, *carry, *outputs)


def validation_tiles(tiles: DataFrame, models: DataFrame) -> DataFrame:
    """Return the deduplicated tiles in the validation split of at least one model."""
    folds = models.groupBy("dataset_name").agg(collect_set("fold").alias("folds"))
    is_validation_tile = arrays_overlap(
        "folds", array(lit(ALL), case_fold().cast("string"))
    )
    return deduplicate_tiles(
        lookup_join(tiles, folds, ["dataset_name"], TILE_KEY)
        .filter(is_validation_tile)
        .drop("folds")
    )


def validate(
    tiles: DataFrame,
    models: DataFrame,
    model: Model = Softmax(),
    tasks: int | None = None,
) -> DataFrame:
    """Segment the validation cases of models keyed by run_id and tag, and compute their confusion counts."""
    outputs = ["pred", "scores", "confusion"]
    return segment(
        validation_tiles(tiles, models),
        models,
        ["run_id", "tag"],
        model,
        outputs,
        tasks=tasks,
    )


def compute_split_losses(
    tiles: DataFrame, models: DataFrame, keys: Sequence[str], model: Model = Softmax()
) -> DataFrame:
    """Compute `voxels` and `loss` for pointwise models, treating each split as a single batch.

    `validates` marks the validation split. `tiles` must be deduplicated and contain only valid labels.
    """
    split_keys = [*keys, "validates"]

    def compute_loss_sums(rows: Iterator) -> Iterator[tuple]:
        for group, logits in _iter_logit_batches(rows, model, len(split_keys)):
            labels = np.concatenate([tile.seg for tile in group])
            sums = loss_sums(
                softmax(logits.compress(labels >= 0, axis=1)), labels[labels >= 0]
            )
            yield from (
                (*group[0][: len(split_keys)], head, *values)
                for head, values in enumerate(sums.T)
            )

    labelled = tiles.filter("seg IS NOT NULL").select(
        "dataset_name", *TILE_KEY, "channels", "intensity", "seg"
    )
    joined = _join_models(
        labelled,
        models.select(*dict.fromkeys([*_MODEL_COLUMNS, *keys])),
        ["dataset_name", "channels"],
    )
    sums = map_partitions(
        joined,
        compute_loss_sums,
        ", ".join(["head int", *(f"{name} double" for name in LOSS_SUM_NAMES)]),
        split_keys,
    )
    return loss_from_sums(sums, split_keys).select(*split_keys, "voxels", "loss")


def _join_models(
    df: DataFrame,
    models: DataFrame,
    join_keys: list[str],
    spread_by: Sequence[str] = TILE_KEY,
) -> DataFrame:
    joined = lookup_join(
        df.withColumn("case_fold", case_fold()), models, join_keys, spread_by
    )
    return joined.withColumn("validates", is_validation_case()).drop(
        "fold", "case_fold"
    )


def _iter_logit_batches(
    tiles: Iterator, model: Model, num_keys: int
) -> Iterator[tuple]:
    """Yield (tiles, voxel logits) batches, grouped by the first `num_keys` columns, which determine the model."""
    weight_cache = WeightCache()
    for batch in batched(tiles, TILES_PER_BATCH):
        tiles_by_model = defaultdict(list)
        for tile in batch:
            tiles_by_model[tile[:num_keys]].append(tile)
        for group in tiles_by_model.values():
            voxels = np.concatenate(
                [tile.intensity.reshape(tile.channels, -1) for tile in group],
                1,
                dtype=np.float64,
            )
            yield group, model.forward(
                weight_cache(group[0]), voxels[:, None, None, None], group[0].heads
            )[0]


def _get_tile_labels(tile) -> np.ndarray:
    return (
        np.full(tile.dz * tile.dy * tile.dx, UNLABELLED)
        if tile.seg is None
        else tile.seg
    )


def _segment_by_tile(
    tiles: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    model: Model,
    outputs: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Score each tile once, in its current partition. A pointwise model scores a voxel the same in every window."""
    passthrough_cols = [*keys, "dataset_name", "case_id", *BOX, *carry]

    def predict(rows: Iterator) -> Iterator[tuple]:
        for group, logits in _iter_logit_batches(rows, model, len(keys)):
            offsets = np.cumsum([0, *(tile.dz * tile.dy * tile.dx for tile in group)])
            tile_slices = list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))
            pred = argmax_head(logits, LOGIT_TOLERANCE)
            columns = {
                "pred": [pred[tile_slice] for tile_slice in tile_slices],
                "scores": [None] * len(group),
            }
            if "confidence" in outputs:
                columns["confidence"] = np.add.reduceat(
                    softmax(logits).max(axis=0), offsets[:-1]
                ) / np.diff(offsets)
            if "confusion" in outputs:
                columns["confusion"] = confusion_counts(
                    np.concatenate(list(map(_get_tile_labels, group))), pred, offsets
                )
            if "scores" in outputs and group[0].save_probabilities:
                scores = softmax(logits)
                columns["scores"] = [
                    scores[:, tile_slice] for tile_slice in tile_slices
                ]
            for tile, values in zip(group, zip(*(columns[name] for name in outputs))):
                yield tile[: len(passthrough_cols)] + values

    mask_cols = ["seg"] if "confusion" in outputs else []
    inputs = tiles.select(
        "dataset_name", "case_id", *BOX, *carry, "channels", "intensity", *mask_cols
    )
    joined = (
        _join_models(inputs, models, ["dataset_name", "channels"])
        .filter("validates")
        .drop("validates")
    )
    return map_partitions(
        joined,
        predict,
        ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
        passthrough_cols,
    )


def _segment_by_window(
    tiles: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    model: Model,
    outputs: Sequence[str],
    tasks: int | None,
) -> DataFrame:
    """Score sliding windows with 50% overlap and blend them, first within each area and then across areas."""
    join_keys = ["dataset_name", "channels", "patch_size"]
    case_keys = [*keys, "dataset_name", "case_id"]
    areas = group_tiles_by_area(
        lookup_join(
            tiles,
            models.select(join_keys).distinct(),
            ["dataset_name", "channels"],
            TILE_KEY,
        )
    )
    joined = _join_models(areas, models, join_keys, ["case_id", *BLOCK_ORIGIN]).filter(
        "validates"
    )
    joined = _repartition_round_robin(joined, case_keys, tasks) if tasks else joined
    sums = map_partitions(
        joined,
        lambda rows: _score_areas(rows, model, len(case_keys)),
        blend_schema(["sums"]),
        case_keys,
    )

    fields, derived_cols = ["pred"], {}
    if "confidence" in outputs:
        fields.append("score")
        derived_cols["confidence"] = expr(
            "aggregate(score, 0D, (total, s) -> total + s) / size(score)"
        )
    if "scores" in outputs:
        fields.append("scores")
        derived_cols["scores"] = expr(
            "IF(save_probabilities, CAST(scores AS array<float>), NULL)"
        )
    return merge_blends(sums, case_keys, fields, TILE).withColumns(derived_cols)


def _repartition_round_robin(
    areas: DataFrame, case_keys: Sequence[str], tasks: int
) -> DataFrame:
    """Distribute each case's areas round-robin, with a hashed offset per round, so a large case uses all tasks."""
    z, y, x = format_per_axis("(b{a} div edge[{i}])")
    _, grid_rows, grid_cols = format_per_axis("ceil(size[{i}] / edge[{i}])")
    area_index = f"(({z} * {grid_rows} + {y}) * {grid_cols} + {x})"
    partition_id = pmod(
        expr(area_index) + F.hash(*case_keys, expr(f"{area_index} div {tasks}")),
        lit(tasks),
    )
    return areas.repartitionById(tasks, partition_id.cast("int"))


def _join_stored_tiles(
    blended: DataFrame, tiles: DataFrame, outputs: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Join blended tiles to the stored tiles to add the `carry` columns and, if requested, the confusion counts."""
    if "confusion" not in outputs:
        return (
            blended.join(tiles.select(*TILE_KEY, *carry).hint("merge"), list(TILE_KEY))
            if carry
            else blended
        )

    def compute_confusion(tile) -> list[tuple]:
        return [
            tuple(
                confusion_counts(
                    _get_tile_labels(tile), tile.pred, np.array([0, len(tile.pred)])
                )
            )
        ]

    joined = blended.join(
        tiles.select(*TILE_KEY, *carry, "seg").hint("merge"), list(TILE_KEY)
    )
    return map_rows(
        joined,
        compute_confusion,
        f"confusion {CONFUSION_TYPE}",
        joined.drop("seg").columns,
    )


def _build_predictor(
    model: Model, weights: np.ndarray, channels: int, heads: int
) -> tuple[Predictor, int]:
    """Return a function that maps images to the model's logits, and its batch size in voxels."""
    if hasattr(model, "predictor"):
        return model.predictor(weights, channels, heads), VOXELS_PER_LARGE_BATCH
    return lambda images: model.forward(weights, images, heads)[0], VOXELS_PER_BATCH


def _score_areas(areas: Iterator, model: Model, num_keys: int) -> Iterator[tuple]:
    """Yield each area's blended boxes, prefixed with its first `num_keys` columns.

    Windows with the same model and extent are batched together across areas.
    """
    predictor_cache = WeightCache(partial(_build_predictor, model))
    areas_with_windows = ((area, AreaWindows(area)) for area in areas)
    for pool in batch_by_size(
        areas_with_windows,
        lambda pair: max(pair[1].image.size, _MIN_AREA_VOXELS),
        VALUES_PER_POOL,
    ):
        area_groups = defaultdict(list)
        for area, windows in pool:
            weights_key = area.stored_id, tuple(area.block_files)
            area_groups[weights_key, area.channels, area.heads, windows.extent].append(
                (area, windows)
            )
        for (_, channels, heads, extent), group in area_groups.items():
            (predict, batch_voxels), blend_weights = predictor_cache(
                group[0][0], channels, heads
            ), gaussian_weights(extent)
            images = (
                windows.image[region]
                for _, windows in group
                for region in windows.regions()
            )
            scores = _score_windows(
                images,
                predict,
                min(max(batch_voxels // blend_weights.size, 1), WINDOWS_PER_BATCH),
            )
            for area, windows in group:
                blend = BlendAccumulator.empty(
                    windows.origin, heads, windows.present.shape
                )
                for region in windows.regions():
                    blend.add(region, next(scores), blend_weights)
                blend.sums *= windows.present
                yield from (
                    area[:num_keys] + box for box in blend.boxes(["sums"], BLOCK)
                )


def _score_windows(
    windows: Iterator[np.ndarray], predict: Predictor, batch_size: int
) -> Iterator[np.ndarray]:
    for batch in batched(windows, batch_size):
        images = np.stack(batch, axis=1)
        yield from softmax(predict(images)).reshape(-1, *images.shape[1:]).swapaxes(
            0, 1
        )
