"""Tests for inference with user-supplied models."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests import awkward, brute
from tests.comparing import assert_same_rows
from voxelmill.models import NeighbourSoftmax, Softmax, TwoScaleNet
from voxelmill.operators import inference as operators
from voxelmill.operators.tiles import prepare_model_tiles
from voxelmill.plans import inference
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def test_sliding_window_and_per_tile_inference_match_for_pointwise_model(
    spark, awkward_dir
):
    @dataclass(frozen=True)
    class WindowedSoftmax(Softmax):
        pointwise = False

    tables = InputTables(spark, awkward_dir)
    models_df = inference.get_latest_final_models(tables, WindowedSoftmax())
    tiles_df = operators.validation_tiles(
        prepare_model_tiles(tables["case_tiles"], tables.datasets), models_df
    )
    windowed_df, per_tile_df = (
        operators.segment(
            tiles_df, models_df, ["checkpoint_id"], model, list(operators.OUTPUT_TYPES)
        )
        for model in (WindowedSoftmax(), Softmax())
    )
    assert_same_rows(windowed_df, per_tile_df, tolerance=1e-6)


def test_neighbourhood_model_scores_are_blended_across_windows(spark, tmp_path):
    rng = np.random.default_rng(0)
    model = NeighbourSoftmax()
    patch_size = (3, 7, 6)
    image = awkward.make_image(
        rng, awkward.make_blob_segmentation(rng, (18, 5, 37), 3), 1
    ).astype(float)
    weights = rng.integers(-8, 9, model.param_count(1, 3)) / 4
    data_dir = awkward.write_tables(
        tmp_path,
        dataset_files=awkward.dataset_files(),
        case_tiles=awkward.case_tiles(1, "Dataset001_Plain", image, None) * 2,
        training_runs=[
            (
                1,
                "1",
                None,
                "3d",
                "0",
                1,
                1,
                1,
                1,
                "cpu",
                *[False] * 6,
                None,
                awkward.START,
            )
        ],
        checkpoint_saves=[
            (7, 1, "final", 0, 1, model.architecture, len(weights), awkward.START)
        ],
        checkpoint_params=[
            (7, param_index, weight, 0, 0) for param_index, weight in enumerate(weights)
        ],
    )

    scores = brute.sliding_window_scores(
        image,
        patch_size,
        lambda window: model.forward(weights, window[:, None], 3)[0],
        3,
    )
    expected = [
        (
            1,
            *box[:3],
            7,
            awkward.flat(scores[slices].argmax(axis=0)),
            float(scores[slices].max(axis=0).mean()),
        )
        for box, slices in awkward.boxes(image.shape[1:])
    ]
    assert_same_rows(inference.predict(spark, data_dir, model), expected)


def test_small_cases_are_batched_and_predictor_is_initialized_once_per_task(
    spark, tmp_path
):
    init_count, batch_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    class CountingNet(TwoScaleNet):
        def predictor(self, *args):
            init_count.add(1)
            predict = TwoScaleNet.predictor(self, *args)
            return lambda images: batch_count.add(1) or predict(images)

    rng = np.random.default_rng(0)
    model = CountingNet(2)
    dataset_name = "Dataset001_Plain"
    shapes = [(18, 9, 37), *[(4, 8, 9), (1, 5, 7)] * 10]
    images = [
        awkward.make_image(
            rng, awkward.make_blob_segmentation(rng, shape, 3), 1
        ).astype(float)
        for shape in shapes
    ]
    weights = rng.integers(-8, 9, model.param_count(1, 3)) / 32
    data_dir = awkward.write_tables(
        tmp_path,
        dataset_files=awkward.dataset_files(),
        case_tiles=[
            tile
            for case_id, image in enumerate(images)
            for tile in awkward.case_tiles(case_id, dataset_name, image, None)
        ],
        training_runs=[
            (
                1,
                "1",
                None,
                "3d",
                "0",
                1,
                1,
                1,
                1,
                "cpu",
                *[False] * 6,
                None,
                awkward.START,
            )
        ],
        checkpoint_saves=[
            (7, 1, "final", 0, 1, model.architecture, len(weights), awkward.START)
        ],
        checkpoint_params=[
            (7, param_index, weight, 0, 0) for param_index, weight in enumerate(weights)
        ],
    )

    expected = []
    for case_id, image in enumerate(images):
        scores = brute.sliding_window_scores(
            image,
            (3, 7, 6),
            lambda window: model.forward(weights, window[:, None], 3)[0],
            3,
        )
        expected += [
            (
                case_id,
                *box[:3],
                awkward.flat(scores[slices].argmax(axis=0)),
                float(scores[slices].max(axis=0).mean()),
            )
            for box, slices in awkward.boxes(image.shape[1:])
        ]
    tables = InputTables(spark, data_dir)
    tiles_df = prepare_model_tiles(tables["case_tiles"], tables.datasets)
    models_df = inference.get_latest_final_models(tables, model)
    segmented_df = operators.segment(
        tiles_df, models_df, ["checkpoint_id"], model, ["pred", "confidence"], tasks=2
    )
    assert_same_rows(
        segmented_df.select("case_id", "z0", "y0", "x0", "pred", "confidence"), expected
    )
    assert (init_count.value, batch_count.value) == (2, 4)


def plain_network(layers: list[tuple], window: np.ndarray) -> np.ndarray:
    """Run a reference conv network forward pass and return the logits minus their per-voxel maximum."""
    for kernel, bias in layers[:2]:
        neighbourhoods = sliding_window_view(
            np.pad(window, [(0, 0), (1, 1), (1, 1), (1, 1)]), (3, 3, 3), axis=(1, 2, 3)
        )
        conv_output = (
            np.einsum("oiabc,izyxabc->ozyx", kernel, neighbourhoods)
            + bias[:, None, None, None]
        )
        window = np.where(conv_output > 0, conv_output, 0.01 * conv_output)
    logits = (
        np.einsum("hi,izyx->hzyx", layers[2][0], window)
        + layers[2][1][:, None, None, None]
    )
    return logits - logits.max(axis=0)


def test_stored_network_predictions_match_sliding_window_reference(
    spark, tmp_path, out
):
    rng = np.random.default_rng(0)
    dataset_name = "Dataset001_Plain"
    image = awkward.make_image(
        rng, awkward.make_blob_segmentation(rng, (6, 9, 37), 3), 1
    ).astype(float)

    def make_network(width: int, scale: float = 1 / 16) -> list[tuple]:
        shapes = [(width, 1, 3, 3, 3), (width, width, 3, 3, 3), (3, width)]
        return [
            (rng.integers(-8, 9, shape) * scale, rng.integers(-8, 9, shape[0]) / 8)
            for shape in shapes
        ]

    valid_network = make_network(3)
    large_weight_network = make_network(2, 2.0**70)
    saves = {
        1: (dataset_name, "widePlans", "3d", "final", 3, make_network(3), None),
        2: (dataset_name, "widePlans", "3d", "final", 3, valid_network, None),
        3: (dataset_name, "widePlans", "2d", "final", 2, large_weight_network, None),
        4: (dataset_name, "widePlans", "3d", "Final", 3, make_network(3), None),
        5: (
            dataset_name,
            "widePlans",
            "3d",
            "final",
            3,
            valid_network[:2],
            "missing_layer",
        ),
        6: (dataset_name, "widePlans", "3d", "final", 3, [], "missing_layer"),
        7: (
            dataset_name,
            "widePlans",
            "3d",
            "final",
            3,
            valid_network + valid_network[2:],
            "extra_layer",
        ),
        8: (dataset_name, "widePlans", "3d", "final", 4, valid_network, "wrong_length"),
        9: (
            dataset_name,
            "widePlans",
            "3d",
            "final",
            3,
            make_network(3, np.nan),
            "non_finite_weight",
        ),
        10: (
            dataset_name,
            "basePlans",
            "3d",
            "final",
            3,
            valid_network,
            "other_architecture",
        ),
        11: (
            dataset_name,
            "wideplans",
            "3d",
            "final",
            3,
            valid_network,
            "unknown_plan",
        ),
        12: (
            "Dataset009_Torn",
            "basePlans",
            "3d",
            "final",
            3,
            valid_network,
            "unusable_dataset",
        ),
    }
    layers = [
        (network_id, layer_number, *map(awkward.flat, layer))
        for network_id, save in saves.items()
        for layer_number, layer in enumerate(save[5], 1)
    ]
    data_dir = awkward.write_tables(
        tmp_path / "tables",
        dataset_files=awkward.dataset_files(),
        case_tiles=awkward.case_tiles(1, dataset_name, image, None)[1:] * 2
        + awkward.case_tiles(2, dataset_name, image[[0, 0]], None),
        network_saves=[
            (network_id, *save[:5], awkward.START) for network_id, save in saves.items()
        ],
        network_layers=layers * 2,
    )

    (_, missing_slices), *present_tiles = awkward.boxes(image.shape[1:])
    image[missing_slices] = 0
    expected, expected_scores = [], []
    for network_id, configuration, patch_size in (
        (2, "3d", (3, 7, 6)),
        (3, "2d", (1, 8, 5)),
    ):
        scores = brute.sliding_window_scores(
            image, patch_size, partial(plain_network, saves[network_id][5]), 3
        )
        pred = (scores >= scores.max(axis=0) - 1e-9).argmax(axis=0)
        confidence = scores.max(axis=0)
        for box, slices in present_tiles:
            tile = (
                *box[:3],
                awkward.flat(pred[slices]),
                float(confidence[slices].mean()),
            )
            expected.append((network_id, dataset_name, configuration, 1, *tile))
            expected_scores.append((network_id, *box[:3], awkward.flat(scores[slices])))
    assert_same_rows(
        inference.predict_planned_network(
            spark, data_dir, out, save_probabilities=True
        ),
        expected,
    )

    workspace = Workspace(spark, out)
    stored_df = workspace.read("network_segmentations").select(
        "network_id", "z0", "y0", "x0", "scores"
    )
    assert_same_rows(stored_df, expected_scores, tolerance=1e-6)
    expected_reasons = [
        (network_id, save[6]) for network_id, save in saves.items() if save[6]
    ]
    assert_same_rows(
        workspace.read("quarantine/network_saves").select("network_id", "reason"),
        expected_reasons,
    )
