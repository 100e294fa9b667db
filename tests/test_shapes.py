"""Tests for connected components and surface distances."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward, brute
from tests.comparing import assert_same_rows, collect_rows
from voxelmill.operators import evaluation as operators
from voxelmill.operators import surfaces
from voxelmill.operators.components import ConnectedComponents
from voxelmill.operators.graphs import min_node_per_component
from voxelmill.plans import evaluation, evaluation_sql
from voxelmill.sources.tables import InputTables
from voxelmill.sources.workspace import Workspace


def load_exports(input_dir: str) -> dict[tuple, dict]:
    rows = brute.query(input_dir, f"FROM {evaluation_sql.PREDICTED_VOXELS}")
    return {
        export_key: {row[:3]: row[3] for row in voxels}
        for export_key, voxels in brute.group_by_key(rows, 3).items()
    }


def load_compared_voxels(input_dir: str) -> dict[tuple, list]:
    return brute.group_by_key(
        brute.query(
            input_dir,
            f"SELECT * EXCLUDE (dataset_name) FROM {evaluation_sql.COMPARED_VOXELS}",
        ),
        3,
    )


def expected_components(input_dir: str) -> list[tuple]:
    return [
        (
            *export_key,
            *points[0],
            labels[points[0]],
            len(points),
            np.min(points, 0).tolist(),
            np.max(points, 0).tolist(),
        )
        for export_key, labels in load_exports(input_dir).items()
        for points in brute.components(labels)
    ]


def expected_distances(input_dir: str) -> list[tuple]:
    foreground_sets = {
        export_key: [{row[:3] for row in rows if row[i] > 0} for i in (3, 4)]
        for export_key, rows in load_compared_voxels(input_dir).items()
    }
    return [
        (*export_key, *brute.surface_distances(*pair))
        for export_key, pair in foreground_sets.items()
        if all(pair)
    ]


def test_components_match_flood_fill(spark, data_dir):
    assert_same_rows(
        evaluation.connected_components(spark, data_dir), expected_components(data_dir)
    )


def test_graphs_exceeding_task_edge_limit_are_contracted(spark, tmp_path):
    serpentine_mask = np.zeros((1, 41, 100), int)
    (
        serpentine_mask[0, ::2],
        serpentine_mask[0, 1::4, -1],
        serpentine_mask[0, 3::4, 0],
    ) = (1, 1, 1)
    random_mask = np.random.default_rng(0).integers(3, size=(20, 36, 36))
    line_mask = np.ones((1, 1, 33), int)
    tiles = [
        tile
        for case_id, pred in enumerate((serpentine_mask, random_mask, line_mask))
        for tile in awkward.predicted_tiles(1, "final", case_id, pred)
    ]
    input_dir = awkward.write_tables(tmp_path, predicted_tiles=tiles)
    components_df = ConnectedComponents(
        InputTables(spark, input_dir)["predicted_tiles"], max_edges_per_task=10
    ).describe()
    assert_same_rows(components_df, expected_components(input_dir))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_min_node_per_component_matches_transitive_closure(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    adjacency = np.eye(20, dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert (
        min_node_per_component(20, src, dst)
        == np.linalg.matrix_power(adjacency, 20).argmax(axis=1)
    ).all()


def test_postprocessing_keeps_only_largest_component(spark, data_dir, tmp_path, out):
    def compute_foreground_dice(rows, foreground):
        actual = {row[:3] for row in rows if row[3] > 0}
        predicted = {row[:3] for row in rows} & foreground
        return brute.dice(
            len(actual & predicted), len(predicted - actual), len(actual - predicted)
        )

    expected = []
    expected_labels = {}
    ground_truth = load_compared_voxels(data_dir)
    for export_key, labels in load_exports(data_dir).items():
        components = brute.components(
            {point: label > 0 for point, label in labels.items()}
        )
        before, after = set().union(*components), set(
            max(components, key=len, default=[])
        )
        scores = (
            compute_foreground_dice(ground_truth[export_key], foreground)
            for foreground in (before, after)
        )
        expected.append(
            (*export_key, len(components), len(after), len(before - after), *scores)
        )
        expected_labels[export_key] = {
            point: label * (point in after) for point, label in labels.items()
        }
    assert_same_rows(evaluation.keep_largest_component(spark, data_dir, out), expected)

    cleaned_df = Workspace(spark, out).read("cleaned_tiles").drop("earlier")
    cleaned_dir = awkward.write_tables(
        tmp_path / "again", predicted_tiles=collect_rows(cleaned_df)
    )
    assert load_exports(cleaned_dir) == expected_labels


def test_surface_distances_match_brute_force(spark, data_dir):
    assert_same_rows(
        evaluation.surface_distances(spark, data_dir), expected_distances(data_dir)
    )


@pytest.mark.parametrize("block_size", [(4, 8, 8), surfaces.SEARCH_BLOCK])
def test_finds_nearest_surface_at_any_distance(spark, tmp_path, block_size):
    rng = np.random.default_rng(3)
    case_tiles = []
    predicted_tiles = []
    for case_id, (shape, density) in enumerate(
        [((2, 9, 700), 0.0006), ((45, 70, 30), 0.0003), ((9, 20, 70), 0.02)]
    ):
        seg, pred = (rng.random((2, *shape)) < density).astype(int)
        seg[:7, :12, :12], pred[-3:, -9:, -20:] = 1, 1
        case_tiles += awkward.case_tiles(
            case_id, "Dataset001_Plain", np.zeros((1, *shape)), seg
        )
        predicted_tiles += awkward.predicted_tiles(1, "final", case_id, pred)
    input_dir = awkward.write_tables(
        tmp_path, case_tiles=case_tiles, predicted_tiles=predicted_tiles
    )
    tables = InputTables(spark, input_dir)
    tiles_df = operators.with_masks(
        tables["predicted_tiles"], operators.labelled_masks(tables["case_tiles"])
    )
    assert_same_rows(
        surfaces.surface_distances(tiles_df, block_size), expected_distances(input_dir)
    )


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([3, 700]), st.integers(0, 10**6))
def test_squared_distances_are_exact_for_small_and_large_point_sets(seed, count, gap):
    points, targets = np.random.default_rng(seed).integers(40, size=(2, count, 3)) + [
        [[0, 0, 0]],
        [[0, gap, 3]],
    ]
    expected = ((points[:, None] - targets) ** 2).sum(axis=2).min(axis=1)
    assert (surfaces.nearest_squared_distances(points, targets) == expected).all()
