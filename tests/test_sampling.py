"""Tests for random sampling of batches and patches."""

from collections import Counter
from itertools import product

import numpy as np

from tests import awkward, brute
from tests.comparing import assert_same_rows, collect_rows
from voxelmill.operators import patches
from voxelmill.operators.tiles import filter_valid_tiles
from voxelmill.plans import common_sql, sampling
from voxelmill.sources.catalog import filter_plans_by_name
from voxelmill.sources.tables import InputTables


def assert_uniform(counts: Counter, num_categories: int) -> None:
    """Assert that Pearson's chi-squared statistic is within five standard deviations of its mean."""
    expected = counts.total() / num_categories
    assert len(counts) == num_categories
    assert (
        abs(
            sum((count - expected) ** 2 / expected for count in counts.values())
            - num_categories
            + 1
        )
        < 5 * (2 * num_categories) ** 0.5
    )


def test_every_slot_samples_a_case_from_its_split(spark, data_dir):
    cases = brute.group_by_key(brute.query(data_dir, f"FROM {common_sql.CASES}"), 1)
    expected = {}
    for run_id, name, fold, workers in brute.query(
        data_dir, f"SELECT run_id, dataset_name, fold, workers FROM {common_sql.RUNS}"
    ):
        for phase, num_batches in (("train", 3), ("val", 1)) if fold else ():
            split = {
                case
                for case, case_fold in cases[name,]
                if fold == "all" or (str(case_fold) == fold) == (phase == "val")
            }
            slots = product(
                [run_id],
                range(2),
                [phase],
                range(workers),
                range(num_batches),
                range(4),
            )
            expected |= {slot: split for slot in slots if split}

    samples = collect_rows(sampling.sample_batches(spark, data_dir))
    assert sorted(row[:6] for row in samples) == sorted(expected)
    assert all(
        row[6] == len(expected[row[:6]]) and row[7] in expected[row[:6]]
        for row in samples
    )


def test_cases_are_sampled_uniformly_and_independently(spark, awkward_dir):
    samples_df = sampling.sample_batches(spark, awkward_dir, epochs=400).filter(
        "run_id = 500 AND phase = 'train'"
    )
    rows = samples_df.orderBy("epoch", "batch_no", "slot").collect()
    assert_uniform(Counter(row.case_id for row in rows), rows[0].split_cases)
    for lag in (1, 4, 12):
        repeat_rate = np.mean(
            [a.case_id == b.case_id for a, b in zip(rows, rows[lag:])]
        )
        assert abs(repeat_rate * rows[0].split_cases - 1) < 0.3


def test_sampling_is_independent_of_row_order_and_duplicates(
    spark, awkward_dir, tmp_path
):
    tables = {name: rows[::-1] for name, rows in awkward.generate_tables().items()}
    tables["case_tiles"] += tables["case_tiles"][:200]
    reordered_dir = awkward.write_tables(tmp_path, **tables)
    for job in (sampling.sample_batches, sampling.extract_patches):
        assert_same_rows(job(spark, reordered_dir), job(spark, awkward_dir))


def test_patches_match_image_region_around_centre(spark, data_dir):
    voxels = brute.query(
        data_dir,
        f"""SELECT case_id, patch_size, z, y, x, features, greatest(label, -1) FROM {common_sql.VOXELS}
            JOIN {common_sql.PLANS} USING (dataset_name) WHERE plans_name = 'basePlans' AND configuration = '3d'""",
    )
    cases = {
        case: {row[1:4]: row[4:] for row in rows}
        for (case,), rows in brute.group_by_key(voxels, 1).items()
    }
    patch_sizes = {row[0]: np.array(row[1]) for row in voxels}

    patch_rows = sampling.extract_patches(spark, data_dir).collect()
    assert sorted(row[:2] for row in patch_rows) == sorted(product(cases, range(3)))
    for row in patch_rows:
        image, patch_size = cases[row.case_id], patch_sizes[row.case_id]
        features, label = image[tuple(row.centre)]
        assert row.forced == (
            row.slot == 0 and any(label > 0 for _, label in image.values())
        )
        assert label > 0 or not row.forced
        max_origin = np.maximum(np.max(list(image), axis=0) + 1 - patch_size, 0)
        assert (
            row.origin == np.clip(row.centre - patch_size // 2, 0, max_origin).tolist()
        )
        positions = product(
            *(
                range(start, start + length)
                for start, length in zip(row.origin, patch_size)
            )
        )
        intensity, seg = zip(
            *(image.get(pos, ([0.0] * len(features), -1)) for pos in positions)
        )
        assert (row.intensity, row.seg) == (
            awkward.flat(np.transpose(intensity)),
            list(seg),
        )


def test_centres_are_uniform_over_voxels_not_over_tiles(spark, tmp_path):
    seg = np.zeros((1, 2, 35), int)
    seg[0, :, :8], seg[0, 1, 34] = 1, 2
    case_tiles = awkward.case_tiles(
        1, "Dataset001_Plain", np.zeros((1, *seg.shape)), seg
    )
    tables = InputTables(
        spark,
        awkward.write_tables(
            tmp_path,
            dataset_files=awkward.dataset_files(),
            case_tiles=case_tiles + case_tiles[-1:] * 9,
        ),
    )
    patch_rows = patches.extract_patches(
        tables["case_tiles"],
        filter_plans_by_name(tables.plans, "basePlans", "3d"),
        slots=4500,
    ).collect()
    assert_uniform(Counter(tuple(row.centre) for row in patch_rows if row.forced), 17)
    assert_uniform(
        Counter(tuple(row.centre) for row in patch_rows if not row.forced), seg.size
    )


def test_one_third_of_each_batch_is_centred_on_foreground(spark, awkward_dir):
    tiles_df = filter_valid_tiles(InputTables(spark, awkward_dir)["case_tiles"])
    tile_stats_df = patches.compute_tile_stats(tiles_df)
    case_df = (
        patches.compute_case_stats(tile_stats_df)
        .filter("foreground > 0")
        .sort("case_id")
        .limit(1)
    )
    batches_df = case_df.selectExpr(
        "*",
        "array(2, 2, 2) AS patch_size",
        "0 AS seed",
        "explode(array(1, 2, 4, 5, 9)) slots",
    )
    samples_df = batches_df.selectExpr("*", "explode(sequence(0, slots - 1)) AS slot")
    forced_counts_df = (
        patches.PatchExtractor(tiles_df, tile_stats_df)
        .cut(samples_df, ["slots", "slot"])
        .filter("forced")
        .groupBy("slots")
        .count()
    )
    assert dict(forced_counts_df.collect()) == {1: 1, 2: 1, 4: 1, 5: 2, 9: 3}
