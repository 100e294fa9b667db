"""Tests that splitting large groups preserves results and that query plans limit scans and shuffles."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, least, lit

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from voxelmill import cluster
from voxelmill.functions import kernels
from voxelmill.operators import checkpoints, history, optimizer, patches, tiles
from voxelmill.operators.evaluation import labelled_masks, with_masks
from voxelmill.operators.groups import hash_bucket, with_offsets
from voxelmill.plans import (
    epochs,
    evaluation,
    history_sql,
    inference,
    optimizer_sql,
    scores,
)
from voxelmill.sources.tables import InputTables


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("span_epochs", [1, 3, 500])
def test_history_split_into_spans_matches_sql(spark, awkward_dir, span_epochs):
    smoothed_df = history.with_best_epoch(
        history.dice_history(InputTables(spark, awkward_dir)["metric_log"]), span_epochs
    )
    assert_matches_sql(smoothed_df, f"FROM {history_sql.SMOOTHED}", awkward_dir)


def test_multi_pass_gradient_replay_matches_sql(spark, awkward_dir):
    tables = InputTables(spark, awkward_dir)
    latest_saves_df = cluster.checkpoint_small_table(
        checkpoints.get_latest_complete_saves(*tables.checkpoints, ["run_id"])
    )
    state_df = optimizer.load_optimizer_state(
        latest_saves_df, tables["checkpoint_params"]
    )
    gradients_df = tables["worker_gradients"]
    replayed_df = optimizer.replay_steps(
        state_df,
        gradients_df,
        optimizer.pending_steps(gradients_df, latest_saves_df),
        steps_per_pass=2,
    )
    assert_matches_sql(replayed_df, optimizer_sql.ADAMW_REPLAY, awkward_dir)


def test_offsets_are_contiguous_in_skewed_group(spark):
    df = spark.range(30_000).withColumn("key", least("id", lit(2)))
    offsets_df = with_offsets(df, ["key"], hash_bucket("id"), ["id"])
    summary_df = offsets_df.groupBy("key", "total").agg(
        count_distinct("offset"), F.min("offset"), F.max("offset")
    )
    assert_same_rows(
        summary_df, [(0, 1, 1, 0, 0), (1, 1, 1, 0, 0), (2, 29_998, 29_998, 0, 29_997)]
    )


def test_only_small_tables_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_VALUES", 100)
    for num_rows, join_strategy in ((100, "BroadcastHashJoin"), (101, "SortMergeJoin")):
        assert join_strategy in get_final_plan(
            spark.range(5).join(cluster.broadcast_if_small(spark.range(num_rows)), "id")
        )


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(tiles, "MAX_LISTED_CASES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_list_shuffles(df, schema_substring: str) -> list[tuple[str, int]]:
    """Run the query and return the partitioning and row count of each shuffle whose schema contains the substring."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName() == "Exchange"
            and schema_substring in node.schema().catalogString()
        ):
            shuffles.append(
                (
                    node.outputPartitioning().toString(),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def test_large_models_are_loaded_from_files_and_image_shuffle_is_salted(
    spark, awkward_dir, request
):
    broadcast_result = collect_rows(inference.predict(spark, awkward_dir))
    request.getfixturevalue("no_broadcasts")
    predicted_df = inference.predict(spark, awkward_dir)
    assert "weight" not in get_final_plan(predicted_df)
    assert [
        "_salt" in partitioning
        for partitioning, _ in get_list_shuffles(predicted_df, "intensity")
    ] == [True]
    assert_same_rows(predicted_df, broadcast_result)


def test_deduplication_shuffles_only_duplicate_tiles(spark, sample_dir, no_broadcasts):
    tiles_df = InputTables(spark, sample_dir)["case_tiles"]
    num_duplicate_keys = (
        tiles_df.groupBy(*tiles.TILE_KEY).count().filter("count > 1").count()
    )
    deduplicated_df = tiles.deduplicate_stored_tiles(tiles_df)
    assert [
        num_rows for _, num_rows in get_list_shuffles(deduplicated_df, "array<float>")
    ] == [num_duplicate_keys]
    assert_same_rows(deduplicated_df, tiles_df.distinct())


def test_only_tiles_near_sampled_patches_are_shuffled(spark, sample_dir, no_broadcasts):
    valid_df = tiles.filter_valid_tiles(InputTables(spark, sample_dir)["case_tiles"])
    tile_stats_df = patches.compute_tile_stats(valid_df)
    cases_df = patches.compute_case_stats(tile_stats_df).filter("case_id % 20 = 3")
    samples_df = cases_df.selectExpr(
        "*", "array(2, 4, 4) AS patch_size", "1 AS seed", "0 AS slot", "1 AS slots"
    )
    patches_df = patches.PatchExtractor(valid_df, tile_stats_df).cut(
        samples_df, ["slot"]
    )
    assert (
        0
        < sum(num_rows for _, num_rows in get_list_shuffles(patches_df, "intensity"))
        <= valid_df.filter("case_id % 20 = 3").count()
    )


def test_patch_shuffle_stays_bounded_when_bloom_filter_saturates(
    spark, sample_dir, no_broadcasts, monkeypatch
):
    valid_df = tiles.filter_valid_tiles(InputTables(spark, sample_dir)["case_tiles"])
    tile_stats_df = patches.compute_tile_stats(valid_df)
    cases_df = patches.compute_case_stats(tile_stats_df).filter("case_id % 4 = 3")
    samples_df = cases_df.selectExpr(
        "*", "array(2, 4, 4) AS patch_size", "1 AS seed", "0 AS slot", "1 AS slots"
    )
    expected = collect_rows(
        patches.PatchExtractor(valid_df, tile_stats_df).cut(samples_df, ["slot"])
    )

    monkeypatch.setattr(cluster, "SIEVE_WORDS", 2)
    num_required_tiles = valid_df.filter("case_id % 4 = 3").count()
    assert (
        cluster.split_by_candidate_keys(valid_df, cases_df, ["case_id"])[0].count()
        > 1.5 * num_required_tiles
    )
    patches_df = patches.PatchExtractor(valid_df, tile_stats_df).cut(
        samples_df, ["slot"]
    )
    assert (
        max(num_rows for _, num_rows in get_list_shuffles(patches_df, "intensity"))
        <= 1.05 * num_required_tiles
    )
    assert_same_rows(patches_df, expected)


def test_bloom_filter_keeps_each_matching_row_once_and_pushes_down_key_ranges(
    spark, monkeypatch
):
    source_df = cluster.materialize(
        spark.range(30_000).selectExpr("id div 100 AS case_id", "int(id % 100) AS bz"),
        "rows",
    )
    query_plans = []
    original_write = cluster.write_scratch
    monkeypatch.setattr(cluster, "SIEVE_WORDS", 256)
    monkeypatch.setattr(
        cluster,
        "write_scratch",
        lambda df, name: query_plans.append(get_final_plan(df))
        or original_write(df, name),
    )
    filtered_rows = collect_rows(
        cluster.sifted(source_df, source_df.filter("bz % 10 = 0"), ["case_id", "bz"])
    )
    assert (
        len(filtered_rows) == len(set(filtered_rows)) < 3_000 + 400
        and sum(bz % 10 == 0 for _, bz in filtered_rows) == 3_000
    )
    assert len(query_plans) == 3 and all(
        "GreaterThanOrEqual(case_id" in plan for plan in query_plans
    )


def test_masks_are_shuffled_once_and_only_for_exported_cases(
    spark, sample_dir, no_broadcasts
):
    tables = InputTables(spark, sample_dir)
    predicted_df = tables["predicted_tiles"].filter("case_id % 4 = 0")
    joined_df = with_masks(
        predicted_df,
        labelled_masks(tiles.prefilter_by_cases(tables["case_tiles"], predicted_df)),
    )
    shuffle_counts = [
        num_rows for _, num_rows in get_list_shuffles(joined_df, "binary")
    ]
    assert (
        len(shuffle_counts) == 2
        and max(shuffle_counts)
        <= tables["case_tiles"].filter("case_id % 4 = 0").count()
    )
    assert not get_list_shuffles(joined_df, "array<")


def test_short_case_list_is_pushed_down_to_scan(spark, sample_dir):
    filtered_df = tiles.prefilter_by_cases(
        InputTables(spark, sample_dir)["case_tiles"], spark.range(5, 40).toDF("case_id")
    )
    assert "PushedFilters: [In(case_id" in get_final_plan(filtered_df)


def test_sorting_tiles_by_case_enables_data_skipping(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(8_000).selectExpr(
        "id % 400 AS case_id", "int(id) AS z0", "0 AS y0", "0 AS x0"
    )
    filtered_df = tiles.prefilter_by_cases(
        tiles.materialize_sorted_by_case(unsorted_df, "tiles"),
        session.range(7, 8).toDF("case_id"),
    )
    assert len(filtered_df.collect()) == 20
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2_000


@pytest.mark.parametrize(
    "job",
    [
        scores.confusion_counts,
        scores.dice_per_class,
        scores.mean_foreground_dice,
        scores.segmentation_loss,
    ],
)
def test_score_jobs_use_one_arrow_pass_and_no_sort_aggregate(
    spark, sample_dir, job, monkeypatch
):
    monkeypatch.setattr(kernels, "_records", None)
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("MapInArrow") == 1 and not re.search(
        "SortAggregate|EvalPython", plan
    )


def test_batch_size_defaults_do_not_override_session_config(spark, awkward_dir):
    configured_key, unset_key = cluster.BATCH_SIZES
    session = spark.newSession()
    session.conf.set(configured_key, "77")
    InputTables(session, awkward_dir)
    assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
        "77",
        cluster.BATCH_SIZES[unset_key],
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster.get_shared_folder(spark)


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (inference.stitch_predictions, 1, 1),
        (scores.mean_foreground_dice, 1, 3),
        (epochs.durations, 1, 3),
        (evaluation.label_confusion, 2, 5),
    ],
)
def test_plans_scan_each_table_once_and_avoid_single_partition(
    spark, sample_dir, job, scans, shuffles
):
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= shuffles
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )
