"""Tests for connected components on graphs too large for a single task."""

from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from voxelmill import cluster
from voxelmill.functions.kernels import create_local_df
from voxelmill.operators import graphs


def components(roots_df) -> set[tuple]:
    members_df = roots_df.groupBy("graph", "root").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    return {(row.graph, *row.nodes) for row in members_df.collect()}


def test_skewed_source_and_target_nodes_are_split_across_tasks(spark, monkeypatch):
    inbound_edges = [(0, leaf, 0) for leaf in range(1, 600)]
    outbound_edges = [(0, 1_000, leaf) for leaf in range(1_001, 1_600)]
    chain_edges = [(0, node, node + 1) for node in range(599, 620)]
    edges_df = create_local_df(
        spark,
        [*inbound_edges, *outbound_edges, *chain_edges, (1, 0, 1_000)],
        "graph int, a long, b long",
    )
    join_results = []

    def spy_split_join(*args):
        join_results.append(cluster.split_join(*args))
        return join_results[-1]

    monkeypatch.setattr(graphs, "split_join", spy_split_join)
    roots_df = graphs.find_connected_components(
        edges_df, ["graph"], max_edges_per_task=150
    )
    assert components(roots_df) == {
        (0, *range(621)),
        (0, *range(1_000, 1_600)),
        (1, 0, 1_000),
    }

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for full_graph_join_df in (*join_results[:2], join_results[-1]):
            partition_counts_df = full_graph_join_df.groupBy(
                spark_partition_id()
            ).count()
            assert max(row["count"] for row in partition_counts_df.collect()) < len(
                inbound_edges
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_edge_list_returns_no_nodes(spark):
    assert graphs.find_connected_components(
        create_local_df(spark, [], "graph int, a long, b long"), ["graph"]
    ).isEmpty()
