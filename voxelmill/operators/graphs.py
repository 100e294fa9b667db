"""Distributed connected components for many graphs of arbitrary size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from voxelmill.cluster import lookup_join, materialize, split_join
from voxelmill.functions.kernels import map_partitions

MAX_EDGES_PER_TASK = 500_000
MAX_HUBS = 10_000


def min_node_per_component(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based node ids and edges from `a` to `b`."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((next_root := root[root]) != root).any():
            root = next_root
        a, b = root[a], root[b]
        unmerged = a != b
        a, b = a[unmerged], b[unmerged]
    return root


def find_connected_components(
    edges: DataFrame, keys: Sequence[str], max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign a `root` to each `node` of the edges `a`, `b`. Nodes of a graph share a root iff they are connected.

    `keys` identify the graph. A graph with too many edges for one task is shrunk by randomised contraction
    (Bögeholz, Brand and Todor, 2020), which removes a constant fraction of its nodes per iteration. To handle skew,
    the edges of a hub (a high-degree node, such as a page that a whole site redirects to) are split across tasks.
    """
    edges = materialize(edges, "edges")
    contractions = []
    for iteration in count():
        oversized_graphs = (
            edges.groupBy(*keys).count().filter(col("count") > max_edges_per_task)
        )
        if not (num_edges := oversized_graphs.select(F.sum("count")).first()[0]):
            break
        edges_to_contract = lookup_join(
            edges, oversized_graphs, keys, ["a", "b"], "left_semi"
        )
        contraction_map = materialize(
            _build_contraction_map(edges_to_contract, keys, iteration), "renaming"
        )
        hubs = _find_hub_nodes(contraction_map, num_edges, max_edges_per_task)
        relabelled = edges.withColumn("edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled = _relabel_nodes(
                relabelled, endpoint, "edge", contraction_map, hubs, keys
            )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(
            relabelled.filter("a != b").select(*keys, *endpoints).distinct(), "edges"
        )
        contractions.append((contraction_map.drop("degree"), hubs))

    roots = materialize(_find_components_locally(edges, keys), "roots")
    for contraction_map, hubs in reversed(contractions):
        uncontracted = roots.join(contraction_map, [*keys, "node"], "left_anti")
        roots = materialize(
            _relabel_nodes(
                contraction_map, "root", "node", roots, hubs, keys
            ).unionByName(uncontracted),
            "roots",
        )
    return roots


def _build_contraction_map(
    edges: DataFrame, keys: Sequence[str], iteration: int
) -> DataFrame:
    """Compute each node's `degree` and `root`: the first of the node and its neighbours in a pseudorandom order."""
    candidates = edges.selectExpr(
        *keys, "stack(4, a, a, a, b, b, a, b, b) AS (node, name)"
    )
    root = min_by("name", struct(xxhash64("name", lit(iteration)), "name"))
    return candidates.groupBy(*keys, "node").agg(
        root.alias("root"), (F.count("*") / 2).alias("degree")
    )


def _find_hub_nodes(
    nodes: DataFrame, num_edges: int, max_edges_per_task: int
) -> DataFrame | None:
    """Return the nodes with too many edges for one task and the `parts` each needs, or None if there are none.

    Degrees sum to twice the edge count, so there are fewer than `MAX_HUBS` such nodes.
    """
    max_degree = max(max_edges_per_task, 2 * num_edges / MAX_HUBS)
    hubs = nodes.filter(col("degree") > max_degree).withColumn(
        "parts", ceil(col("degree") / max_degree)
    )
    return None if hubs.isEmpty() else hubs


def _relabel_nodes(
    df: DataFrame,
    column: str,
    spread_by: str,
    root_map: DataFrame,
    hubs: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    node = col("node").alias(column)
    lookup = root_map.select(*keys, node, col("root").alias("new_name"))
    if hubs is None:
        joined = df.join(lookup, [*keys, column], "left")
    else:
        joined = split_join(
            df,
            lookup,
            [*keys, column],
            hubs.select(*keys, node, "parts"),
            col(spread_by),
            "left",
        )
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")


def _find_components_locally(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    def find_roots(rows: Iterator) -> Iterator[tuple]:
        for key, graph in groupby(rows, lambda edge: edge[: len(keys)]):
            node_index = {}
            endpoints = np.array(
                [
                    node_index.setdefault(node, len(node_index))
                    for edge in graph
                    for node in (edge.a, edge.b)
                ]
            )
            nodes = list(node_index)
            for node, root in zip(
                nodes,
                min_node_per_component(len(nodes), endpoints[::2], endpoints[1::2]),
            ):
                yield *key, node, nodes[root]

    node_type = edges.schema["a"].dataType.simpleString()
    partitioned_edges = edges.repartition(*keys).sortWithinPartitions(*keys)
    return map_partitions(
        partitioned_edges, find_roots, f"node {node_type}, root {node_type}", keys
    )
