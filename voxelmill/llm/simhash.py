"""Group near-duplicate documents by SimHash (Charikar, 2002), using Golay-code bucket keys to find candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
)

from voxelmill.cluster import materialize
from voxelmill.llm import golay
from voxelmill.llm.frames import (
    add_columns,
    keep_group_representatives,
    skew_aware_join,
    map_batches,
    row_key,
)
from voxelmill.llm.ragged import Ragged, concat_ranges, split_words
from voxelmill.operators.graphs import find_connected_components, min_node_per_component

MAX_BUCKET = 1024
MAX_EDGES_PER_TASK = 100_000

_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, its 64-bit `fingerprint`, and `component_id`, the smallest id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance` (up to 3).
    No match is missed, however many documents are similar. Text is split on ASCII whitespace, with A-Z lowercased.
    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the `shingle`-word shingles.

    A text with fewer words is a single shingle. Null and empty texts have fingerprint 0 and are matched like any
    other. Each input row produces one output row. Null ids sort last, so `component_id` is null only if all ids in
    the group are null. Other columns are dropped; empty input produces empty output.
    """
    grouped = _assign_duplicate_groups(docs, shingle, max_distance)
    return grouped.select(
        "doc_id",
        "fingerprint",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each `near_duplicate_groups` group, unmodified.

    Ties are broken by text hash. If several rows have the same id and text hash, only one is kept.
    """
    return keep_group_representatives(
        docs,
        _assign_duplicate_groups(docs, shingle, max_distance).filter(
            "leader IS NOT NULL"
        ),
    )


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add the SimHash `fingerprint` column described in `near_duplicate_groups`."""
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    return add_columns(
        docs, partial(_compute_fingerprints, shingle), "fingerprint long", "text"
    )


def spanning_links(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as the full near-duplicate graph.

    `fingerprints` must be distinct and materialized. Fingerprints that share a Golay key are compared in one task,
    which emits a spanning forest instead of all pairs. Buckets larger than `max_bucket` are split first: the bits
    that vary within the bucket are assigned round-robin to four masks, each of which produces a new key. Matching
    fingerprints agree on at least one mask. Splitting repeats until no bucket is oversized.
    """
    if (
        not 0 <= max_distance <= golay.MAX_DISTANCE
        or max_bucket < 1 << golay.MAX_DISTANCE
    ):
        raise ValueError(
            f"need a distance from 0 to {golay.MAX_DISTANCE} and buckets of at least 8"
        )
    schema = "key long, fingerprint long"
    keyed = map_batches(
        fingerprints,
        lambda values: golay.fuzzy_keys(values.to_numpy()),
        schema,
        "fingerprint",
    )
    small_buckets = []
    while not (
        oversized := materialize(_find_oversized_buckets(keyed, max_bucket), "crowded")
    ).isEmpty():
        joined = skew_aware_join(keyed, oversized, "key", col("fingerprint"))
        small_buckets.append(
            joined.filter("parts IS NULL").select("key", "fingerprint")
        )
        new_keys = expr(
            "explode(transform(parts, part -> xxhash64(key, part, fingerprint & part))) AS key"
        )
        keyed = materialize(joined.select(new_keys, "fingerprint"), "split_buckets")
    buckets = (
        reduce(DataFrame.union, small_buckets, keyed)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return buckets.mapInArrow(
        partial(_link_sorted_buckets, max_distance), "a long, b long"
    ).distinct()


def _assign_duplicate_groups(
    docs: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and `leader`: the key of its group's representative, null for singletons."""
    rows = materialize(
        with_fingerprints(docs.select(*row_key(), "text"), shingle).drop("text"),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    distinct = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("uses")
    )
    distinct = materialize(distinct, "distinct_fingerprints")

    edges = spanning_links(distinct, max_distance).withColumn("graph", lit(0))
    roots = find_connected_components(edges, ["graph"], MAX_EDGES_PER_TASK).select(
        col("node").alias("fingerprint"), "root"
    )
    members = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR uses > 1"
    )
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    groups = members.groupBy("root").agg(
        F.min("leader").alias("leader"), F.count("*").alias("uses")
    )
    groups = materialize(groups, "groups")
    leaders = skew_aware_join(
        members.drop("leader"), groups, "root", col("fingerprint"), extra_bytes=24
    ).drop("root")
    return skew_aware_join(
        rows,
        materialize(leaders, "leaders"),
        "fingerprint",
        col("doc_id"),
        extra_bytes=24,
    )


def _compute_fingerprints(shingle: int, texts: pa.Array) -> tuple:
    words, doc_bounds = split_words(Ragged.from_arrow(texts))
    normalized = np.insert(words.values, words.bounds[1:], ord(" ")).tobytes().lower()
    word_starts = words.bounds + np.arange(len(words) + 1)
    n_words = np.diff(doc_bounds)
    n_shingles = np.maximum(n_words - shingle + 1, n_words > 0)
    first_words = concat_ranges(doc_bounds[:-1], n_shingles)
    stops = (
        word_starts[first_words + np.repeat(np.minimum(n_words, shingle), n_shingles)]
        - 1
    )
    shingles = map(
        normalized.__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(stops)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        len(first_words),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(32):
        # Count two bit positions per sum, one in each 32-bit half of the uint64.
        bit_counts = Ragged.from_lengths(
            hashes >> bit & (1 << 32 | 1), n_shingles
        ).reduce(np.add, np.uint64)
        for shift in (0, 32):
            fingerprints |= (
                2 * (bit_counts >> shift & 0xFFFFFFFF) > n_shingles
            ).astype(np.uint64) << (bit + shift)
    return (fingerprints.astype(np.int64),)


def _find_oversized_buckets(keyed: DataFrame, max_bucket: int) -> DataFrame:
    """Return the keys with more than `max_bucket` fingerprints, and masks that partition their varying bits."""
    n_parts = golay.MAX_DISTANCE + 1
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = keyed.groupBy("key").agg(
        F.count("*").alias("uses"), varying.alias("varying")
    )
    bits = "filter(transform(sequence(0, 63), bit -> varying & shiftleft(1L, bit)), bit -> bit != 0)"
    mask = f"aggregate(filter({bits}, (bit, place) -> place % {n_parts} = part), 0L, (mask, bit) -> mask | bit)"
    parts = expr(f"transform(sequence(0, {n_parts - 1}), part -> {mask})")
    return buckets.filter(col("uses") > max_bucket).select(
        "key", "uses", parts.alias("parts")
    )


def _link_sorted_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from rows sorted by key, buffering each batch's last bucket as it may be incomplete."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _spanning_forest(*complete, max_distance)
    yield _spanning_forest(*pending, max_distance)


def _spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    pairs = []
    indices = np.arange(len(keys))
    for offset in count(1):
        indices = indices[indices + offset < len(keys)]
        indices = indices[keys[indices] == keys[indices + offset]]
        a = fingerprints[indices]
        b = fingerprints[indices + offset]
        is_match = np.bitwise_count((a ^ b).astype(np.uint64)) <= max_distance
        pairs.append([a[is_match], b[is_match]])
        if not len(indices):
            break
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    roots = nodes[min_node_per_component(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
