"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical shingle sets. A set's prefix (`leading`) holds its rarest tokens, just enough that any match
   must share several of them. Most sets share too few prefix tokens with other sets and are pruned here.
2. Cluster sets by the first of their most frequent prefix tokens. Each cluster of similar sets is a *family*, which is
   partitioned into *groups* of bounded size.
3. Build a matrix of which family contains which token. Summing the columns of a query's prefix tokens bounds its
   overlap with all families at once, without scanning families that contain none of them.
4. Route each query to the groups of its candidate families. Each group stores the union of its tokens, which gives a
   second overlap bound. Exact overlaps with the members are computed only if that bound allows a link.

Finding components only requires links between different components, so the cost of a huge family of near duplicates
grows with its size rather than its number of pairs. Counting links compares every pair in such a family, but tasks
emit only aggregated counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from voxelmill.cluster import (
    BATCH_SIZES,
    materialize,
    salted_join,
    set_defaults,
    staged,
)
from voxelmill.functions.kernels import map_partitions
from voxelmill.llm.frames import (
    add_columns,
    join_findings,
    keep_group_representatives,
    map_batches,
    cache_per_worker,
    filter_duplicate_keys,
    row_key,
)
from voxelmill.llm.ragged import Ragged
from voxelmill.llm.token_groups import JaccardThreshold, TokenGroup, build_shingle_sets
from voxelmill.operators.graphs import find_connected_components

GROUP_SETS = 256
GROUP_TOKENS = 1 << 20
QUERIES_PER_TASK = 4096
MAX_EDGES_PER_TASK = 100_000

# Number of hash buckets for token counts. Collisions only affect token order, and any order gives the same result.
COUNT_CELLS = 1 << 21
_CELLS_PER_ROW = 1 << 16

_GROUP = ("family", "core", "part")
_LANE = (*_GROUP, "lane")


def jaccard_components(
    docs: DataFrame, shingle: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Each document is represented by its set of `shingle`-word shingles. Two documents are linked if their Jaccard
    similarity is at least `min_percent` percent. No link is missed, however many documents are similar or share a
    passage. Words are split on ASCII whitespace, with A to Z lowercased; shingles are compared by 64-bit hashes.

    A text with fewer than `shingle` words forms a single shingle, and long texts are not truncated. Null and blank
    texts have no shingles and no links. There is one output row per input row, including duplicates. Null ids are
    ignored when choosing the smallest, so a component with only null ids has a null `component_id`. Other columns are
    dropped; empty input gives empty output.
    """
    search = _CandidateSearch(docs, shingle, JaccardThreshold(min_percent))
    return search.by_document(search.components())


def jaccard_links(
    docs: DataFrame, shingle: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the result of `jaccard_components` plus `n_links`, the exact number of other rows linked to each row.

    The count distinguishes the center of a dense cluster of near duplicates from the end of a chain. Exact duplicates
    and repeated rows count as links, and a text without words has none. Runtime is quadratic in the number of distinct,
    mutually similar texts, and the work is spread over as many tasks as needed; exact duplicates do not add to it.
    """
    search = _CandidateSearch(docs, shingle, JaccardThreshold(min_percent))
    n_links = coalesce("partners", lit(0)) + coalesce("copies", lit(1)) - 1
    return search.by_document(search.counted_components(), n_links.alias("n_links"))


def drop_similar(docs: DataFrame, shingle: int = 5, min_percent: int = 80) -> DataFrame:
    """Deduplicate to one unchanged row per component of `jaccard_components`, keeping the smallest id (nulls last).

    Ties are broken by text hash, and only one row is kept among those with the same id and hash. Null and blank texts
    have no links, so they are all kept. Long texts are not truncated. All columns pass through, regardless of their
    names; empty input gives empty output.
    """
    return keep_group_representatives(
        docs,
        _CandidateSearch(docs, shingle, JaccardThreshold(min_percent)).linked_rows(),
    )


class _CandidateSearch:
    """Materializes the families of the documents' distinct shingle sets, and each set's other candidate families."""

    def __init__(self, docs: DataFrame, shingle: int, threshold: JaccardThreshold):
        if shingle < 1:
            raise ValueError("a shingle needs at least one word")
        self._docs = docs.select("doc_id", "text")
        self._shingle = shingle
        self._threshold = threshold
        self._rows = materialize(
            _compute_set_signatures(self._docs, shingle, threshold), "shingled"
        )
        self._sets = sets = materialize(_deduplicate_sets(self._rows), "sets")
        prefix_tokens = sets.select(
            "set_no", posexplode("leading").alias("place", "token")
        )
        with staged(
            docs.sparkSession,
            filter_duplicate_keys(prefix_tokens, "token"),
            "shared_tokens",
        ) as shared_tokens:
            self._members = materialize(
                _assign_families(sets.drop("leading"), shared_tokens), "members"
            )
        self._families = materialize(
            _compute_group_stats(self._members, "family"), "families"
        )
        self._queries = materialize(
            _qualifying(self._members, self._families, threshold), "queries"
        )

    def components(self) -> DataFrame:
        """Return the component `root` of each linked `set_no`.

        In the first pass, a query probes one group per candidate family and one extra group of its own family. Most
        families have only one group, and this connects nearly all near duplicates in larger ones. A second pass
        exhaustively searches whatever may still be disconnected.
        """
        members = self._members.select("set_no", "family", "size")
        large_families = self._families.filter("parts > 1")
        large_members = _join(members, large_families, ["family"], "left_semi")
        queries = self._queries.withColumn("own", lit(False)).union(
            large_members.select("set_no", "family", lit(True))
        )
        group_counts = self._families.select(
            "family", lit(False).alias("core"), "parts"
        )
        assignments = _join(members, group_counts, ["family"]).withColumn(
            "part", _hash_partition_id("member")
        )
        probes = _join(queries, group_counts, ["family"]).withColumn(
            "part", _hash_partition_id("query")
        )
        links = materialize(self._links(assignments, probes), "links")
        if large_families.isEmpty():
            return _roots(links)
        return _roots(
            links.union(
                self._links(*_regroup_unresolved(large_members, queries, _roots(links)))
            )
        )

    def counted_components(self) -> DataFrame:
        """Return the component `root` of each linked `set_no`, and as `partners` the row count of its matching sets.

        Each pair is compared once: a set probes all groups of its candidate families, and the higher-numbered groups
        of its own family.
        """
        group_counts = self._families.select(
            "family", lit(False).alias("core"), "parts"
        )
        members = self._members.select("set_no", "family")
        assignments = _join(members, group_counts, ["family"]).withColumn(
            "part", _hash_partition_id("member")
        )
        cross_family = _join(self._queries, group_counts, ["family"]).withColumn(
            "part", lit(-1)
        )
        later_parts = explode(sequence(col("part") + 1, col("parts") - 1))
        probes = (
            assignments.unionByName(cross_family)
            .filter("part + 1 < parts")
            .withColumn("part", later_parts)
        )
        routed = self._arrivals(assignments, probes, self._sets, ["copies"])
        routed = routed.sortWithinPartitions(*_LANE, "visits", "set_no")
        links = map_partitions(
            routed,
            partial(_count_links_in_groups, self._threshold),
            "a long, b long, partners long",
        )
        links = materialize(links, "counted_links")
        counts = links.groupBy(col("a").alias("set_no")).agg(
            F.sum("partners").alias("partners")
        )
        return _roots(links.filter("b IS NOT NULL").drop("partners")).join(
            counts.hint("merge"), "set_no"
        )

    def by_document(self, roots: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return one result per row. `extra_columns` may use `copies` and the columns of `roots`, all null if unlinked."""
        linked = self._linked_sets(roots)
        labeled = _join(
            linked,
            linked.groupBy("root").agg(F.min("first_id").alias("name")),
            ["root"],
        )
        return _join(
            self._rows.drop("leading"), labeled, ["digest"], "left", "doc_id"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("name", "doc_id").alias("component_id"),
            *extra_columns,
        )

    def linked_rows(self) -> DataFrame:
        """Return the key of every linked row, with the key of the first row in its component as `leader`."""
        roots = self._linked_sets(self.components()).select("digest", "root")
        rows = _join(
            self._rows.select("doc_id", "text_hash", "digest"),
            roots,
            ["digest"],
            spread_by="doc_id",
        )
        rows = materialize(rows.drop("digest"), "linked_rows")
        min_key = F.min(
            struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
        )
        return _join(
            rows,
            rows.groupBy("root").agg(min_key.alias("leader")),
            ["root"],
            spread_by="doc_id",
        )

    def _linked_sets(self, roots: DataFrame) -> DataFrame:
        """Return the sets that match another set or occur in multiple rows, each with its `root`."""
        sets = self._sets.select("set_no", "digest", "first_id", "copies").join(
            roots.hint("merge"), "set_no", "left"
        )
        return sets.filter("root IS NOT NULL OR copies > 1").withColumn(
            "root", coalesce("root", "set_no")
        )

    def _links(self, assignments: DataFrame, probes: DataFrame) -> DataFrame:
        routed = self._arrivals(
            assignments, probes, self._members
        ).sortWithinPartitions(*_LANE, "visits")
        return map_partitions(
            routed, partial(_find_spanning_links, self._threshold), "a long, b long"
        )

    def _arrivals(
        self,
        assignments: DataFrame,
        probes: DataFrame,
        sets: DataFrame,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Shuffle `sets` to the groups they are assigned to or probe. Hot groups are replicated, salted by `lane`."""
        member_targets = assignments.select(
            "set_no", *_GROUP, lit(False).alias("visits")
        )
        targets = materialize(
            member_targets.union(probes.select("set_no", *_GROUP, lit(True))), "trips"
        )
        n_salts = (count_if("visits") / QUERIES_PER_TASK).cast("long") + 1
        active_groups = (
            targets.groupBy(*_GROUP)
            .agg(n_salts.alias("lanes"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        probe_salt = array(pmod(xxhash64("set_no"), col("lanes")))
        salt = explode(
            when(col("visits"), probe_salt).otherwise(
                sequence(lit(0), col("lanes") - 1)
            )
        )
        targets_by_set = (
            _join(targets, active_groups, _GROUP)
            .withColumn("lane", salt)
            .groupBy("set_no")
        )
        routes = targets_by_set.agg(
            collect_list(struct(*_GROUP, "lane", "visits")).alias("stops")
        )
        routes = routes.join(
            sets.select("set_no", "row.*", *carry).hint("merge"), "set_no"
        )
        routes = routes.select(
            "doc_id", "text_hash", struct("set_no", "stops", *carry).alias("finding")
        )
        docs, route_col = join_findings(
            self._docs, materialize(routes, "routes"), may_broadcast=False
        )

        def tokenize(texts: pa.Array) -> tuple:
            return (build_shingle_sets(texts, shingle).to_binary(),)

        shingle = self._shingle
        tokenized = add_columns(
            docs.filter(isnotnull(route_col)), tokenize, "tokens binary", "text"
        )
        fields = (f"{route_col}.{name}" for name in ("set_no", *carry))
        routed = tokenized.select(inline(f"{route_col}.stops"), *fields, "tokens")
        # Assign the groups of a large family to consecutive partitions, since hash collisions would cause skew.
        n_partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_id = expr(
            f"int(pmod(hash(family, core, lane) + part, {n_partitions}))"
        )
        return routed.repartitionById(n_partitions, partition_id)


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys,
    how: str = "inner",
    spread_by: str = "set_no",
) -> DataFrame:
    """Run a shuffle join regardless of input size, salting hot keys."""
    return salted_join(rows, lookup.hint("merge"), keys, [spread_by], how)


def _estimate_doc_frequencies(
    docs: DataFrame, shingle: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function, for use in tasks, that gives an upper bound on each token's document frequency."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = np.zeros(n_buckets, np.float32)
        for batch in batches:
            np.add.at(
                buckets,
                build_shingle_sets(batch[0], shingle).values % n_buckets,
                np.float32(1),
            )
        for start in range(0, n_buckets if buckets.any() else 0, _CELLS_PER_ROW):
            yield pa.record_batch(
                {
                    "start": [start],
                    "cells": [buckets[start : start + _CELLS_PER_ROW].tobytes()],
                }
            )

    def merge_counts(partial_counts: Iterator) -> Iterator[tuple]:
        for start, chunks in groupby(partial_counts, attrgetter("start")):
            yield start, sum(np.frombuffer(chunk.cells, np.float32) for chunk in chunks)

    set_defaults(docs.sparkSession, BATCH_SIZES)
    n_buckets = COUNT_CELLS
    schema = "start long, cells binary"
    partial_counts = (
        docs.select("text")
        .mapInArrow(count_tokens, schema)
        .repartition("start")
        .sortWithinPartitions("start")
    )
    totals = b"".join(
        row.cells
        for row in sorted(
            map_partitions(partial_counts, merge_counts, schema).collect()
        )
    ) or bytes(4 * n_buckets)
    get_buckets = cache_per_worker(docs.sparkSession, np.frombuffer, totals, "float32")
    return lambda tokens: get_buckets()[tokens % n_buckets]


def _compute_set_signatures(
    docs: DataFrame, shingle: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return each row's key and its set's 128-bit `digest`, `size`, prefix tokens (`leading`) and `min_hits`."""
    get_doc_frequencies = _estimate_doc_frequencies(docs, shingle)

    def compute_signatures(
        doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
    ) -> tuple:
        sets = build_shingle_sets(texts, shingle)
        # Positive floats sort in the same order as their bit patterns. The index in the low bits breaks ties by token.
        counts = get_doc_frequencies(sets.values).view(np.int32).astype(np.int64)
        sort_keys = Ragged(counts << 32 | np.arange(len(counts)), sets.bounds)
        prefix_lengths = threshold.n_leading(sets.lengths)
        prefix_indices = (
            np.concatenate(
                [
                    np.sort(sort_keys[row])[:n]
                    for row, n in enumerate(prefix_lengths.tolist())
                ]
            )
            & 0xFFFFFFFF
        )
        prefixes = Ragged.from_lengths(
            sets.values[prefix_indices], prefix_lengths
        ).to_lists()
        digests = Ragged(
            sets.digests().ravel(), 2 * np.arange(len(sets) + 1)
        ).to_binary()
        return (
            doc_ids,
            text_hashes,
            digests,
            sets.lengths,
            prefixes,
            threshold.min_hits(sets.lengths),
        )

    schema = "doc_id long, text_hash long, digest binary, size long, leading array<long>, min_hits long"
    return map_batches(docs, compute_signatures, schema, *row_key(), "text")


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a representative `row`. `set_no` is only stable once materialized."""
    return (
        rows.filter("size > 0")
        .groupBy("digest", "size", "min_hits")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct("doc_id", "text_hash")).alias("row"),
            F.count("*").alias("copies"),
            first("leading").alias("leading"),
        )
        .withColumn("set_no", monotonically_increasing_id())
    )


def _assign_families(sets: DataFrame, shared_tokens: DataFrame) -> DataFrame:
    """Return the sets with enough shared prefix tokens to match, with their `family` and those tokens, rarest first.

    The family key is the earliest of the set's `min_hits` most frequent tokens. This keeps near duplicates together
    even if some of them share edits, and limits a frequent token to a few rows of the matrix.
    """
    token_counts = _join(
        shared_tokens, shared_tokens.groupBy("token").count(), ["token"]
    )
    tokens_by_set = token_counts.groupBy("set_no").agg(
        expr("sort_array(collect_list(struct(count, token, place))) AS own")
    )
    members = tokens_by_set.join(sets.hint("merge"), "set_no").filter(
        size("own") >= col("min_hits")
    )
    most_frequent = (
        "filter(own, one -> one.count >= get(own, int(size(own) - min_hits)).count)"
    )
    family = expr(
        f"array_min(transform({most_frequent}, one -> struct(one.place, one.token))).token"
    ).alias("family")
    return members.select(
        "set_no", "row", "size", "min_hits", family, col("own.token").alias("tokens")
    )


def _compute_group_stats(members: DataFrame, *keys: str) -> DataFrame:
    """Return the set count, size range and number of groups to partition into (`parts`) for each key."""
    n_parts = ceil(greatest(F.count("*") / GROUP_SETS, F.sum("size") / GROUP_TOKENS))
    return members.groupBy(*keys).agg(
        F.count("*").alias("n_sets"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        least(n_parts, F.count("*")).alias("parts"),
    )


def _qualifying(
    members: DataFrame, families: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each `set_no` with its candidate families: the larger ones whose matrix row does not rule out a match.

    A query skips its most frequent tokens, for up to half of its required hits, and counts them as hits.
    """
    ranked = _join(members, families, ["family"]).withColumn(
        "rank", struct("n_sets", "family")
    )
    matrix = ranked.select(
        explode("tokens").alias("token"),
        col("rank").alias("other"),
        "smallest",
        "largest",
    )
    n_skipped = (col("min_hits") / 2).cast("int")
    probe_tokens = explode(F.slice("tokens", 1, size("tokens") - n_skipped)).alias(
        "token"
    )
    probes = ranked.select(
        "set_no",
        "size",
        "rank",
        (col("min_hits") - n_skipped).alias("min_hits"),
        probe_tokens,
    )
    size_filter = f"100 * largest >= {threshold.percent} * size AND 100 * size >= {threshold.percent} * smallest"
    return (
        _join(probes, matrix.distinct(), ["token"])
        .filter(f"rank < other AND {size_filter}")
        .groupBy("set_no", "other.family", "min_hits")
        .count()
        .filter("count >= min_hits")
        .select("set_no", "family")
    )


def _hash_partition_id(role: str) -> Column:
    return pmod(xxhash64("set_no", lit(role)), col("parts"))


def _regroup_unresolved(
    large_members: DataFrame, queries: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return new group assignments for members of large families, and the probes that could still merge components.

    A family's largest component (`core`) is grouped separately, so sets already in that component need not probe it.
    Core sets also skip the rest of their own family, because those sets probe the core.
    """

    def with_roots(rows: DataFrame) -> DataFrame:
        return rows.join(roots.hint("merge"), "set_no", "left").withColumn(
            "root", coalesce("root", "set_no")
        )

    large_members = materialize(with_roots(large_members), "crowd")
    component_sizes = large_members.groupBy("family", "root").count()
    core_roots = component_sizes.groupBy("family").agg(
        F.max(struct("count", "root"))["root"].alias("core_root")
    )
    members = _join(large_members, core_roots, ["family"]).withColumn(
        "core", col("root") == col("core_root")
    )
    group_stats = materialize(
        _compute_group_stats(members, "family", "core", "core_root"), "shelves"
    )
    probes = _join(with_roots(queries), group_stats, ["family"]).filter(
        "root != core_root OR NOT (core OR own)"
    )
    return (
        _join(members, group_stats, ["family", "core"]).withColumn(
            "part", _hash_partition_id("member")
        ),
        probes.withColumn("part", explode(sequence(lit(0), col("parts") - 1))),
    )


def _roots(links: DataFrame) -> DataFrame:
    roots = find_connected_components(
        links.withColumn("graph", lit(0)), ["graph"], MAX_EDGES_PER_TASK
    )
    return roots.select(col("node").alias("set_no"), "root")


def _find_spanning_links(
    threshold: JaccardThreshold, rows: Iterator
) -> Iterator[tuple]:
    """Yield links that span each group's members and probes. Members must come first; probes are streamed."""
    for _, group_rows in groupby(rows, attrgetter(*_LANE)):
        forest = None
        for is_probe, sets in groupby(group_rows, attrgetter("visits")):
            sets = ((row.set_no, np.frombuffer(row.tokens, np.int64)) for row in sets)
            if not is_probe:
                members = dict(sets)
                forest, sets = _SpanningForest(members, threshold), members.items()
            for set_no, tokens in sets if forest else ():
                yield from forest.new_links(set_no, forest.group.partners(tokens))


def _count_links_in_groups(
    threshold: JaccardThreshold, rows: Iterator
) -> Iterator[tuple]:
    """Yield spanning links as (a, b, 0), and partial counts of the rows that match a set as (a, null, count)."""
    for (*_, salt), group_rows in groupby(rows, attrgetter(*_LANE)):
        # Deduplicate, since a set appears once for each duplicate of its representative row.
        distinct_rows = (
            next(duplicates)
            for _, duplicates in groupby(group_rows, attrgetter("visits", "set_no"))
        )
        rows_by_role = groupby(distinct_rows, attrgetter("visits"))
        has_only_probes, members = next(rows_by_role)
        if has_only_probes:
            continue
        members = list(members)
        forest = _SpanningForest(
            {row.set_no: np.frombuffer(row.tokens, np.int64) for row in members},
            threshold,
        )
        row_counts, match_counts = np.array([row.copies for row in members]), np.zeros(
            len(members), np.int64
        )
        _, probes = next(rows_by_role, (True, ()))
        for index, row in enumerate(chain(members if salt == 0 else (), probes)):
            matches = forest.group.partners(np.frombuffer(row.tokens, np.int64))
            if len(matches := matches if row.visits else matches[matches > index]):
                match_counts[matches] += row.copies
                yield row.set_no, None, int(row_counts[matches].sum())
                yield from (
                    (*link, 0) for link in forest.new_links(row.set_no, matches)
                )
        yield from (
            (row.set_no, None, count)
            for row, count in zip(members, match_counts.tolist())
            if count
        )


class _SpanningForest:
    """Tracks the connected components of a group's members as links are added."""

    def __init__(self, members: dict[int, np.ndarray], threshold: JaccardThreshold):
        self.group = TokenGroup(list(members.values()), threshold)
        self._roots = np.array(list(members))

    def new_links(self, set_no: int, matches: np.ndarray) -> list[tuple]:
        """Merge the components of the members in `matches`, and return one edge from the set to each of them."""
        matched_roots = sorted(set(self._roots[matches].tolist()))
        for root in matched_roots[1:]:
            self._roots[self._roots == root] = matched_roots[0]
        return [(set_no, root) for root in matched_roots if root != set_no]
