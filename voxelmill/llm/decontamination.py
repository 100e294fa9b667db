"""Detect and remove benchmark contamination using suffix arrays over shards of the training corpus.

Each task splits its documents into shards, builds a word-level suffix array per shard and searches it for every suffix
of every benchmark item. Suffixes with a common prefix share that part of the search. Words are runs of ASCII letters,
digits and non-ASCII characters, with A to Z lowercased.

Workers hold up to `BLOCKS_PER_PASS` benchmark blocks, which need one pass over the corpus and no shuffle. A larger
benchmark takes multiple passes. Each pass materializes its results but never the text, and the results are joined
back to the documents once, at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    col,
    collect_set,
    concat_ws,
    get,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from voxelmill.cluster import materialize
from voxelmill.llm.frames import (
    add_columns,
    join_findings,
    map_batches,
    cache_per_worker,
    row_key,
    unique_column_name,
)
from voxelmill.llm.ragged import Ragged, concat_ranges, split_words
from voxelmill.llm.suffix_array import SuffixMatches, QueryPrefixTrie, SuffixArray

BLOCK_BYTES = 16 << 20
BLOCKS_PER_PASS = 4

# Every shard is searched for the whole benchmark, so shard size scales with benchmark size, capped by worker memory.
MAX_SHARD_BYTES = 12 << 20

# Prefix trie depth. Few benchmark suffixes match a shard for more than this many words by chance.
OPENING_WORDS = 4

# Up to this size, searching each suffix individually in each batch is cheaper than setting up the shared prefix search.
SMALL_BENCHMARK_BYTES = 1 << 20

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_FINDING = "struct<n_words long, hit_words array<int>, item_ids array<string>, longest_match int, match_start int>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Adds `n_words`;
    `hit_words`, the zero-based positions of words covered by a matching window; `item_ids`, the ids of the matching
    items as sorted, distinct strings; `longest_match`, the length in words of the longest run shared with any item,
    even if shorter than a window; `match_start`, the position of the first such run, or null; and `contaminated`,
    whether any window matched.

    Null and empty texts have no words in either input, and long texts are not truncated. An item with a null id
    still matches but is omitted from `item_ids`, and duplicate items count once. Documents (`doc_id`, `text`) are
    checked independently, so null ids and duplicates have no effect. Other columns pass through unless their name
    collides with an output column. An empty benchmark matches nothing; empty input produces empty output.
    """
    docs, result_col = _with_contamination_result(docs, _Benchmark(benchmark, window))
    results = {
        name: col(result_col)[name] for name in docs.schema[result_col].dataType.names
    }
    return docs.withColumns(
        results | {"contaminated": size(results["hit_words"]) > 0}
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    docs, result_col = _with_contamination_result(
        docs, _Benchmark(benchmark, window), hits_only=True
    )
    return docs.filter(~_has_hits(col(result_col))).drop(result_col)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find the longest exact match in the corpus for each item with at least one matching window.

    Returns `item_id`, `length`, `doc_id`, `doc_start` and `item_start`. Lengths and zero-based offsets are in words.
    Ties are broken by the smallest (`doc_id`, `doc_start`, `item_start`), with null ids first.
    """
    schema = "item_id string, length int, doc_id long, doc_start int, item_start int"
    items = _Benchmark(benchmark, window)
    inputs = (col("doc_id").cast("long"), "text")
    kernels = (partial(_longest_matches_in_shard, blocks) for blocks in items.passes())
    pass_matches = (
        map_batches(docs, kernel, schema, *inputs, batch_bytes=items.shard_bytes)
        for kernel in kernels
    )
    if items.n_passes > 1:
        pass_matches = (
            materialize(_longest_by_item(matches), "matches")
            for matches in pass_matches
        )
    return _longest_by_item(reduce(DataFrame.union, pass_matches))


def _longest_by_item(matches: DataFrame) -> DataFrame:
    best = F.min(
        struct(
            (-col("length")).alias("rank"),
            "length",
            "doc_id",
            "doc_start",
            "item_start",
        )
    )
    return (
        matches.groupBy("item_id")
        .agg(best.alias("best"))
        .select("item_id", "best.*")
        .drop("rank")
    )


class _EncodedTexts:
    """Texts encoded as a single sequence of word ids, with a -1 separator after each text.

    When both sides assign ids `in_byte_order`, sorted benchmark suffixes access a shard's suffix array sequentially.
    """

    def __init__(self, texts: pa.Array, in_byte_order: bool):
        words, text_bounds = split_words(
            Ragged.from_arrow(pc.ascii_lower(texts)), _SEPARATORS
        )
        distinct_words, word_ids = words.distinct()
        self.vocabulary = distinct_words.to_binary()
        if in_byte_order:
            order = pc.sort_indices(self.vocabulary).to_numpy()
            self.vocabulary = self.vocabulary.take(order)
            word_ids = np.argsort(order).astype(np.int32)[word_ids]
        self.counts = np.diff(text_bounds)
        self.numbers = Ragged.from_lengths(
            np.insert(word_ids, text_bounds[1:], -1), self.counts + 1
        )
        self.text_at = self.numbers.owners().astype(np.int32)

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.numbers.bounds[self.text_at[positions]]


class _BenchmarkBlock(_EncodedTexts):
    """A block of benchmark items. Items shorter than the prefix trie's depth are searched individually."""

    def __init__(self, items: pa.Table, window: int, depth: int):
        super().__init__(items["text"].combine_chunks(), in_byte_order=depth > 0)
        self.ids = items["item_id"].combine_chunks()
        self.window, self.windows = window, np.clip(self.counts, 1, window)
        self.openings = QueryPrefixTrie(
            self.numbers.values,
            depth,
            apart=self.numbers.bounds[:-1][self.counts < depth],
        )


class _CorpusShard(_EncodedTexts):
    def __init__(self, texts: pa.Array, blocks: list[_BenchmarkBlock]):
        super().__init__(
            texts, in_byte_order=any(items.openings.children for items in blocks)
        )
        symbols = self.numbers.values.copy()
        symbols[self.numbers.bounds[1:] - 1] = len(self.vocabulary) + np.arange(
            len(texts)
        )
        self.suffixes = SuffixArray(symbols)

    def search(self, items: _BenchmarkBlock) -> Iterator[SuffixMatches]:
        shard_word_ids = (
            pc.index_in(items.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        query = np.append(shard_word_ids, np.int32(-1))[items.numbers.values]
        return self.suffixes.search(query, items.window, items.openings)


_BlockLoader = Callable[[], list[_BenchmarkBlock]]


class _Benchmark:
    """Deduplicated benchmark items, hash-partitioned into blocks and passes according to their total size."""

    def __init__(self, benchmark: DataFrame, window: int):
        if window < 1:
            raise ValueError("a window needs at least one word")
        items = (
            benchmark.select(col("item_id").cast("string"), "text")
            .filter("text IS NOT NULL")
            .distinct()
        )
        n_bytes = (
            items.select(
                F.sum(octet_length(concat_ws("", "item_id", "text")) + 32)
            ).first()[0]
            or 1
        )
        n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
        self._items = items.withColumn(
            "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
        )
        is_small = n_bytes <= SMALL_BENCHMARK_BYTES
        self._window = window
        self._depth = 0 if is_small else min(OPENING_WORDS, window)
        self.n_passes = math.ceil(n_blocks / BLOCKS_PER_PASS)
        self.shard_bytes = 0 if is_small else min(n_bytes, MAX_SHARD_BYTES)

    def passes(self) -> Iterator[_BlockLoader]:
        """Yield a worker-side block loader for each pass. Blocks are broadcast lazily, one pass at a time."""
        for pass_idx in range(self.n_passes):
            pass_items = self._items.filter(col("block") % self.n_passes == pass_idx)
            yield cache_per_worker(
                pass_items.sparkSession,
                _build_block_indexes,
                pass_items.toArrow(),
                self._window,
                self._depth,
            )


def _build_block_indexes(
    items: pa.Table, window: int, depth: int
) -> list[_BenchmarkBlock]:
    return [
        _BenchmarkBlock(items.filter(pc.equal(items["block"], block)), window, depth)
        for block in items["block"].unique()
    ]


def _with_contamination_result(
    docs: DataFrame, benchmark: _Benchmark, hits_only: bool = False
) -> tuple[DataFrame, str]:
    """Add a `_FINDING` column and return the DataFrame and column name. With `hits_only`, it may be null for no hits."""
    result_col = unique_column_name()

    def run_pass(blocks: _BlockLoader) -> DataFrame:
        kernel = partial(_check_shard_contamination, blocks)
        return add_columns(
            docs,
            kernel,
            f"{result_col} {_FINDING}",
            "text",
            batch_bytes=benchmark.shard_bytes,
        )

    def materialize_pass(blocks: _BlockLoader) -> DataFrame:
        findings = run_pass(blocks).select(*row_key(), result_col)
        return materialize(
            findings.filter(_has_hits(col(result_col))) if hits_only else findings,
            "findings",
        )

    if benchmark.n_passes == 1:
        return run_pass(next(benchmark.passes())), result_col

    # Duplicate rows produce identical results, so each collected set holds at most one result per pass.
    by_row = reduce(DataFrame.union, map(materialize_pass, benchmark.passes())).groupBy(
        "doc_id", "text_hash"
    )
    merged = aggregate("findings", get("findings", 0), _merge_results).alias("finding")
    findings = by_row.agg(collect_set(result_col).alias("findings")).select(
        "doc_id", "text_hash", merged
    )
    hit_words = col("finding.hit_words")
    item_ids = col("finding.item_ids")
    n_bytes = (
        64
        + 4 * size(hit_words)
        + 16 * size(item_ids)
        + octet_length(array_join(item_ids, ""))
    )
    return join_findings(docs, materialize(findings, "findings"), n_bytes)


def _has_hits(finding: Column) -> Column:
    return isnotnull(get(finding["hit_words"], 0))


def _merge_results(one: Column, other: Column) -> Column:
    """Merge a document's results from two subsets of the benchmark."""
    ranks = [
        array(finding["longest_match"], -finding["match_start"])
        for finding in (one, other)
    ]
    merged = when(ranks[1] > ranks[0], other).otherwise(one)
    for field in ("hit_words", "item_ids"):
        merged = merged.withField(
            field, sort_array(array_union(one[field], other[field]))
        )
    return merged


def _check_shard_contamination(blocks: _BlockLoader, texts: pa.Array) -> tuple:
    matches = _ShardMatches(_CorpusShard(texts, blocks()))
    for items in blocks():
        matches.add(items)
    return (matches.by_document(),)


class _ShardMatches:
    """Accumulator for a shard's matches across benchmark blocks."""

    def __init__(self, shard: _CorpusShard):
        self._shard = shard
        self._order = shard.suffixes.order
        self._match_by_rank, self._window_at = np.zeros((2, len(self._order)), np.int32)
        self._quoted = [set() for _ in shard.counts]

    def add(self, items: _BenchmarkBlock) -> None:
        range_deltas = np.zeros(len(self._order) + 1, np.int32)
        window_lengths = np.unique(items.windows)
        for length, starts, low, high in self._shard.search(items):
            # Ranges for a given length are equal or disjoint, so a suffix's match length is the count of distinct ranges covering it.
            range_deltas[low] += 1
            range_deltas[high] -= 1
            if (
                length in window_lengths
                and (
                    is_full_window := items.windows[items.text_at[starts]] == length
                ).any()
            ):
                self._add_windows(
                    items,
                    SuffixMatches(
                        length,
                        starts[is_full_window],
                        low[is_full_window],
                        high[is_full_window],
                    ),
                )
        np.maximum(
            self._match_by_rank,
            np.cumsum(range_deltas[:-1], dtype=np.int32),
            out=self._match_by_rank,
        )

    def _add_windows(self, items: _BenchmarkBlock, windows: SuffixMatches) -> None:
        low, first_indices, window_ids = np.unique(
            windows.low, return_index=True, return_inverse=True
        )
        sizes = windows.high[first_indices] - low
        positions = self._order[concat_ranges(low, sizes)]
        self._window_at[positions] = np.maximum(
            self._window_at[positions], windows.length
        )
        docs_by_window = Ragged.from_lengths(self._shard.text_at[positions], sizes)
        _record_matched_items(
            self._quoted,
            docs_by_window,
            window_ids,
            items.text_at[windows.starts],
            items.ids,
        )

    def by_document(self) -> pa.Array:
        """Return one `_FINDING` struct per document in the shard."""
        shard, n_positions = self._shard, len(self._order)
        positions = np.arange(n_positions)
        hits = np.flatnonzero(
            np.maximum.accumulate(positions + self._window_at) > positions
        )
        match_lengths = np.empty(n_positions, np.int64)
        match_lengths[self._order] = self._match_by_rank
        packed_best = Ragged(
            match_lengths << 32 | (n_positions - positions), shard.numbers.bounds
        ).reduce(np.maximum)
        longest = packed_best >> 32
        match_start = shard.offsets(n_positions - (packed_best & 0xFFFFFFFF))
        fields = {
            "n_words": shard.counts,
            "hit_words": Ragged(
                shard.offsets(hits), np.searchsorted(hits, shard.numbers.bounds)
            ).to_lists(),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in self._quoted], pa.list_(pa.string())
            ),
            "longest_match": longest,
            "match_start": pa.array(match_start, mask=longest == 0),
        }
        return pa.record_batch(fields).to_struct_array()


def _record_matched_items(
    item_ids_by_doc: list[set],
    docs_by_window: Ragged,
    windows: np.ndarray,
    items: np.ndarray,
    ids: pa.Array,
) -> None:
    """Add each item's id to the set of every document that contains one of its windows."""
    order = np.argsort(items)
    distinct_items, group_starts = np.unique(items[order], return_index=True)
    for item_id, item_windows in zip(
        ids.take(distinct_items).to_pylist(), np.split(windows[order], group_starts[1:])
    ):
        for doc_idx in np.unique(
            np.concatenate(
                [docs_by_window[window_id] for window_id in set(item_windows.tolist())]
            )
        ).tolist():
            item_ids_by_doc[doc_idx].add(item_id)


def _longest_matches_in_shard(
    blocks: _BlockLoader, doc_ids: pa.Array, texts: pa.Array
) -> list:
    shard = _CorpusShard(texts, blocks())
    doc_ranks = (
        pc.rank(doc_ids, null_placement="at_start", tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    order = shard.suffixes.order
    tiebreak_keys = doc_ranks[shard.text_at[order]] << 32 | shard.offsets(order)

    def find_longest_matches(items: _BenchmarkBlock) -> list[pa.Array]:
        lengths, lows, highs = np.zeros((3, len(items.text_at)), np.int32)
        for length, starts, low, high in shard.search(items):
            lengths[starts], lows[starts], highs[starts] = length, low, high
        longest = Ragged(lengths, items.numbers.bounds).reduce(np.maximum)
        starts = np.flatnonzero(
            lengths >= np.maximum(longest, items.windows)[items.text_at]
        )
        positions = order[
            [
                low + tiebreak_keys[low:high].argmin()
                for low, high in zip(lows[starts], highs[starts])
            ]
        ]
        columns = (
            items.ids.take(items.text_at[starts]),
            pa.array(lengths[starts]),
            doc_ids.take(shard.text_at[positions]),
        )
        return [
            *columns,
            pa.array(shard.offsets(positions)),
            pa.array(items.offsets(starts)),
        ]

    return [
        pa.concat_arrays(parts) for parts in zip(*map(find_longest_matches, blocks()))
    ] or [[]] * 5
