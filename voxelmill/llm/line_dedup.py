"""Remove lines that many documents share, by probing a sharded perfect-hash index of all distinct lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from voxelmill.cluster import (
    to_qualified_uri,
    materialize,
    staged,
    resolve_task_file_system,
    count_task_slots,
    write_scratch,
)
from voxelmill.llm.frames import (
    add_columns,
    join_findings,
    skew_aware_join,
    map_batches,
    cache_per_worker,
    row_key,
)
from voxelmill.llm.perfect_hash import PerfectHash
from voxelmill.llm.ragged import Ragged, prefix_sums

LINES_PER_SHARD = 500_000
MAX_SMALL_SHARDS = 32
PROBES_PER_TASK = 2_000_000
MAX_INDEX_BYTES_PER_WORKER = 128 << 20
MAX_COUNT = np.iinfo(np.uint16).max

_TASK_READABLE_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_SHARD_ARRAY_DTYPES = {
    "words": "u8",
    "level_sizes": "i8",
    "fingerprints": "u4",
    "counts": "u2",
    "last_docs": "i8",
}
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """The persisted line index of a corpus. `shards` has one row of arrays per shard, about 7 bytes per distinct line."""

    shards: DataFrame
    uri: str
    n_shards: int
    n_bytes: int
    min_chars: int


def drop_common_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Deduplicate lines that occur in at least `min_docs` documents, keeping each only in the one with the largest id.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A to Z; those
    shorter than `min_chars` characters after this normalization are always kept. `text` is replaced with the remaining
    lines, `n_lines` is the original line count, and `n_dropped` is the number of lines removed.

    A null or empty text counts as one empty line and becomes "", and long texts are not truncated. Duplicate rows are
    counted separately, and rows tied for the largest id all keep the line. Null ids sort before all others. Other
    columns pass through unless they share a name with an output column; empty input gives empty output.
    """
    return drop_indexed_lines(docs, build_index(docs, min_chars), min_docs)


def build_index(docs: DataFrame, min_chars: int = 40) -> LineIndex:
    """Compute each distinct line's document frequency and write the index to shared storage. No text is shuffled.

    The index is removed when the enclosing `scratch_scope` or the application ends.
    """
    spark = docs.sparkSession
    aggregations = count("*").alias("docs"), coalesce(
        F.max("doc_id"), lit(_NULL_ID_SENTINEL)
    ).alias("last_doc")
    counts = (
        _distinct_line_hashes(docs, min_chars).groupBy("high", "low").agg(*aggregations)
    )
    schema = "shard long, uses long, n_bytes long, " + ", ".join(
        f"{name} binary" for name in _SHARD_ARRAY_DTYPES
    )
    with staged(spark, counts, "line_counts") as lines:
        n_shards = _choose_shard_count(lines.count(), count_task_slots(spark))
        sharded = lines.withColumn("shard", pmod("high", lit(n_shards)).cast("int"))
        grouped_by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
        index_path = write_scratch(
            grouped_by_shard.applyInArrow(_build_shard, schema), "line_index"
        )
    shards = spark.read.schema(schema).parquet(index_path)
    n_bytes = shards.select(F.sum("n_bytes")).first()[0] or 0
    return LineIndex(
        shards, to_qualified_uri(spark, index_path), n_shards, n_bytes, min_chars
    )


def drop_indexed_lines(
    docs: DataFrame, index: LineIndex, min_docs: int = 5
) -> DataFrame:
    """Apply `drop_common_lines` using a prebuilt index, which may come from another corpus.

    A small index is loaded by every worker, so the documents are not shuffled. For a larger index, their line hashes
    are shuffled to the shards. Lookups of lines that are not in the index have a false positive rate of 2^-32.
    """
    if not 2 <= min_docs <= MAX_COUNT:
        raise ValueError(f"min_docs must be from 2 to {MAX_COUNT}")
    if (
        index.n_bytes <= MAX_INDEX_BYTES_PER_WORKER
        and urlsplit(index.uri).scheme in _TASK_READABLE_SCHEMES
    ):
        return _probe_index_locally(docs, index, min_docs)
    return _probe_index_with_shuffle(docs, index, min_docs)


class _LineBatch:
    """The lines of a batch of texts. `places`, `rows` and `keys` cover only lines of at least `min_chars` characters."""

    def __init__(self, texts: pa.Array, min_chars: int):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.lines = line_lists.flatten()
        self.bounds = line_lists.offsets.to_numpy()
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        self.places = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        self.rows = np.searchsorted(self.bounds, self.places, "right") - 1
        self.keys = Ragged.from_arrow(normalized.take(self.places)).digests()

    def without(self, drop_mask: np.ndarray) -> tuple:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[self.places[drop_mask]] = False
        offsets = prefix_sums(keep_mask)[self.bounds].astype(np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.lines.filter(keep_mask)), "\n"
        )
        return texts, np.diff(self.bounds), np.diff(self.bounds - offsets)


class _IndexShard:
    """The arrays of one shard, ordered by perfect-hash slot. Only duplicated lines have an entry in `last_docs`."""

    def __init__(self, row: dict):
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        }
        self.slot_of = PerfectHash(arrays["words"], arrays["level_sizes"])
        self.fingerprints = arrays["fingerprints"]
        self.counts = arrays["counts"]
        self.last_docs = arrays["last_docs"]
        self.repeated_slots = np.flatnonzero(self.counts > 1)

    def must_drop(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_docs: int
    ) -> np.ndarray:
        slots = self.slot_of(keys)
        drop_mask = (
            (slots >= 0)
            & (self.fingerprints[slots] == _fingerprint(keys))
            & (self.counts[slots] >= min_docs)
        )
        drop_mask[drop_mask] = (
            self.last_docs[np.searchsorted(self.repeated_slots, slots[drop_mask])]
            != doc_ids[drop_mask]
        )
        return drop_mask


def _choose_shard_count(n_lines: int, n_task_slots: int) -> int:
    """Choose the shard count. Small shards use idle cores, but every batch probes each shard, so their number is capped."""
    return max(min(n_task_slots, MAX_SMALL_SHARDS), -(-n_lines // LINES_PER_SHARD))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype(np.uint32)


def _keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _distinct_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per distinct line hash in each document."""

    def hash_lines(doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> tuple:
        lines = _LineBatch(texts, min_chars)
        triples = np.column_stack([lines.rows, lines.keys])
        distinct, _ = Ragged(
            triples.ravel(), np.arange(len(triples) + 1) * 3
        ).distinct()
        rows, high, low = distinct.values.reshape(-1, 3).T
        return doc_ids.take(rows), text_hashes.take(rows), high, low

    return map_batches(
        docs,
        hash_lines,
        "doc_id long, text_hash long, high long, low long",
        *row_key(),
        "text",
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash(keys))
    counts = lines["docs"].to_numpy()[slot_order]
    arrays = {
        "words": perfect_hash.words,
        "level_sizes": perfect_hash.level_sizes,
        "fingerprints": _fingerprint(keys)[slot_order],
        "counts": np.minimum(counts, MAX_COUNT),
        "last_docs": lines["last_doc"].to_numpy()[slot_order][counts > 1],
    }
    serialized = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    metadata = {
        "shard": lines["shard"][0].as_py(),
        "uses": int(counts.sum()),
        "n_bytes": sum(map(len, serialized.values())),
    }
    return pa.Table.from_pylist([metadata | serialized])


def _load_shards(uri: str) -> dict[int, _IndexShard]:
    filesystem, path = resolve_task_file_system(uri)
    return {
        row["shard"]: _IndexShard(row)
        for row in pq.read_table(
            path, filesystem=filesystem, use_threads=False
        ).to_pylist()
    }


def _probe_index_locally(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    get_shards: Callable[[], dict[int, _IndexShard]] = cache_per_worker(
        docs.sparkSession, _load_shards, index.uri
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    def drop_lines(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        lines = _LineBatch(texts, min_chars)
        line_doc_ids = doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[lines.rows]
        shard_ids = lines.keys[:, 0] % n_shards
        indices_by_shard = Ragged.from_lengths(
            np.argsort(shard_ids), np.bincount(shard_ids)
        )
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id in (
            get_shards().keys() & np.flatnonzero(indices_by_shard.lengths).tolist()
        ):
            indices = indices_by_shard[shard_id]
            drop_mask[indices] = get_shards()[shard_id].must_drop(
                lines.keys[indices], line_doc_ids[indices], min_docs
            )
        return lines.without(drop_mask)

    return add_columns(
        docs, drop_lines, _RESULT_SCHEMA, col("doc_id").cast("long"), "text"
    )


def _probe_index_with_shuffle(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Shuffle line hashes to their shards. Hot shards, such as that of a very common line, are replicated across tasks."""
    min_chars = index.min_chars
    shards = index.shards.withColumn("copies", ceil(col("uses") / PROBES_PER_TASK))
    probes = (
        _distinct_line_hashes(docs, min_chars)
        .distinct()
        .withColumn("shard", pmod("high", lit(index.n_shards)))
    )
    doc_key = struct("doc_id", "text_hash")
    probes = skew_aware_join(
        probes, shards.select("shard", "copies", "uses"), "shard", doc_key, "inner"
    )
    probes = probes.withColumn("copy", pmod(xxhash64(doc_key), "copies"))
    replicas = shards.select(
        "shard",
        explode(sequence(lit(0), col("copies") - 1)).alias("copy"),
        *_SHARD_ARRAY_DTYPES,
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    hits = cogrouped.applyInArrow(
        partial(_probe_shard, min_docs), "doc_id long, text_hash long, high long"
    )
    hits_by_doc = hits.groupBy("doc_id", "text_hash").agg(
        collect_list("high").alias("finding")
    )
    docs, hits_col = join_findings(
        docs, materialize(hits_by_doc, "common_lines"), 8 * size("finding")
    )

    def drop_lines(texts: pa.Array, hashes: pa.Array) -> tuple:
        lines = _LineBatch(texts, min_chars)
        rows = np.append(lines.rows, pc.list_parent_indices(hashes).to_numpy())
        _, hash_ids = np.unique(
            np.append(lines.keys[:, 0], hashes.flatten().to_numpy()),
            return_inverse=True,
        )
        line_keys, hit_keys = np.split(rows << 32 | hash_ids, [len(lines.rows)])
        return lines.without(np.isin(line_keys, hit_keys))

    return add_columns(docs, drop_lines, _RESULT_SCHEMA, "text", hits_col).drop(
        hits_col
    )


def _probe_shard(min_docs: int, probes: pa.Table, shard: pa.Table) -> pa.Table:
    doc_ids = probes["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    drop_mask = _IndexShard(shard.to_pylist()[0]).must_drop(
        _keys(probes), doc_ids, min_docs
    )
    return probes.select(["doc_id", "text_hash", "high"]).filter(drop_mask)
