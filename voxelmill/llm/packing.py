"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024), and unpack them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxelmill.cluster import PARQUET_OPTIONS, split_by_candidate_keys, count_task_slots
from voxelmill.llm.bpe import token_id_dtype
from voxelmill.llm.frames import map_batches, cache_per_worker, row_key
from voxelmill.llm.ragged import Ragged, concat_ranges, prefix_sums
from voxelmill.llm.vocabularies import (
    BYTE_BPE,
    ByteLevelVocabulary,
    read_tokenizer_file,
)

SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 4
MAX_TASKS = 200_000

# Per-row overhead added to the text size when sizing shards. Limits the number of tiny documents per shard.
ROW_BYTES = 64

SEQUENCE_SCHEMA = """
    shard long, sequence_no long, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<long>, piece_nos array<int>"""


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    tokenizer: str = BYTE_BPE,
    end_token: str = "<|endoftext|>",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per training sequence of `length` token ids, keyed by `shard` and `sequence_no`.

    Each document is tokenized, with special tokens treated as plain text, and terminated with `end_token`. Only
    documents longer than a sequence are split, into full-length pieces plus a remainder, so nothing is truncated.
    Pieces are hash-partitioned into shards of about `shard_bytes` of text, which mixes sources and duplicates, and
    each shard is packed using best-fit decreasing. Duplicate rows are tokenized once and distributed round-robin
    across shards. Ties are broken by document id and piece, so the result does not depend on the input partitioning.

    `input_ids` is one row of the token id matrix, stored as little-endian integers of `id_bytes` bytes and padded
    with `end_token`. `position_ids` holds 16-bit positions that reset to 0 at each segment and at the padding.
    `cu_seqlens` holds the cumulative segment lengths, starting at 0. `doc_ids` and `piece_nos` identify the source
    of each segment.

    Null or empty text produces only the end token. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored. Empty input produces no sequences.
    """
    if not 1 <= length <= 1 << 16:
        raise ValueError("length must be from 1 to 65536")
    definition = read_tokenizer_file(tokenizer)
    spec = ByteLevelVocabulary.checked(definition)
    token_to_id = spec["model"]["vocab"] | {
        token["content"]: token["id"] for token in spec["added_tokens"]
    }
    end_id = token_to_id[end_token]
    id_dtype = token_id_dtype(max(token_to_id.values()) + 1)
    get_vocabulary = cache_per_worker(
        docs.sparkSession, ByteLevelVocabulary, definition, True
    )
    result_schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def tokenize_and_split(
        doc_ids: pa.Array, texts: pa.Array, copies: pa.Array
    ) -> tuple:
        encoded = get_vocabulary().encode(Ragged.from_arrow(texts))
        ids_with_eos = np.insert(
            encoded.values.astype(id_dtype), encoded.bounds[1:], end_id
        )
        doc_tokens = Ragged.from_lengths(ids_with_eos, encoded.lengths + 1)
        n_pieces = -(-doc_tokens.lengths // length)
        rows = np.repeat(np.arange(len(doc_tokens)), n_pieces)
        piece_nos = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        pieces = Ragged(
            doc_tokens.values,
            np.append(
                doc_tokens.bounds[rows] + piece_nos * length, len(doc_tokens.values)
            ),
        )
        return (
            doc_ids.take(rows),
            piece_nos,
            pieces.lengths,
            pieces.to_binary(),
            copies.take(rows),
        )

    def pack(shard: pa.Table) -> pa.Table:
        return pa.table(_pack_shard(shard, length, end_id, id_dtype)).cast(
            result_schema
        )

    deduplicated, n_bytes = _deduplicate_with_counts(
        docs.select(col("doc_id").cast("long"), "text")
    )
    piece_schema = "doc_id long, piece_no int, size int, ids binary, copies long"
    pieces = map_batches(
        deduplicated, tokenize_and_split, piece_schema, "doc_id", "text", "copies"
    )
    n_shards = -(-n_bytes // shard_bytes)
    n_tasks = min(
        n_shards,
        max(count_task_slots(docs.sparkSession), n_shards // SHARDS_PER_TASK),
        MAX_TASKS,
    )
    sharded = pieces.selectExpr(
        "*", f"explode(sequence(0, least(copies, {n_shards}) - 1)) AS turn"
    ).selectExpr(
        *("doc_id", "piece_no", "size", "ids"),
        f"(pmod(xxhash64(doc_id, piece_no, ids), {n_shards}) + turn) % {n_shards} AS shard",
        f"(copies - turn - 1) div {n_shards} + 1 AS copies",
    )
    partitioned = sharded.withColumn(
        "task", (col("shard") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "shard").applyInArrow(pack, SEQUENCE_SCHEMA)


def write_sequences(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences to a new directory as Parquet and return a DataFrame that reads them back."""
    sequences.write.options(**PARQUET_OPTIONS).parquet(output_dir, compression="zstd")
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(output_dir)


def to_matrices(sequences: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch of stored sequences to token id and position matrices for a data loader, one row per sequence."""
    ids = Ragged.from_arrow(
        sequences["input_ids"], f"<u{sequences['id_bytes'][0]}"
    ).values
    positions = Ragged.from_arrow(sequences["position_ids"], "<u2").values
    return ids.reshape(len(sequences), -1), positions.reshape(len(sequences), -1)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Unpack sequences into one row per segment, with columns `doc_id`, `piece_no` and `ids`."""

    def unpack(
        id_bytes: pa.Array,
        input_ids: pa.Array,
        cu_seqlens: pa.Array,
        doc_ids: pa.Array,
        piece_nos: pa.Array,
    ):
        rows = Ragged.from_arrow(input_ids, f"<u{id_bytes[0]}")
        offsets = cu_seqlens.to_pylist()
        segments = [
            segment
            for row in range(len(rows))
            for segment in np.split(rows[row], offsets[row])[1:-1]
        ]
        return doc_ids.flatten(), piece_nos.flatten(), pa.array(segments)

    columns = "id_bytes", "input_ids", "cu_seqlens", "doc_ids", "piece_nos"
    return map_batches(
        sequences, unpack, "doc_id long, piece_no int, ids array<int>", *columns
    )


class _OpenSequences:
    """Partially filled sequences indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def add(self, sequence_no: int, free_space: int) -> None:
        self.by_room.setdefault(free_space, []).append(sequence_no)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the sequence with the least free space that fits `size`, and return its number and free space."""
        if self.tree[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < size)
        free_space = node - self.leaves
        sequence_no = self.by_room[free_space].pop()
        if not self.by_room[free_space]:
            self._set(free_space, 0)
        return sequence_no, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        self.tree[node] = value
        while node := node // 2:
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])


def best_fit_pack(sizes: list[int], capacity: int) -> np.ndarray:
    """Assign pieces in order to the fullest sequence that fits, or a new one. Return each piece's sequence number."""
    open_sequences = _OpenSequences(capacity)
    assignments, n_sequences = [], 0
    for size in sizes:
        sequence_no, free_space = open_sequences.take_tightest(size) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence_no + 1)
        if free_space > size:
            open_sequences.add(sequence_no, free_space - size)
        assignments.append(sequence_no)
    return np.array(assignments, np.int64)


def _deduplicate_with_counts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct rows with a `copies` count, and the estimated input bytes. Only duplicate rows are shuffled."""
    row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    key_stats = docs.groupBy(*row_key()).agg(
        count("*").alias("copies"), F.sum(row_size).alias("weight")
    )
    n_bytes, max_copies = key_stats.select(F.sum("weight"), F.max("copies")).first()
    if (max_copies or 1) == 1:
        return docs.withColumn("copies", lit(1)), n_bytes or 1
    candidates, unique_docs = split_by_candidate_keys(
        docs.select(*row_key(), "text"),
        key_stats.where("copies > 1"),
        ["doc_id", "text_hash"],
    )
    candidate_counts = candidates.groupBy("doc_id", "text").agg(
        count("*").alias("copies")
    )
    return candidate_counts.union(unique_docs.select("doc_id", "text", lit(1))), n_bytes


def _pack_shard(shard: pa.Table, length: int, pad_id: int, id_dtype: np.dtype) -> dict:
    shard = shard.sort_by(
        [
            ("size", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece_no", "ids")),
        ]
    )
    row_indices = np.repeat(np.arange(len(shard)), shard["copies"].to_numpy())
    assignments = best_fit_pack(shard["size"].to_numpy()[row_indices].tolist(), length)
    pieces = (
        shard.take(row_indices[np.argsort(assignments, kind="stable")])
        .combine_chunks()
        .to_batches()[0]
    )
    sizes = Ragged.from_lengths(pieces["size"].to_numpy(), np.bincount(assignments))
    n_tokens = sizes.reduce(np.add)
    n_sequences = len(sizes)

    matrix = np.full((n_sequences, length), pad_id, id_dtype)
    matrix[np.arange(length) < n_tokens[:, None]] = Ragged.from_arrow(
        pieces["ids"], id_dtype
    ).values
    sizes_with_padding = np.insert(sizes.values, sizes.bounds[1:], length - n_tokens)
    positions = concat_ranges(
        np.zeros_like(sizes_with_padding), sizes_with_padding
    ).astype("<u2")
    segment_ends = np.cumsum(sizes.values) - np.repeat(
        prefix_sums(n_tokens)[:-1], sizes.lengths
    )
    row_bounds = np.arange(n_sequences + 1) * length
    return {
        "shard": np.full(n_sequences, pieces["shard"][0].as_py()),
        "sequence_no": np.arange(n_sequences),
        "id_bytes": np.full(n_sequences, id_dtype.itemsize),
        "input_ids": Ragged(matrix.ravel(), row_bounds).to_binary(),
        "position_ids": Ragged(positions, row_bounds).to_binary(),
        "cu_seqlens": Ragged.from_lengths(
            np.insert(segment_ends, sizes.bounds[:-1], 0), sizes.lengths + 1
        ).to_lists(),
        "doc_ids": pa.LargeListArray.from_arrays(sizes.bounds, pieces["doc_id"]),
        "piece_nos": pa.LargeListArray.from_arrays(sizes.bounds, pieces["piece_no"]),
    }
