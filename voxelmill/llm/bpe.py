"""Byte-level BPE encoding and decoding. Chunks shared between documents are deduplicated and encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
)

from voxelmill.cluster import materialize
from voxelmill.llm.chunking import split_chunks
from voxelmill.llm.frames import (
    SIEVE_WORDS,
    add_columns,
    build_bloom_filter,
    skew_aware_join,
    map_batches,
    cache_per_worker,
)
from voxelmill.llm.ragged import Ragged, concat_ranges, prefix_sums
from voxelmill.llm.vocabularies import (
    BYTE_BPE,
    ByteLevelVocabulary,
    read_tokenizer_file,
    find_word_boundaries,
)


def encode(
    docs: DataFrame,
    tokenizer: str = BYTE_BPE,
    round_trip: bool = False,
    min_chunk: int = 512,
    sieve_words: int = SIEVE_WORDS,
) -> DataFrame:
    """Return `doc_id` and token `ids`, matching the tokenizers library on the full text with no special tokens added.

    Texts are split into content-defined chunks. For documents with any shared chunk, the chunks are deduplicated
    across the corpus, encoded once and joined back; `n_chunks` is the number a document was assembled from. The
    chunk boundaries are then re-encoded. A fixed-size Bloom filter identifies documents with no shared chunks,
    which skip the joins and shuffles. An undersized filter shuffles more documents but does not change the result.

    With `round_trip`, `decoded` holds the result of `decode` on the ids, which avoids sending them to a second worker.

    Null or empty texts have no token ids. Each input row produces one output row, including duplicates and rows
    with a null id. Other columns are dropped; empty input produces empty output.
    """
    get_vocabulary = _broadcast_vocabulary(docs, tokenizer)
    may_be_shared = build_bloom_filter(
        _find_duplicate_digests(docs, min_chunk), sieve_words
    )
    doc_id = col("doc_id").cast("long")

    def chunk_texts(texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        chunks, doc_bounds = split_chunks(texts, min_chunk)
        return (
            chunks,
            doc_bounds,
            Ragged(may_be_shared(chunks.digests()[:, 0]), doc_bounds).reduce(np.add)
            > 0,
        )

    def build_output(doc_ids: pa.Array, ids: Ragged, n_chunks: np.ndarray) -> tuple:
        return (
            doc_ids,
            ids.to_lists(),
            n_chunks,
            *([_decode_to_strings(get_vocabulary(), ids)] if round_trip else []),
        )

    def encode_unshared(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        *_, has_shared = chunk_texts(Ragged.from_arrow(texts))
        ids = get_vocabulary().encode(Ragged.from_arrow(texts.filter(~has_shared)))
        return build_output(
            doc_ids.filter(~has_shared), ids, np.zeros(len(ids), np.int32)
        )

    def explode_chunks(row_ids: pa.Array, doc_ids: pa.Array, texts: pa.Array) -> tuple:
        chunks, doc_bounds, has_shared = chunk_texts(Ragged.from_arrow(texts))
        row_indices = np.repeat(np.arange(len(texts)), np.diff(doc_bounds))
        positions = np.flatnonzero(has_shared[row_indices])
        return (
            row_ids.take(row_indices[positions]),
            doc_ids.take(row_indices[positions]),
            positions,
            chunks.take(positions).to_binary(),
        )

    def encode_chunks(chunks: pa.Array) -> tuple:
        ids = get_vocabulary().encode(Ragged.from_arrow(chunks))
        return (
            Ragged(
                ids.values.astype(token_id_dtype(len(get_vocabulary().tokens))),
                ids.bounds,
            ).to_binary(),
        )

    def assemble_documents(doc_ids: pa.Array, parts: pa.Array) -> tuple:
        chunks = Ragged.from_arrow(
            parts.flatten(), token_id_dtype(len(get_vocabulary().tokens))
        )
        n_chunks = pc.list_value_length(parts).to_numpy()
        return build_output(
            doc_ids,
            merge_chunk_encodings(get_vocabulary(), chunks, prefix_sums(n_chunks)),
            n_chunks,
        )

    # Row ids are assigned once, on materialization, so they stay stable when downstream tasks are retried.
    chunk_schema = "row_no long, doc_id long, place int, chunk binary"
    chunks = map_batches(
        docs,
        explode_chunks,
        chunk_schema,
        monotonically_increasing_id(),
        doc_id,
        "text",
    )
    digest = unhex(sha2("chunk", 256)).alias("digest")
    chunks = materialize(chunks.select("*", digest), "chunks")
    distinct_chunks = chunks.groupBy("chunk").agg(count("*").alias("uses"))
    encoded = add_columns(distinct_chunks, encode_chunks, "ids binary", "chunk").select(
        digest, "ids", "uses"
    )
    encoded = materialize(encoded, "chunk_ids")
    parts = skew_aware_join(
        chunks.drop("chunk"),
        encoded,
        "digest",
        struct("row_no", "place"),
        "inner",
        32 + length("ids"),
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    parts_by_doc = (
        parts.repartition("row_no")
        .groupBy("row_no", "doc_id")
        .agg(ordered_ids.alias("parts"))
    )

    schema = "doc_id long, ids array<int>, n_chunks int" + (
        ", decoded string" if round_trip else ""
    )
    assembled = map_batches(parts_by_doc, assemble_documents, schema, "doc_id", "parts")
    return map_batches(docs, encode_unshared, schema, doc_id, "text").unionByName(
        assembled
    )


def decode(rows: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Decode the `ids` column into a `text` column, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Other columns pass through.
    """
    get_vocabulary = _broadcast_vocabulary(rows, tokenizer)

    def decode_batch(id_lists: pa.Array) -> tuple:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(get_vocabulary().tokens))
        bounds = prefix_sums(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        return (
            _decode_to_strings(
                get_vocabulary(),
                Ragged(
                    ids[is_valid],
                    bounds - np.searchsorted(np.flatnonzero(~is_valid), bounds),
                ),
            ),
        )

    return add_columns(rows, decode_batch, "text string", "ids")


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the narrowest little-endian dtype that fits every token id."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def merge_chunk_encodings(
    vocabulary: ByteLevelVocabulary, chunks: Ragged, doc_bounds: np.ndarray
) -> Ragged:
    """Merge per-chunk token ids into per-document ids. `doc_bounds` holds each document's offsets into `chunks`.

    The words around each chunk boundary are re-encoded. The window doubles until each end either reaches the edge
    of the text or is a word that touches no boundary and keeps its original ids. Outside that window, the
    per-chunk ids are already correct.
    """
    texts = vocabulary.decode(chunks.joined(doc_bounds))
    token_starts = prefix_sums(vocabulary.tokens.lengths[chunks.values])
    word_bounds = find_word_boundaries(texts)
    word_token_bounds = np.searchsorted(token_starts, word_bounds)
    doc_word_bounds = np.searchsorted(word_bounds, texts.bounds)
    cuts = np.setdiff1d(token_starts[chunks.bounds], texts.bounds)
    cut_words = np.searchsorted(word_bounds, cuts, "right") - 1
    doc_end_idx = np.searchsorted(doc_word_bounds, cut_words, "right")

    def build_windows(radius: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and stops of non-overlapping word ranges, and the range index of each chunk boundary."""
        start = np.minimum.accumulate(
            np.maximum(cut_words - radius, doc_word_bounds[doc_end_idx - 1])[::-1]
        )[::-1]
        stop = np.maximum.accumulate(
            np.minimum(cut_words + 1 + radius, doc_word_bounds[doc_end_idx])
        )
        is_new_window = np.append(True, start[1:] >= stop[:-1])[: len(start)]
        return (
            start[is_new_window],
            stop[np.roll(is_new_window, -1)],
            np.cumsum(is_new_window) - 1,
        )

    def matches_original(
        word_idx: np.ndarray, reencoded: Ragged, at_end: bool
    ) -> np.ndarray:
        sizes = np.minimum(
            word_token_bounds[word_idx + 1] - word_token_bounds[word_idx],
            reencoded.lengths,
        )
        new_ids = reencoded.values[
            concat_ranges(
                reencoded.bounds[1:] - sizes if at_end else reencoded.bounds[:-1], sizes
            )
        ]
        return (
            Ragged.from_lengths(
                new_ids
                != chunks.values[concat_ranges(word_token_bounds[word_idx], sizes)],
                sizes,
            ).reduce(np.add)
            == 0
        )

    radius = np.ones(len(cuts), np.int64)
    while True:
        start, stop, window_idx = build_windows(radius)
        sizes = word_bounds[stop] - word_bounds[start]
        reencoded = vocabulary.encode(
            Ragged.from_lengths(
                texts.values[concat_ranges(word_bounds[start], sizes)], sizes
            )
        )
        start_is_stable = matches_original(start, reencoded, at_end=False) | np.isin(
            start, doc_word_bounds
        )
        end_is_stable = matches_original(stop - 1, reencoded, at_end=True) | np.isin(
            stop, doc_word_bounds
        )
        if (converged := start_is_stable & end_is_stable).all():
            break
        radius[~converged[window_idx]] *= 2

    old_starts = word_token_bounds[start]
    old_sizes = word_token_bounds[stop] - word_token_bounds[start]
    unchanged_ids = np.delete(
        chunks.values, concat_ranges(old_starts, old_sizes)
    ).astype(np.int32)
    ids = np.insert(
        unchanged_ids,
        np.repeat(old_starts - prefix_sums(old_sizes)[:-1], reencoded.lengths),
        reencoded.values,
    )
    bounds = chunks.bounds[doc_bounds]
    return Ragged(
        ids,
        bounds
        + prefix_sums(reencoded.lengths - old_sizes)[
            np.searchsorted(old_starts, bounds)
        ],
    )


def _decode_to_strings(vocabulary: ByteLevelVocabulary, ids: Ragged) -> list[str]:
    return [text.decode(errors="replace") for text in vocabulary.decode(ids).to_bytes()]


def _broadcast_vocabulary(
    rows: DataFrame, tokenizer: str
) -> Callable[[], ByteLevelVocabulary]:
    definition = read_tokenizer_file(tokenizer)
    ByteLevelVocabulary.checked(definition)
    return cache_per_worker(rows.sparkSession, ByteLevelVocabulary, definition)


def _find_duplicate_digests(docs: DataFrame, min_chunk: int) -> DataFrame:
    def hash_chunks(texts: pa.Array) -> tuple:
        chunks, _ = split_chunks(Ragged.from_arrow(texts), min_chunk)
        return (chunks.digests()[:, 0],)

    return (
        map_batches(docs, hash_chunks, "digest long", "text")
        .groupBy("digest")
        .count()
        .filter("count > 1")
    )
