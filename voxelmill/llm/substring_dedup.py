"""Deduplicate passages by matching runs of identical content-defined chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lag,
    sort_array,
    struct,
    xxhash64,
)

from voxelmill.cluster import materialize, staged
from voxelmill.llm.chunking import split_chunks
from voxelmill.llm.frames import (
    add_columns,
    join_findings,
    skew_aware_join,
    map_batches,
    filter_duplicate_keys,
    row_key,
)
from voxelmill.llm.ragged import WHITESPACE, Ragged, is_any_of, splitmix64, is_run_start

_MAX_WORD_BYTES = 32
_RESULT_SCHEMA = """
    text string, removed_spans array<struct<start int, stop int, source_id long, source_start int>>,
    n_removed_bytes long, n_shared_bytes long"""


def remove_duplicate_passages(
    docs: DataFrame, min_passage: int = 130, min_chunk: int = 20, min_words: int = 20
) -> DataFrame:
    """Remove all but the first occurrence of each passage (by id, then offset), including repeats within a text.

    A passage is a run of chunks with at least `min_passage` bytes or, if words are short, `min_words` words, and is
    identified by its chunk digests. The chunks at either end of a duplicate depend on the surrounding text, so about
    100 of its bytes go undetected; the defaults find nearly all 50-word duplicates. Removed spans are shrunk to word
    boundaries.

    `text` is replaced with the remaining text. `removed_spans` lists the removed ranges as UTF-8 byte offsets into the
    original text. Each span appears contiguously in the original text of `source_id`, starting at `source_start`.
    `n_removed_bytes` is their total length. `n_shared_bytes` counts the bytes in passages that also appear in another
    document, so it includes first occurrences.

    Null texts stay null, and very long texts are searched in full. Duplicate rows count as one document and are not
    deduplicated against each other. Other rows with equal ids are ordered by text hash, and null ids sort last. Other
    columns are preserved unless they share a name with an output column; empty input produces empty output. The query
    plan does not depend on input size: texts are chunked once, and only those with duplicate passages are shuffled.
    """
    spark = docs.sparkSession
    doc_key = [isnull("doc_id").alias("no_id"), "doc_id", "text_hash"]
    passages = filter_duplicate_keys(
        hash_passages(docs, min_passage, min_chunk, min_words), "digest"
    )
    with staged(spark, passages.distinct(), "repeats") as duplicates:
        doc_hash = xxhash64(*doc_key)
        first_occurrences = duplicates.groupBy("digest").agg(
            F.min(struct(*doc_key, "start")).alias("first"),
            (F.min(doc_hash) != F.max(doc_hash)).alias("shared"),
            count("*").alias("uses"),
        )
        with staged(spark, first_occurrences, "origins") as first_occurrences:
            matches = skew_aware_join(
                duplicates,
                first_occurrences,
                "digest",
                struct(*doc_key, "start"),
                "inner",
                may_broadcast=False,
            )
            findings = materialize(_merge_adjacent_passages(matches), "passages")
    docs, finding_col = join_findings(docs, findings, may_broadcast=False)
    return add_columns(docs, _remove_spans, _RESULT_SCHEMA, "text", finding_col).drop(
        finding_col
    )


def hash_passages(
    docs: DataFrame, min_passage: int, min_chunk: int, min_words: int
) -> DataFrame:
    """Return the document key, byte offsets and digest of each candidate passage.

    The candidates are the shortest passage starting at each chunk, plus the shortest one ending at the end of the text.
    """

    def hash_batch(doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> tuple:
        texts = Ragged.from_arrow(texts)
        chunks, doc_bounds = split_chunks(texts, min_chunk)
        rows = np.repeat(np.arange(len(texts)), np.diff(doc_bounds))
        size_criteria = (chunks.bounds, min_passage), (
            _count_words_before(texts, chunks.bounds),
            min_words,
        )
        stops = np.minimum(
            *(
                np.searchsorted(totals, totals[:-1] + max(minimum, 1))
                for totals, minimum in size_criteria
            )
        )
        starts = np.flatnonzero(stops <= doc_bounds[rows + 1])
        tail_starts = starts[
            np.roll(is_run_start(rows[starts]), -1)
            & (stops[starts] < doc_bounds[rows[starts] + 1])
        ]
        starts, stops = np.append(starts, tail_starts), np.append(
            stops[starts], doc_bounds[rows[tail_starts] + 1]
        )

        chunk_digests = chunks.digests()[:, 0].view(np.uint64)
        digests = np.zeros(len(starts), np.uint64)
        for step in range((stops - starts).max(initial=0)):
            active = np.flatnonzero(starts + step < stops)
            digests[active] = (
                splitmix64(digests[active]) + chunk_digests[starts[active] + step]
            )
        rows = rows[starts]
        offsets = (
            chunks.bounds[chunk_indices] - texts.bounds[rows]
            for chunk_indices in (starts, stops)
        )
        return (
            doc_ids.take(rows),
            text_hashes.take(rows),
            *offsets,
            digests.view(np.int64),
        )

    schema = "doc_id long, text_hash long, start int, stop int, digest long"
    return map_batches(docs, hash_batch, schema, *row_key(), "text")


def _count_words_before(texts: Ragged, offsets: np.ndarray) -> np.ndarray:
    is_whitespace = is_any_of(texts.values, WHITESPACE)
    can_start_word = np.append(True, is_whitespace)
    can_start_word[texts.bounds] = True
    return np.searchsorted(
        np.flatnonzero(can_start_word[:-1] & ~is_whitespace), offsets
    )


def _merge_adjacent_passages(matches: DataFrame) -> DataFrame:
    """Collect each document's duplicate passages and their sources, if any, merging contiguous matches into spans."""
    key_cols = ["doc_id", "text_hash"]
    window = Window.partitionBy("doc_id", "text_hash").orderBy("start", "stop")
    # Keep a passage that overlaps its own first occurrence; removing it would also remove part of that occurrence.
    overlaps_first = "first.doc_id <=> doc_id AND first.text_hash = text_hash AND start - first.start < stop - start"
    source = expr(
        f"IF({overlaps_first}, NULL, struct(first.doc_id, first.text_hash, first.start - start AS shift))"
    )
    merge_key = struct("shared", "source")
    extends_previous = merge_key.eqNullSafe(lag(merge_key).over(window)) & (
        col("start") <= lag("stop").over(window)
    )
    spans = (
        matches.select(*key_cols, "start", "stop", "shared", source.alias("source"))
        .withColumn("is_new", ~extends_previous)
        .withColumn("run", count_if("is_new").over(window))
        .groupBy(
            *key_cols,
            "run",
            "shared",
            col("source.doc_id").alias("source_id"),
            "source.shift",
        )
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    span = struct("start", "stop", "shared", "source_id", "shift")
    return spans.groupBy(*key_cols).agg(sort_array(collect_list(span)).alias("finding"))


def _remove_spans(texts: pa.Array, findings: pa.Array) -> tuple:
    texts = texts.cast(pa.binary())
    has_spans = findings.is_valid()
    cleaned_texts, removed_spans, (n_removed, n_shared) = (
        [],
        [[]] * len(texts),
        np.zeros((2, len(texts)), np.int64),
    )
    affected_rows = zip(
        np.flatnonzero(has_spans),
        texts.filter(has_spans).to_pylist(),
        findings.filter(has_spans).to_pylist(),
    )
    for row, text, spans in affected_rows:
        removals, bounds, shared_until = [], [0], 0
        for span in spans:
            if span["shared"]:
                n_shared[row] += span["stop"] - max(span["start"], shared_until)
                shared_until = span["stop"]
            if span["shift"] is not None:
                start, stop = _snap_to_word_boundaries(
                    text, span["start"], span["stop"]
                )
                if (start := max(start, bounds[-1])) < stop:
                    removals.append(
                        (start, stop, span["source_id"], start + span["shift"])
                    )
                    bounds += start, stop
        cleaned_texts.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(bounds[::2], [*bounds[1::2], len(text)])
            )
        )
        removed_spans[row], n_removed[row] = removals, len(text) - len(
            cleaned_texts[-1]
        )
    return (
        pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, pa.binary())),
        removed_spans,
        n_removed,
        n_shared,
    )


def _snap_to_word_boundaries(text: bytes, start: int, stop: int) -> tuple[int, int]:
    """Move each end of the span inward to the nearest word boundary, if one is within `_MAX_WORD_BYTES`."""

    def find_boundary(offsets: range) -> int:
        boundaries = (
            offset
            for offset in offsets
            if offset in (0, len(text)) or text[offset - 1] in WHITESPACE
        )
        return next(boundaries, offsets[0])

    return find_boundary(range(start, stop)[:_MAX_WORD_BYTES]), find_boundary(
        range(stop, start, -1)[:_MAX_WORD_BYTES]
    )
