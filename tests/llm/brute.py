"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import xxhash

ASCII_WHITESPACE = " \t\n\v\f\r"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def drop_common_lines(
    rows: list[tuple], min_docs: int = 5, min_chars: int = 40
) -> list[tuple]:
    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in {
            lower(line.strip(ASCII_WHITESPACE)) for line in (text or "").split("\n")
        }:
            doc_ids_by_line[key].append(doc_id)

    def should_keep_line(doc_id: int | None, line: str) -> bool:
        key = lower(line.strip(ASCII_WHITESPACE))
        max_doc_id = max(
            (
                candidate_id
                for candidate_id in doc_ids_by_line[key]
                if candidate_id is not None
            ),
            default=None,
        )
        return (
            len(key) < min_chars
            or len(doc_ids_by_line[key]) < min_docs
            or doc_id == max_doc_id
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep_line(doc_id, line)]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def simhash_fingerprint(text: str | None, shingle: int = 3) -> int:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, has_edge) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for start in nodes:
        if start not in component_by_node:
            members = [start]
            for node in members:
                members += [
                    other
                    for other in nodes
                    if has_edge(node, other) and other not in members
                ]
            component_by_node |= dict.fromkeys(members, frozenset(members))
    return component_by_node


def near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [simhash_fingerprint(text) for _, text in rows]
    clusters = components(set(fingerprints), lambda a, b: (a ^ b).bit_count() <= 3)
    ids_by_cluster = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_cluster[clusters[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, fingerprint, min(ids_by_cluster[clusters[fingerprint]], default=None))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def normalize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def contamination(text: str | None, items: list[tuple], window: int = 10) -> tuple:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        tokens = normalize_words(item_text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + window])].add(item_id)
    tokens = normalize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(tokens) - size + 1):
            if item_ids := item_ids_by_ngram.get(tuple(tokens[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_item_ids |= item_ids
    return (
        len(tokens),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def find_matches(text: str | None, item_text: str | None) -> list[tuple]:
    """Return (length, document offset, item offset) for the match starting at each pair of equal words."""
    doc_words = normalize_words(text)
    item_words = normalize_words(item_text)
    lengths = {}
    positions_by_word = defaultdict(list)
    for j, word in enumerate(item_words):
        positions_by_word[word].append(j)
    for i in reversed(range(len(doc_words))):
        for j in positions_by_word[doc_words[i]]:
            lengths[i, j] = 1 + lengths.get((i + 1, j + 1), 0)
    return [(length, i, j) for (i, j), length in lengths.items()]


def word_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_set(text: str | None, shingle: int) -> frozenset:
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[i : i + shingle])
        for i in range(max(len(tokens) - shingle + 1, 1) if tokens else 0)
    )


def jaccard_components(
    rows: list[tuple], shingle: int = 3, threshold_pct: int = 90
) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle) for _, text in rows]

    def is_similar(i: int, j: int) -> bool:
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        return 100 * min_size >= threshold_pct * max_size > 0 and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j])

    clusters = components(range(len(rows)), is_similar)
    member_ids_by_row = [
        [rows[j][0] for j in clusters[i] if rows[j][0] is not None]
        for i in range(len(rows))
    ]
    return [
        (doc_id, len(shingles), min(member_ids, default=None))
        for (doc_id, _), shingles, member_ids in zip(
            rows, shingle_sets, member_ids_by_row
        )
    ]


def jaccard_links(rows: list[tuple], shingle: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle) for _, text in rows]

    def is_similar(left: frozenset, right: frozenset) -> bool:
        intersection_size = len(left & right)
        return (
            100 * intersection_size
            >= threshold_pct * (len(left) + len(right) - intersection_size)
            > 0
        )

    n_links = [
        sum(is_similar(shingles, other) for other in shingle_sets) - bool(shingles)
        for shingles in shingle_sets
    ]
    return [
        (*row, count)
        for row, count in zip(jaccard_components(rows, shingle, threshold_pct), n_links)
    ]


def runs(symbols: list, min_repeats: int = 4, min_length: int = 6) -> list[tuple]:
    """Return (start, length, period) for each periodic run by checking every period at every position."""
    symbol_ids = {symbol: i for i, symbol in enumerate(symbols)}
    encoded = np.array([symbol_ids[symbol] for symbol in symbols])
    period_by_span = {}
    for period in range(1, len(encoded) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(encoded[period:] != encoded[:-period]),
            len(encoded) - period,
        ]
        starts = boundaries[:-1] + 1
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(tokens: list[str], periodic_runs: list[tuple]) -> str:
    dropped_positions = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_positions)


def run_report(doc_id: int | None, tokens: list[str]) -> tuple:
    periodic_runs = runs(tokens)
    top_run = max(periodic_runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in periodic_runs
    ), collapse_runs(tokens, periodic_runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(periodic_runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )
