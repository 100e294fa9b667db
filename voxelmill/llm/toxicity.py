"""Score documents for toxicity with a string-kernel support vector machine (SVM) that is robust to obfuscation.

A sentence's toxicity is the maximum over its pieces, so training uses multiple-instance learning (Andrews,
Tsochantaridis and Hofmann, 2002): every piece of a clean sentence must score low, and at least one piece of each toxic
sentence must score high. The kernel compares pieces by their subsequences, so inserted or repeated letters have little
effect on the score. Training and scoring tokenize texts into pieces in the same way; see `wording`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, octet_length, xxhash64

from voxelmill.llm.frames import add_columns, cache_per_worker
from voxelmill.llm.ragged import Ragged, concat_ranges
from voxelmill.llm.string_kernel import LandmarkIndex, fit_svm
from voxelmill.llm.vocabularies import WordCache
from voxelmill.llm.wording import (
    PHRASE_WORDS,
    WINDOW_CHARS,
    tokenize_pieces,
    tokenize_words,
)

MAX_LANDMARKS = 256
CLEAN_WORDS_PER_ROUND = 3_000
ROUNDS = 2
SVM_COST = 4.0
STEM_CHARS = 6

# Expected number of cues (the prior) in each search round. The first round is strict, so that low-confidence cues
# are only accepted for toxic texts that no high-confidence cue explains.
EXPECTED_CUES = (0.4, 8, 8, 8)

_SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. A piece's margin is `bias` plus the weighted sum of its kernels with the landmarks.

    `cues` are the words and phrases found to indicate toxicity; they guide how adjacent words are merged.
    `calibration` maps a document's evidence and length to the log odds that it is toxic. All fields are plain
    values, so the output of `dataclasses.asdict` is JSON-serializable.
    """

    landmarks: Sequence[str] = ()
    coefficients: Sequence[float] = ()
    bias: float = -1.0
    calibration: Sequence[float] = (0.0, 0.0, 0.0)
    cues: Sequence[str] = ()


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 1_500,
    max_bytes: int = 20_000,
) -> ToxicityModel:
    """Train a model on the sentences or documents that `labels` (`doc_id`, `toxic`) marks as 1 or 0.

    Training uses a bounded sample: up to `rows_per_class` labels per class, selected by hash, excluding texts longer
    than `max_bytes`. Scores are corrected for the class balance of the full label set. Null and conflicting labels
    are ignored, and duplicates count once. If either class has no examples, the model scores every text with the
    smoothed fraction of toxic labels.
    """
    label = col("toxic").cast("int")
    by_doc = labels.where(label.isin(0, 1) & isnotnull("doc_id")).groupBy("doc_id")
    valid_df = (
        by_doc.agg(F.min(label).alias("toxic"), F.max(label).alias("other"))
        .where("toxic = other")
        .drop("other")
    )
    class_counts = dict(valid_df.groupBy("toxic").count().collect())

    class_dfs = (valid_df.where(col("toxic") == value) for value in (0, 1))
    sampled = DataFrame.union(
        *(
            df.orderBy(xxhash64("doc_id"), "doc_id").limit(rows_per_class)
            for df in class_dfs
        )
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    eligible_df = (
        texts.where(octet_length("text") <= max_bytes)
        .select("text", "toxic")
        .distinct()
    )
    sample = (
        eligible_df.orderBy(xxhash64("text"), "text", "toxic")
        .limit(2 * rows_per_class)
        .toArrow()
    )
    prior = np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    return fit(
        sample["text"].to_pylist(),
        sample["toxic"].to_numpy().astype(bool),
        float(prior),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic, based only on its full text.

    Also adds `evidence`, a soft count of insults, and `worst_word`, the first piece with the highest margin in its
    tokenized form (null if there is no evidence). Null and empty texts are scored as having no evidence, and long
    texts are not truncated. Rows are scored independently, so IDs and duplicates have no effect. Other columns pass
    through unless they share a name with an output column. Empty input produces empty output.
    """
    get_scorer = cache_per_worker(docs.sparkSession, lambda: ToxicityScorer(model))
    schema = "score double, evidence double, worst_word string"
    return add_columns(docs, lambda texts: get_scorer().score(texts), schema, "text")


class ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self._landmarks = LandmarkIndex(model.landmarks) if model.landmarks else None
        self._memo = WordCache(
            lambda words: self.margins([word.decode() for word in words]).tolist(),
            size=500_000,
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        if self._landmarks is None:
            return np.full(len(words), self.model.bias)
        return (
            self._landmarks.project(words, np.array(self.model.coefficients))
            + self.model.bias
        ).round(9)

    def score(self, texts: pa.Array) -> tuple:
        vocab, ids = tokenize_pieces(texts, self.model.cues)
        pieces = vocab.to_bytes()
        margins = Ragged(np.array(self._memo(pieces))[ids.values], ids.bounds)
        evidence = _compute_evidence(margins)
        worst_words = [None] * len(texts)
        for row in np.flatnonzero(evidence):
            worst_words[row] = pieces[ids[row][margins[row].argmax()]]
        return (
            _sigmoid(
                _calibration_features(evidence, ids.lengths) @ self.model.calibration
            ),
            evidence,
            worst_words,
        )


def fit(
    texts: Sequence[str], is_toxic: np.ndarray, prior_log_odds: float
) -> ToxicityModel:
    """Fit a model to an in-memory sample; see `train`."""
    sentences = _LabelledSentences(texts, is_toxic)
    if not (sentences.toxic.any() and sentences.clean.any()):
        return ToxicityModel(calibration=(prior_log_odds, 0.0, 0.0))
    model = replace(_fit_sentences(sentences), cues=sentences.cues)
    vocab, ids = tokenize_pieces(pa.array(texts, pa.string()), model.cues)
    pieces = vocab.to_strings().to_pylist()
    coefs = dict(zip(model.landmarks, model.coefficients))
    # Leave-one-out: score a landmark that occurs only once without its own contribution, to mimic unseen pieces.
    is_singleton = np.bincount(ids.values) == 1
    margins = ToxicityScorer(model).margins(pieces) - is_singleton * np.array(
        [coefs.get(piece, 0) for piece in pieces]
    )
    features = _calibration_features(
        _compute_evidence(Ragged(margins[ids.values], ids.bounds)), ids.lengths
    )
    calibration = _fit_logistic(features, is_toxic)
    calibration[0] += prior_log_odds - np.log(is_toxic.sum() / (~is_toxic).sum())
    return replace(model, calibration=tuple(calibration.tolist()))


class _LabelledSentences:
    """Sentences with labels derived from the labels of their texts.

    Sentences from a clean text are `clean`. Sentences from a toxic text are `toxic` if they contain a cue. A
    single-sentence text keeps its label.
    """

    def __init__(self, texts: Sequence[str], labels: np.ndarray):
        split_texts = [_SENTENCE_END.split(text.strip()) for text in texts]
        counts = np.array([len(sentences) for sentences in split_texts], np.int64)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        sentences = pa.array(
            [sentence for sentences in split_texts for sentence in sentences],
            pa.string(),
        )
        cue_scores = _find_cues(*tokenize_words(sentences), text_ids, labels)
        self.cues = tuple(piece for piece, score in cue_scores.items() if score > 0)

        vocab, self.numbers = tokenize_pieces(sentences, self.cues)
        self.words = np.array(vocab.to_strings().to_pylist(), object)
        self.cue_strength = np.array(
            [cue_scores.get(word, -np.inf) for word in self.words]
        )
        has_cue = (
            Ragged(
                self.cue_strength[self.numbers.values] > 0, self.numbers.bounds
            ).reduce(np.add)
            > 0
        )
        has_words = self.numbers.lengths > 0
        self.clean = has_words & ~labels[text_ids]
        self.toxic = has_words & labels[text_ids] & (has_cue | (counts[text_ids] == 1))

    def witnesses(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the top-scoring pieces in toxic sentences and their sentence counts, most frequent first.

        Pieces that tie within a sentence split its count equally.
        """
        toxic_ids = self.numbers.take(np.flatnonzero(self.toxic))
        sentence_ids = toxic_ids.owners()
        piece_scores = Ragged(scores[toxic_ids.values], toxic_ids.bounds)
        is_max = (
            piece_scores.values == piece_scores.reduce(np.maximum, float)[sentence_ids]
        )
        counts = np.bincount(
            toxic_ids.values, is_max / np.bincount(sentence_ids, is_max)[sentence_ids]
        )
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        return order, counts[order]


def _find_cues(
    vocab: Ragged, sentences: Ragged, text_ids: np.ndarray, labels: np.ndarray
) -> dict[str, float]:
    """Return the `_cue_log_odds` of every word, and of each cue phrase that outscores all of its words.

    A word is a cue if it, or one of its stems, is far more frequent in toxic texts than expected by chance. Later
    rounds look for rarer cues, excluding the toxic texts that already contain one.
    """
    words = vocab.to_strings().to_pylist()
    ids = sentences.values
    doc_ids = text_ids[sentences.owners()]
    # Count a word only in contexts not seen before, so that duplicates and boilerplate do not produce cues.
    contexts = pd.DataFrame(
        {shift: np.roll(ids, -shift) for shift in (-2, -1, 0, 1, 2)}
    )
    new_left, new_right = (
        ~contexts.duplicated(side).to_numpy() for side in ([-2, -1, 0], [0, 1, 2])
    )
    term_mappings = Ragged(
        np.arange(len(words)), np.arange(len(words) + 1)
    ), _encode_stems(words)

    def score_words(mask: np.ndarray, n_expected: float) -> np.ndarray:
        best = np.full(len(words), -np.inf)
        word_ids = ids[mask]
        for terms in term_mappings:
            counts = terms.lengths[word_ids]
            postings = terms.values[
                concat_ranges(terms.bounds[word_ids], counts)
            ], np.repeat(doc_ids[mask], counts)
            term_scores = _cue_log_odds(
                *postings, labels, len(terms.values), n_expected
            )
            best = np.maximum(
                best,
                Ragged(term_scores[terms.values], terms.bounds).reduce(
                    np.maximum, float
                ),
            )
        return best

    scores = score_words(new_left & new_right, EXPECTED_CUES[0])
    phrases = {}
    is_phrase_start = np.zeros(len(ids), bool)
    terms, remaining = ids.astype(np.int64), np.repeat(
        sentences.bounds[1:], sentences.lengths
    ) - np.arange(len(ids))
    for offset in range(1, PHRASE_WORDS):
        terms, _ = pd.factorize(
            np.where(remaining > offset, terms << 32 | np.roll(ids, -offset), -1)
        )
        starts = np.flatnonzero(
            (remaining > offset) & new_left & np.roll(new_right, -offset)
        )
        term_scores = _cue_log_odds(
            terms[starts],
            doc_ids[starts],
            labels,
            len(terms),
            EXPECTED_CUES[0],
            min_texts=1,
        )
        for start in starts[term_scores[terms[starts]] > 0]:
            if (
                term_scores[terms[start]]
                > scores[ngram := ids[start : start + offset + 1]].max()
            ):
                phrases["".join(words[word_id] for word_id in ngram)] = term_scores[
                    terms[start]
                ]
                is_phrase_start[start] = True

    for n_expected in EXPECTED_CUES[1:]:
        explained = labels & (
            np.bincount(doc_ids, is_phrase_start | (scores[ids] > 0), len(labels)) > 0
        )
        scores = np.maximum(
            scores, score_words(new_left & new_right & ~explained[doc_ids], n_expected)
        )
    return dict(zip(words, scores)) | phrases


def _encode_stems(words: Sequence[str]) -> Ragged:
    """Return the stem IDs of each word: its prefix, or every character n-gram if it is longer than half a window."""
    counts = [
        len(word) - STEM_CHARS + 1 if len(word) > WINDOW_CHARS // 2 else 1
        for word in words
    ]
    stems = [
        word[start : start + STEM_CHARS]
        for word, count in zip(words, counts)
        for start in range(count)
    ]
    return Ragged.from_lengths(
        pd.factorize(np.array(stems, object))[0], np.array(counts, np.int64)
    )


def _cue_log_odds(
    terms: np.ndarray,
    doc_ids: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
    n_expected: float,
    min_texts: int = 2,
) -> np.ndarray:
    """Return the log odds that each term is a cue for toxicity.

    The prior assumes `n_expected` cues among the terms that occur in at least `min_texts` texts. The likelihood ratio
    compares two hypotheses: the texts containing a term are a random sample, or they are toxic apart from a small
    leak rate. The best-fitting of a few fixed leak rates is used.
    """
    pairs = pd.unique(terms.astype(np.int64) << 32 | doc_ids)
    is_toxic = labels[pairs & 0xFFFFFFFF]
    n_toxic, n_clean = (
        np.bincount(pairs[mask] >> 32, minlength=n_terms)
        for mask in (is_toxic, ~is_toxic)
    )
    p_toxic = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    ratios = [
        n_toxic * np.log((1 - leak * (1 - p_toxic)) / p_toxic) + n_clean * np.log(leak)
        for leak in (0.02, 0.3)
    ]
    return np.max(ratios, axis=0) - np.log1p(
        np.count_nonzero(n_toxic + n_clean >= min_texts) / n_expected
    )


def _fit_sentences(sentences: _LabelledSentences) -> ToxicityModel:
    """Fit the SVM, then refit it with the top-scoring piece of each toxic sentence and mined hard negatives."""
    words = sentences.words
    clean_ids = _distinct_by_frequency(
        sentences.numbers.take(np.flatnonzero(sentences.clean)).values
    )
    candidate_ids = np.unique(
        sentences.numbers.take(np.flatnonzero(sentences.toxic)).values
    )
    scores = sentences.cue_strength.copy()
    negatives = clean_ids[:CLEAN_WORDS_PER_ROUND]
    model = _fit_words(words, *sentences.witnesses(scores), negatives)
    for _ in range(ROUNDS - 1):
        scorer = ToxicityScorer(model)
        scores[candidate_ids] = scorer.margins(words[candidate_ids])
        hard_negatives = clean_ids[
            np.argsort(-scorer.margins(words[clean_ids]), kind="stable")[
                :CLEAN_WORDS_PER_ROUND
            ]
        ]
        negatives = pd.unique(np.concatenate([hard_negatives, negatives]))
        model = _fit_words(words, *sentences.witnesses(scores), negatives)
    return model


def _fit_words(
    words: np.ndarray, positives: np.ndarray, counts: np.ndarray, negatives: np.ndarray
) -> ToxicityModel:
    """Fit the SVM using the first positives and negatives as landmarks, as the decision boundary lies between them."""
    landmark_ids = pd.unique(
        np.concatenate([positives[: MAX_LANDMARKS // 2], negatives])
    )[:MAX_LANDMARKS]
    landmarks = LandmarkIndex(words[landmark_ids])
    whitening = landmarks.whitening()
    features = landmarks.project(
        words[np.concatenate([positives, negatives])], whitening
    )
    signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    weights, bias = fit_svm(
        features, signs, SVM_COST * np.concatenate([counts, np.ones(len(negatives))])
    )
    return ToxicityModel(
        tuple(landmarks.words), tuple((whitening @ weights).tolist()), bias
    )


def _distinct_by_frequency(values: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")]


def _compute_evidence(margins: Ragged) -> np.ndarray:
    return Ragged(np.clip(margins.values + 0.5, 0, 1), margins.bounds).reduce(
        np.add, float
    )


def _calibration_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the calibration features. Length is included because long texts accumulate evidence by chance."""
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words / 100)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - ridge * weights
        )
    return weights
