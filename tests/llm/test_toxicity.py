"""Tests for the toxicity classifier. All insults and surrounding sentences are synthetic test data."""

import json
import random
import zlib
from collections import Counter
from dataclasses import asdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import make_documents_df, make_edge_case_rows, make_prose
from voxelmill.llm import jobs, string_kernel, toxicity

INSULTS = ["blockhead", "nitwit", "scoundrel", "dimwit", "numbskull"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = make_prose(seed, 30 + seed % 90).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(0)
    rows = [
        (
            i,
            make_text_with_insults(
                i, rng.choices(INSULTS, k=rng.randint(1, 3)) if i % 4 == 0 else []
            ),
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    labels += [(0, 1), (1, 1), (2, None), (None, 1), (5_000, 1), (-7, 1), (900, 0)]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows()).withColumn(
        "toxic", lit(1)
    )
    return toxicity.train(docs_df, make_documents_df(spark, labels, LABEL_SCHEMA))


def scores(spark, model, texts: list) -> list[float]:
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, list(enumerate(texts))).withColumn(
            "score", lit("old")
        ),
        model,
    )
    return [row.score for row in sorted(scored_df.collect())]


@cache
def features(word: str) -> Counter:
    weights, padded = Counter(), f" {word} "
    for positions in combinations(range(len(padded)), string_kernel.ORDER):
        if (
            gaps := positions[-1] - positions[0] + 1 - len(positions)
        ) <= string_kernel.MAX_GAPS:
            weights["".join(padded[i] for i in positions)] += string_kernel.DECAY**gaps
    norm = sum(weight**2 for weight in weights.values()) ** 0.5
    return Counter({key: weight / norm for key, weight in weights.items()})


def reference_kernel(a: str, b: str) -> float:
    return (
        sum(weight * features(b)[key] for key, weight in features(a).items())
        ** string_kernel.POWER
    )


def held_out_flag_rates(make_text) -> tuple[float, float]:
    """Train on 400 texts (25% toxic) and return the true and false positive rates on held-out texts."""
    is_toxic = np.arange(600) % 4 == 0
    texts = [
        make_text(random.Random(seed), label)
        for seed, label in enumerate(is_toxic.tolist())
    ]
    scorer = toxicity.ToxicityScorer(
        toxicity.fit(texts[:400], is_toxic[:400], np.log(1 / 3))
    )
    flagged = scorer.score(pa.array(texts[400:]))[0] >= 0.7
    return flagged[is_toxic[400:]].mean(), flagged[~is_toxic[400:]].mean()


def test_kernel_matches_gapped_subsequence_reference():
    words = ["a", "b", "ab", "banana", "bananas", "naïveté", "aaaaaaaa", "中文😀"]
    expected = np.array([[reference_kernel(a, b) for b in words] for a in words])
    landmarks = string_kernel.LandmarkIndex(words)
    assert landmarks.project(words, np.eye(len(words))) == pytest.approx(expected)
    projected = landmarks.project(words, landmarks.whitening())
    assert projected @ projected.T == pytest.approx(expected, abs=1e-9)


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    costs = rng.uniform(1, 3, 200)
    signs = np.sign(features[:, 0] + 0.5 + rng.normal(size=200) / 3)
    weights, bias = string_kernel.fit_svm(features, signs, costs)
    dual_coefs = (
        2 * costs * signs * np.maximum(0, 1 - signs * (features @ weights + bias))
    )
    assert dual_coefs @ features == pytest.approx(weights, abs=1e-3)
    assert dual_coefs.sum() == pytest.approx(0, abs=1e-3)


def test_classifies_held_out_texts(spark, model):
    texts = [
        make_text_with_insults(
            1_000 + i, [INSULTS[i % 5], INSULTS[i % 3]] if i % 2 else []
        )
        for i in range(200)
    ]
    assert [score >= 0.7 for score in scores(spark, model, texts)] == [
        bool(i % 2) for i in range(200)
    ]


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "B.l.o.c.k.h.e.a.d",
        "n i t w i t",
        "scou*nd-rel",
        "blockxhead",
        "numbskulll",
        "scooundrel",
        "dimxwit",
    ]
    obfuscated += ["block head", "dim wit", "sco un dr el", "numb, xskull"]
    assert (
        min(
            scores(
                spark,
                model,
                [make_text_with_insults(7, [insult, insult]) for insult in obfuscated],
            )
        )
        >= 0.7
    )


def test_evidence_matches_kernel_sum_over_words_windows_and_joined_neighbours(model):
    words = [
        "kori",
        "nit",
        "twit",
        "ba",
        "x" * 20 + "scoundrel" + "y" * 11,
        "numbskul",
        "dim",
        "sha",
        "dimwit",
    ]
    tokens = [
        word[start : start + 24]
        for word in words
        for start in range(0, max(len(word) - 12, 1), 12)
    ]
    cue_signatures = {
        (cue[:2], cue[-2:], len(cue) + extra)
        for cue in model.cues
        for extra in range(-1, 4)
    }
    joined_tokens = [
        "".join(tokens[a : b + 1])
        for a, b in combinations(range(len(tokens)), 2)
        if b - a < 4
    ]
    tokens += [
        token
        for token in joined_tokens
        if (token[:2], token[-2:], len(token)) in cue_signatures
    ]
    kernel = np.array(
        [
            [reference_kernel(token, landmark) for landmark in model.landmarks]
            for token in tokens
        ]
    )
    evidence = np.clip(kernel @ model.coefficients + model.bias + 0.5, 0, 1).sum()
    log_odds = np.dot(
        model.calibration, [1, np.log1p(evidence), np.log1p(len(tokens) / 100)]
    )
    actual = toxicity.ToxicityScorer(model).score(pa.array([" ".join(words)]))
    assert "nittwit" in tokens and np.ravel(actual[:2]) == pytest.approx(
        [1 / (1 + np.exp(-log_odds)), evidence]
    )


@pytest.mark.parametrize(
    "places", [[5], [40], range(60)], ids=["early", "late", "anywhere"]
)
def test_learns_insults_at_any_position_in_unspaced_text(places):
    def make_text(rng: random.Random, is_toxic: bool) -> str:
        letters = "".join(make_prose(rng.random(), 25).split())[:70]
        position = rng.choice(places)
        return letters[:position] + is_toxic * rng.choice(INSULTS) + letters[position:]

    recall, false_positive_rate = held_out_flag_rates(make_text)
    assert recall > 0.8 and false_positive_rate < 0.03


def test_learns_toxic_phrases_made_of_benign_words():
    def make_text(rng: random.Random, is_toxic: bool) -> str:
        benign_phrases = [
            f"{word} {make_prose(rng.random(), 1)}"
            for word in " ".join(toxic_phrases).split()
        ]
        return make_text_with_insults(
            rng.randrange(10**6), benign_phrases * 2
        ).replace(" ", f" {rng.choice(toxic_phrases)} ", int(is_toxic))

    toxic_phrases = ["get lost", "nobody wants you"]
    recall, false_positive_rate = held_out_flag_rates(make_text)
    assert recall > 0.9 and false_positive_rate < 0.1


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    results = []
    texts = [make_text_with_insults(i, INSULTS[: 2 * (i % 4 == 0)]) for i in range(150)]
    for flip in (0, 1):
        (input_dir := tmp_path / str(flip)).mkdir()
        labels = [
            (i % 4 == 0) ^ flip * (zlib.crc32(str(i).encode()) % 3 == 1)
            for i in range(150)
        ]
        pq.write_table(
            pa.table({"doc_id": range(150), "text": texts}),
            input_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": range(150), "toxic": labels}),
            input_dir / "labels.parquet",
        )
        results.append(sorted(jobs.score_toxicity(spark, str(input_dir)).collect()))
    assert results[0] == results[1] and any(
        row.predicted and row.held_out for row in results[0]
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    assert all(
        0 <= score < 0.7
        for score in scores(spark, model, [text for _, text in make_edge_case_rows()])
    )
    long_text_df = make_documents_df(
        spark, [(None, make_prose(4, 60_000) + " nitwit")] * 2
    )
    assert [
        row.worst_word for row in toxicity.score_toxicity(long_text_df, model).collect()
    ] == ["nitwit"] * 2
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).count() == 0


def test_model_json_round_trip(spark, model):
    restored = toxicity.ToxicityModel(**json.loads(json.dumps(asdict(model))))
    assert scores(spark, restored, ["you nitwit", None]) == scores(
        spark, model, ["you nitwit", None]
    )


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    model = toxicity.train(
        make_documents_df(spark, [(1, "fine"), (2, "also fine")]),
        make_documents_df(spark, labels, LABEL_SCHEMA),
    )
    assert scores(spark, model, ["anything", None]) == pytest.approx([share, share])
