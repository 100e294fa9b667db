"""Tests for quality filtering. All prose and low-quality text samples are synthetic."""

import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import lit

from tests.llm import brute
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    has_same_rows,
    make_edge_case_text,
    tokenizer_path,
)
from voxelmill.llm import quality
from voxelmill.llm.vocabularies import BYTE_BPE, PIECE_BPE

ENGLISH = "The harbour was quiet that morning, and the ferry left a few minutes late because a lorry blocked its ramp."
GERMAN = "Am frühen Morgen war der Hafen still, und die Fähre legte einige Minuten später ab als im Fahrplan stand."
RUSSIAN = "Утром в гавани было тихо, и паром отошёл на несколько минут позже, потому что грузовик перекрыл въезд."
GREEK = "Το λιμάνι ήταν ήσυχο εκείνο το πρωί και το πλοίο έφυγε λίγα λεπτά αργότερα εξαιτίας ενός φορτηγού."
KOREAN = "그날 아침 항구는 조용했고 트럭 한 대가 입구를 막아서 배는 예정보다 몇 분 늦게 출발했다."


def test_word_counts_match_brute_force_on_edge_cases(spark):
    rows = make_edge_case_rows() + [(i, make_edge_case_text(i, 60)) for i in range(40)]
    rows += [(50, "a b c d e x a b c d e f\n \n \nl\nl\nl \nl")]
    rows += [(51, "a b c d e"), (52, "a a a a a a"), (53, "a b c d e")]
    rows += [(60 + n, f"v w x y z {make_prose(n, n, 99)} v w x y z") for n in (39, 40)]
    quality_df = quality.evaluate_quality(
        make_documents_df(spark, rows).withColumns(
            {"kept": lit(0), "n_words": lit("old")}
        )
    )
    counts = [(doc_id, *brute.word_counts(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert has_same_rows(quality_df.select(*columns), expected)
    assert quality_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_token_metrics_match_reference_tokenizers(spark):
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_BPE)
    )
    texts = [ENGLISH, RUSSIAN, KOREAN + " 🦩", make_prose(1, 300, 999)]
    for name, encode in (
        (PIECE_BPE, sp_tokenizer.encode),
        (BYTE_BPE, lambda text: reference_token_ids(BYTE_BPE, " " + text)),
    ):
        for row in quality.measure_quality(
            make_documents_df(spark, list(enumerate(texts))), [name]
        ).collect():
            ids = encode(row.text)
            assert row.chars_per_token == pytest.approx(
                len(row.text.replace(" ", "")) / len(ids)
            )
            probabilities = [count / len(ids) for count in Counter(ids).values()]
            assert row.token_entropy == pytest.approx(
                -sum(p * math.log2(p) for p in probabilities)
            )
            if name == PIECE_BPE:
                assert row.fallback_share == pytest.approx(
                    sum(map(sp_tokenizer.is_byte, ids)) / len(ids)
                )


def test_quality_band_is_selected_by_language_with_script_fallback(spark):
    rng = random.Random(0)
    cases = [
        (ENGLISH, "en", "en", None),
        (GERMAN, "de", "de", None),
        (GERMAN, None, "Latin", None),
        (RUSSIAN, "ru", "Cyrillic", None),
        (GREEK, None, "Greek", None),
        (KOREAN, "ko", "East Asian", None),
        (KOREAN, "en", "en", "byte fallback"),
        (
            " ".join(base64.b64encode(rng.randbytes(18)).decode() for _ in range(40)),
            "en",
            "en",
            "short tokens",
        ),
        (
            " ".join(chr(rng.randrange(0x1F300, 0x1F5FF)) * 2 for _ in range(40)),
            None,
            "Latin",
            "byte fallback",
        ),
        (
            " ".join(
                rng.choices("buy cheap best now sale free deal hot".split(), k=300)
            ),
            "en",
            "en",
            "low entropy",
        ),
        (f"{ENGLISH} {ENGLISH}", "en", "en", "repeated words"),
        (None, None, "Latin", "too few words"),
    ]
    rows = [(i, text, lang, "mine") for i, (text, lang, *_) in enumerate(cases)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, reason string"
    )
    quality_df = quality.evaluate_quality(docs)
    assert "Exchange" not in get_executed_plan(quality_df)
    assert has_same_rows(
        quality_df.select("doc_id", "band", "reason"),
        [(i, *case[2:]) for i, case in enumerate(cases)],
    )
    assert has_same_rows(quality.drop_low_quality(docs), rows[:6])
    assert has_same_rows(
        quality.drop_low_quality(docs, bands={"de": quality.QualityBand(0, 1, 1, 0)}),
        rows[:1] + rows[2:10],
    )


def test_handles_empty_input_and_null_text(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).count() == 0
    assert quality.drop_low_quality(make_documents_df(spark, [(1, None)])).count() == 0
