"""Small test corpora and helpers for the text operators. All text is synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from functools import cache

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from voxelmill.functions.kernels import create_local_df
from voxelmill.llm.ragged import Ragged

SYLLABLES = "ba ko ri tu men sha lo vi der an is que ol pra zu ne fé ñu".split()

# Fragments that commonly expose bugs in splitting, case folding and normalization.
EDGE_CASE_FRAGMENTS = [
    *"aAbestTrlv019.,!?'#|<>=",
    *" \t\n\r\v\f\x00\x1c\x85\xa0  　​",
    *"éÉßñİΣσя中한😀½²’▁̸̣́한Åक़\U0010ffff",
    *(
        " ",
        "  ",
        " the",
        "ing",
        "'re",
        "'ll",
        "'S",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "aaaaaaa",
    ),
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


def make_prose(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def make_edge_case_text(seed: int, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=n_fragments))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null ids and texts, blank and very long texts, duplicate rows and texts, and an id collision."""
    return [
        (-7, None),
        (900, ""),
        (901, " \n\t\n"),
        (902, "one"),
        (None, make_prose(1, 80)),
        (None, None),
        (903, make_prose(2, 90)),
        (903, make_prose(2, 90)),
        (903, make_prose(3, 70)),
        (904, make_prose(2, 90)),
        (905, make_prose(4, 60_000)),
        (906, "x" * 30_000),
        (907, "ha " * 5_000),
        (2**40, make_edge_case_text(5, 2_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(3)


def to_ragged(texts: list[str]) -> Ragged:
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def has_same_rows(df: DataFrame, expected) -> bool:
    return sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
