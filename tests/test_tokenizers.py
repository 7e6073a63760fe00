"""Tokenizers against plain Python implementations on invented text with the awkward cases."""

import re

import pytest
import regex
from pyspark.sql import functions as F

from presslab.functions.text import (ascii_tokens, count_occurrences, letter_tokens, word_tokens,
                                     ws_token_chars, ws_token_count, ws_tokens)

TEXTS = [
    "Slovo slovo, slovo.",
    "čas a\tdoba\n\nkonec",
    "  edge  spaces  ",
    "a_b 505 x² 3÷4 ÷ 12÷÷5 don't „řekl“",
    "école combining",
    "sep\x1cinfo\x1dx\x1ey\x1fz\x85nel line　ideo",
    "",
    "Ünïcödé ŘÍZENÍ velká",
    "covid-19 COVID-19 Covid-19covid-19",
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(99, None)], "id int, t string")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_whitespace_tokens_match_str_split(texts):
    got = _by_id(texts.select("id", ws_tokens("t").alias("x")), "x")
    for i, t in enumerate(TEXTS):
        assert got[i] == t.split()
    assert got[99] is None


def test_whitespace_counts_and_chars(texts):
    rows = texts.select("id", ws_token_count("t").alias("n"), ws_token_chars("t").alias("c")).collect()
    for r in rows:
        if r["id"] == 99:
            assert r["n"] is None
            continue
        toks = TEXTS[r["id"]].split()
        assert r["n"] == len(toks)
        assert r["c"] == sum(len(x) for x in toks)


def test_word_tokens_match_unicode_classes(texts):
    got = _by_id(texts.select("id", word_tokens("t").alias("x")), "x")
    for i, t in enumerate(TEXTS):
        assert got[i] == regex.findall(r"[\p{L}\p{N}_]+", t.lower())


def test_letter_tokens_join_division_signs(texts):
    got = _by_id(texts.select("id", letter_tokens("t").alias("x")), "x")
    for i, t in enumerate(TEXTS):
        assert got[i] == regex.findall(r"[\p{L}\p{N}_]+(?:÷+[\p{L}\p{N}_]+)*", t.lower())
    assert "3÷4" in got[3] and "12÷÷5" in got[3] and "÷" not in got[3]


def test_ascii_tokens_keep_empty_edges(texts):
    got = _by_id(texts.select("id", ascii_tokens("t").alias("x")), "x")
    for i, t in enumerate(TEXTS):
        cleaned = re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", t).lower()
        assert got[i] == re.split(r"[ \t\n\x0b\f\r]+", cleaned)
    assert got[2][0] == "" and got[2][-1] == ""
    assert got[6] == [""]


def test_substring_counts_are_non_overlapping(spark):
    df = spark.createDataFrame([("aaaa",), ("COVID-19 covid-19x",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(count_occurrences("t", "aa")).collect()]
    assert got == [2, 0, 0, 0]
    got = [r[0] for r in df.select(count_occurrences("t", "Covid-19")).collect()]
    assert got == [0, 2, 0, 0]
    assert df.select(count_occurrences(F.col("t"), "a")).count() == 4
