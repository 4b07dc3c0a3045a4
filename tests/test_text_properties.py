"""Cleaning and tokens on random Unicode text agree with the rules, read character by character."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmap.functions import text as T

# Letters of several scripts, digits, spaces, emoji, markup and link fragments, made up for the test.
PIECES = [*"aZéÜßçñøσςЖжあ日本한09٣_!#',.:;=?@-&|", " ", "\t", "\n", "\u00a0", "\u3000", "😀", "http", "https://x.example/a", "HTTP", "e-mail"]


def is_space(char: str) -> bool:
    return "\t" <= char <= "\r" or char in "\x1c\x1d\x1e\x1f\x85" or unicodedata.category(char)[0] == "Z"


def scanned(text: str) -> list[str]:
    """The kept words: one pass that knows whether it is in a link and whether the current piece is all letters."""
    words, piece, good, link = [], "", True, False
    for at, char in enumerate(text + " "):
        if not link and text.startswith("http", at) and at + 4 < len(text) and not is_space(text[at + 4]):
            link = True
        if link and not is_space(char):
            continue
        link = False
        if is_space(char) or char in "!\"#',.:;<=>?@":
            if piece and good:
                words.append(piece)
            piece, good = "", True
        else:
            piece += char
            good = good and unicodedata.category(char)[0] == "L"
    return words


texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=30, max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_clean_and_tokens_follow_the_rules(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "id bigint, text string")
    for r in df.select("id", T.clean_text(F.col("text")).alias("c")).withColumn("t", T.tokenize(F.col("c"))).collect():
        words = scanned(batch[r.id])
        assert r.c == " ".join(words), repr(batch[r.id])
        assert r.t == [w.lower() for w in words if len(w.lower()) >= 3], repr(batch[r.id])


def test_examples(spark):
    rows = [("RT @some_user: Loving my #NewPhone!! http://t.example/x1", "RT Loving my NewPhone", ["loving", "newphone"]),
            ("don't e-mail 4ever", "don t", ["don"]), ("Tom &amp; Jerry", "Tom Jerry", ["tom", "jerry"]), ("", "", [])]
    df = spark.createDataFrame([(r[0],) for r in rows], "text string").select("text", T.clean_text(F.col("text")).alias("c"))
    found = {r.text: (r.c, r.t) for r in df.withColumn("t", T.tokenize(F.col("c"))).collect()}
    assert found == {a: (b, c) for a, b, c in rows}
