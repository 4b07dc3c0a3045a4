"""Lexicon scorers against a plain-Python statement of the rules, and label thresholds."""

from __future__ import annotations

import math
import string

import pytest
from pyspark.sql import functions as F

from moodmap.operators import lexicon as L

# A small lexicon and texts made up for the test.
LEX = [("good", "word", 1.9, 0.7, 0.6, None), ("bad", "word", -2.5, -0.7, 0.67, None),
       ("love", "word", 3.2, 0.5, 0.6, None), ("very", "booster", None, None, None, 1.3),
       ("barely", "booster", None, None, None, 0.5), ("not", "negator", None, None, None, None),
       ("don't", "negator", None, None, None, None), ("dont", "negator", None, None, None, None),
       ("but", "stop", None, None, None, None)]
TEXTS = ["good", "very good!!", "not very GOOD at all", "I don't love it but bad", "BAD bad Bad!!!!!!",
         "barely good, but love", "", "nothing here", "good good good but", "NOT GOOD"]


def _valence(text):
    lex = {t: (k, v, i) for t, k, v, _, _, i in LEX}
    words = text.split()
    keys = [w.strip(string.punctuation).lower() for w in words]
    stripped = [w.strip(string.punctuation) for w in words]
    has_lower = any(c.islower() for c in text)
    but = keys.index("but") if "but" in keys else None
    s, matched = 0.0, 0
    for p, key in enumerate(keys):
        if key not in lex or lex[key][0] != "word":
            continue
        matched += 1
        v = lex[key][1]
        mag = abs(v)
        prev = keys[max(0, p - 3):p]
        for q in prev:
            if q in lex and lex[q][0] == "booster":
                mag += 0.293 if lex[q][2] > 1 else (-0.293 if lex[q][2] < 1 else 0)
        if stripped[p].isupper() and has_lower:
            mag += 0.733
        c = math.copysign(mag, v)
        if any(q in lex and lex[q][0] == "negator" for q in prev):
            c *= -0.74
        if but is not None:
            c *= 0.5 if p < but else (1.5 if p > but else 1.0)
        s += c
    e = min(text.count("!"), 4) * 0.292
    s = s + e if s > 0 else (s - e if s < 0 else s)
    return (0.0 if matched == 0 else s / math.sqrt(s * s + 15)), matched


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEX, "term string, kind string, valence double, polarity double, "
                                      "subjectivity double, intensity double")


def test_valence_matches_rules(spark, lexicon):
    posts = spark.createDataFrame(list(enumerate(TEXTS)), "id bigint, text string")
    got = {r.id: (r.compound, r.matched) for r in L.valence_scores(posts, lexicon).collect()}
    for i, t in enumerate(TEXTS):
        c, m = _valence(t)
        assert got[i][1] == m, t
        assert got[i][0] == pytest.approx(c, abs=1e-12), t


def test_polarity_subjectivity_rules(spark, lexicon):
    posts = spark.createDataFrame([(1, "very good"), (2, "dont very bad"), (3, "dont good"), (4, "nothing"),
                                   (5, "good bad")], "id bigint, text string")
    got = {r.id: (r.polarity, r.subjectivity) for r in L.polarity_subjectivity(posts, lexicon).collect()}
    assert got[1] == pytest.approx((min(1, 0.7 * 1.3), min(1, 0.6 * 1.3)))
    assert got[2] == pytest.approx((max(-1, -0.7 * 1.3) * -0.5, min(1, 0.67 * 1.3)))
    assert got[3] == pytest.approx((0.7 * -0.5, 0.6))
    assert got[4] == (0.0, 0.0)
    assert got[5] == pytest.approx((0.0, (0.6 + 0.67) / 2))


def test_thresholds(spark):
    df = spark.createDataFrame([(-0.8,), (0.0,), (0.8,), (0.8001,), (None,)], "s double")
    assert [r.l for r in df.select(L.label_by_threshold(F.col("s")).alias("l")).collect()] == \
        ["negative", "neutral", "neutral", "positive", None]
    scored = spark.createDataFrame([(0.0, 0.5), (-0.1, 1.0), (0.3, None), (None, 1.0)], "score double, m double")
    out = scored.select(L.label_by_sign(F.col("score")).alias("a"),
                        L.label_gated(F.col("score"), F.col("m")).alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [("positive", "neutral"), ("negative", "negative"),
                                          ("positive", None), (None, None)]
