"""Infilling, toxic passages and whitening against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from moodmap.llm import infilling, toxicity, whitening
from moodmap.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from moodmap.llm.words import CHUNK_BYTES, hashed_words

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")


def test_boundaries_equal_the_tokens():
    rng = random.Random(1)
    texts = ["", "a", "é", "ab", "a b", "日本🙂ab", "x" * 70_000, "日" * 140_000 + "ab", "a" * 65_535 + "b c", "a" * 65_536 + "b c",
             *("".join(rng.choices("ab é🙂.", k=rng.randint(1, 30))) for _ in range(200)),
             "".join(rng.choices(["ab", " ", "日" * 9], k=60_000)), " ".join("ab" * rng.randint(500, 2000) for _ in range(60))]
    kinds = set()
    for text in texts:
        ends = BoundarySet(text)
        want = np.cumsum([0, *map(len, TOKEN.findall(text))])
        assert len(ends) == len(want) - 1
        ranks = range(len(want)) if len(want) < 500 else rng.sample(range(len(want)), 500)
        assert all(ends.end_of(k) == want[k] for k in ranks)
        kinds |= {type(c) for c in ends._containers}
    assert kinds == {ArrayContainer, BitmapContainer, RunContainer}


def test_infilling_round_trip(spark):
    texts = [None, "", "word", "two words", "holds <S> already", "end <", "a<b <P", "line\nbreak\r\n", "日本 🙂 text", "long " * 30_000]
    rows = [(k, texts[k % len(texts)], "x") for k in range(300)] + [(3, texts[3], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infilling.rearrange(docs).withColumn("back", infilling.restored(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for (doc_id, text, _), r in zip(rows, found, strict=True):
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        tokens = TOKEN.findall(text)
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        if not text or "<S>" in text or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == (doc_id, len(tokens), *want)
        assert r.back == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.rearrange(docs.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_the_place_in_a_long_text():
    words = ["one", "Two", "x" * (CHUNK_BYTES + 5), "é"]
    text = " ".join(words[k % 2] for k in range(CHUNK_BYTES // 3)) + " " + " ".join(words) + " "
    raw = np.frombuffer(text.encode(), np.uint8)
    hashes, starts, _ = hashed_words(raw, np.array([0, len(raw)]))
    assert len(hashes) == len(text.split())
    for word, found in zip(text.split()[-4:], hashes[-4:], strict=True):
        alone = np.frombuffer(word.encode(), np.uint8)
        assert hashed_words(alone, np.array([0, len(alone)]))[0] == [found]
    assert len(np.unique(hashes)) == 4


def test_chain_probabilities_equal_those_of_all_taggings():
    rng = np.random.default_rng(2)
    chain = toxicity.Chain(-1.2, 0.4, 0.9, -0.7, np.zeros(0, np.uint64), np.zeros(0))
    scores = rng.normal(size=14)
    first = np.isin(np.arange(14), [0, 5, 6])
    want = np.zeros(14)
    for a, b in itertools.pairwise([0, 5, 6, 14]):
        total = 0.0
        for tags in itertools.product([0, 1], repeat=b - a):
            weight = chain.start * tags[0] + scores[a:b] @ tags
            weight += sum({(0, 1): chain.enter, (1, 0): chain.leave, (1, 1): chain.stay}.get(p, 0.0) for p in itertools.pairwise(tags))
            total += np.exp(weight)
            want[a:b] += np.exp(weight) * np.array(tags)
        want[a:b] /= total
    assert np.allclose(chain.probabilities(scores, first), want)


def test_long_chains_pass_messages_on(monkeypatch):
    rng = np.random.default_rng(3)
    chain = toxicity.Chain(-1.0, 0.2, 2.5, -0.7, np.zeros(0, np.uint64), np.zeros(0))
    scores, first = rng.normal(size=5000), rng.random(5000) < 0.001
    first[0] = True
    whole = chain.probabilities(scores, first)
    monkeypatch.setattr(toxicity, "WORDS", 700)
    assert np.allclose(chain.probabilities(scores, first), whole)


def test_toxic_words_are_learned_from_document_labels(spark):
    # Invented insults: any word that begins with "grobz", and "flunk".
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 9))) for _ in range(300)]
    rows = []
    for k in range(900):
        words = rng.choices(plain, k=rng.randint(20, 120))
        toxic = rng.random() < 0.2
        for _ in range(rng.randint(2, 5) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Flunk", "flunk,", "grobz" + "".join(rng.choices("aeiou", k=4))]))
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(k, t, 5) for k, t, _ in rows] + [(None, None, 5), (1000, "", 5), (1001, "¡Flunk! «FLUNK»", 5)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:600]] + [(1000, 7), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in toxicity.find_toxic(docs, model).collect()}
    assert len(found) == 903 and found[None].score == found[1000].score == 0 and found[None].spans == []
    right = sum((found[k].score >= 0.7) == bool(y) for k, _, y in rows[600:])
    assert right >= 297
    texts = dict((k, t) for k, t, _ in rows) | {1001: "¡Flunk! «FLUNK»"}
    named = {w.strip(",").lower() for k, t in texts.items() for s in found[k].spans for w in t[s.start:s.end].split()}
    assert "flunk" in named and all(w == "flunk" or w.startswith("grobz") for w in named)
    assert [texts[1001][s.start:s.end] for s in found[1001].spans] == ["Flunk", "FLUNK"]
    # Without toxic examples nothing is toxic.
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in toxicity.find_toxic(docs, None).collect()} == {0.0}
    assert toxicity.find_toxic(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("kind", ["full", "dependent"])
def test_whitening_equals_an_eigendecomposition(spark, kind):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(200, 7)) @ np.diag([900, 500, 300, 100, 50, 9, 2]) + 1e6).astype(int)
    if kind == "dependent":
        x[:, 3], x[:, 5] = x[:, 0] - x[:, 1], 4
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, None, 3, 4, 5, 6, 7], "x"), (903, [1, 2], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, n string")
    found = whitening.whiten(vectors, components=6).orderBy("vec_id", "component").collect()
    covariance = np.cov(x, rowvar=False, bias=True)
    values, axes = (a[..., ::-1][..., :5 if kind == "dependent" else 6] for a in np.linalg.eigh(covariance))
    size = len(values)
    assert [(r.vec_id, r.component) for r in found] == [(k, c + 1) for k in range(200) for c in range(size)]
    white = np.array([r.whitened for r in found]).reshape(200, size)
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-7)
    assert np.allclose([r.explained for r in found[:size]], values / np.trace(covariance))
    assert {r.n for r in found} == {200} and max(r.identity_error for r in found) < 1e-9
    assert [r.deviation for r in found[::size]] == np.square(200 * x - x.sum(axis=0)).sum(axis=1).tolist()
    assert whitening.whiten(vectors.limit(0)).count() == 0


def test_whitening_takes_huge_entries(spark):
    rows = [(1, [10**15, 0]), (2, [-10**15, 1]), (3, [0, 5]), (4, [0, 5])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()
    # Beside such entries, the second dimension's variance is lost in a double's rounding.
    assert len(found) == 4 and all(np.isfinite(r.whitened) for r in found)
    assert {r.deviation for r in found if r.vec_id == 1} == {None}
