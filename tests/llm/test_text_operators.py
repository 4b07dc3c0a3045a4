"""Token counts, packing, quality and language on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from moodmap.llm import language, packing, quality
from moodmap.llm.token_counts import LongestMatchCounter, count_tokens
from moodmap.llm.word_bpe import encoder, read_tokenizer

# Made up for the tests: odd characters, empty and long texts.
LETTERS = "abAB .,'’sS\n\t\r\x1c\x85\xa0éÉ́ΣσİıßЖ日🙂1٣½‍"
ODD = [None, "", "   ", "word", "<|endoftext|> a", "x" * 50_000, "The cat's 12 hats. " * 3000]


@pytest.fixture(scope="module")
def spec() -> str:
    return read_tokenizer()


@pytest.mark.parametrize(("continuing", "end"), [("", ""), ("##", ""), ("", "$")])
def test_longest_match_counts_like_the_greedy_rule(continuing, end):
    rng = random.Random(3)
    for _ in range(500):
        pieces = {(continuing if rng.random() < 0.5 else "") + "".join(rng.choices("abc", k=rng.randint(1, 4)))
                  + (end if rng.random() < 0.5 else "") for _ in range(8)}
        count = LongestMatchCounter(pieces, continuing, end)
        for _ in range(10):
            word = "".join(rng.choices("abc", k=rng.randint(0, 9))) + end
            at = want = 0
            while at < len(word):
                cut = next((j for j in range(len(word), at, -1) if (continuing if at else "") + word[at:j] in pieces), None)
                at, want = (len(word), 1) if cut is None else (cut, want + 1)
            assert count(word.removesuffix(end)) == want


def test_encoder_equals_the_tokenizer(spec):
    rng = random.Random(1)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 14))) for _ in range(3000)] + [t or "" for t in ODD]
    plain = Tokenizer.from_str(spec)
    for text, packed in zip(texts, encoder(spec)(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_count_tokens(spark, spec):
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(ODD)] + [(None, "word", 7), (3, "word", 7)],
                                 "doc_id long, text string, n_tokens int")
    found = [tuple(r) for r in count_tokens(docs, spec).collect()]
    assert len(found) == len(docs.collect())
    assert found[:3] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert found.count((3, 1, 1)) == 2 and (None, 1, 1) in found
    assert count_tokens(docs.limit(0), spec).count() == 0


def test_packing_round_trip(spark, spec, tmp_path):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    pieces = packing.pack_documents(docs, spec, end_id=2, max_length=1024)
    rows = pieces.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    plain = Tokenizer.from_str(spec)
    for k, text in enumerate(ODD):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert all(r.length == len(r.tokens) // 4 and r.length & (r.length - 1) == 0 and r.length <= 1024 for r in own)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    packing.write_buckets(pieces, str(tmp_path / "buckets"))
    assert {f"length={r.length}" for r in rows} <= set(os.listdir(tmp_path / "buckets"))


def made_up_documents(rng: random.Random, n: int) -> list[tuple[int, str, str, int]]:
    """Two invented languages; a third of the documents is shouted junk."""
    words = {"aa": ["lora", "mani", "sotu", "pelira", "una"], "bb": ["schkre", "ongt", "wyrd", "krasst", "den"]}
    rows = []
    for k in range(n):
        lang, good = rng.choice(["aa", "bb"]), rng.random() < 0.66
        text = " ".join(rng.choices(words[lang], k=rng.randint(20, 80)))
        rows.append((k, text if good else text.upper().replace(" ", "!! "), lang, int(good)))
    return rows


def test_quality_learns_and_filters(spark):
    rows = made_up_documents(random.Random(2), 400)
    docs = spark.createDataFrame([(r[0], r[1], "x") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows[:250]], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    kept = {r.doc_id for r in quality.keep_good(docs, model).collect()}
    assert sum((r[0] in kept) == bool(r[3]) for r in rows[250:]) >= 0.95 * 150
    assert quality.keep_good(docs, model).columns == docs.columns
    assert np.isfinite(model.scores(quality.text_statistics(pa.array(ODD)))).all()
    # Without bad examples nothing is rejected.
    none = quality.fit_quality(docs, labels.where("quality = 1"))
    assert none is None and quality.keep_good(docs, none).count() == 400


def test_discriminant_equals_the_normal_density():
    rng = np.random.default_rng(0)
    rows, good = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)), rng.random(300) < 0.7
    density = quality.fit_densities(rows, good, shrinkage=0.0).good
    covariance = np.cov(rows[good], rowvar=False, bias=True)
    apart = rows - rows[good].mean(axis=0)
    want = -0.5 * np.einsum("ij,jk,ik->i", apart, np.linalg.inv(covariance), apart) - 0.5 * np.log(np.linalg.det(covariance))
    assert np.allclose(density.log(rows), want + np.log(good.mean()))


def test_language(spark):
    rows = made_up_documents(random.Random(4), 200)
    docs = spark.createDataFrame([(r[0], r[1], r[2]) for r in rows] + [(None, None, None), (900, "", "aa")],
                                 "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 100"))
    names, scores = model.predict([r[1] for r in rows[100:]] + [None, "", "12 !!"])
    assert names == [r[2] for r in rows[100:]] + ["und"] * 3
    assert (scores >= 0).all() and (scores <= 1).all()
    assert language.fit_languages(docs.limit(0)).predict(["lora"])[0] == ["und"]


def test_text_vectors_equal_the_sum_of_their_runs():
    vectors = language.TextVectors(128)
    texts = ["Ab, é a", None, "", "12 🙂", "漢字漢字 x", "".join(chr(0x4E00 + k) for k in range(9000))]

    def letter(c: str) -> np.ndarray:
        return language.letter_vectors(np.array([ord(c) if c.isalpha() else 0]), 128, vectors.seed)[0].astype(float)

    for text, row in zip(texts, vectors(texts), strict=True):
        own, want = f" {(text or '').lower()} ", np.zeros(128)
        for a, b, c in zip(own, own[1:], own[2:]):
            if b.isalpha():
                want += np.roll(letter(a), 2) * np.roll(letter(b), 1) * letter(c)
        assert np.allclose(row, want / max(np.linalg.norm(want), 1e-9), atol=1e-5)


def test_languages_with_thousands_of_letters(spark):
    """Two invented languages that use the same 1,500 letters of one script and others of a second, in different order."""
    rng = random.Random(3)
    words = {lang: ["".join(chr(start + rng.randrange(1500)) for _ in range(3)) for _ in range(400)]
             for lang, start in (("a", 0x4E00), ("b", 0x4E00), ("c", 0xAC00))}
    rows = [(k, " ".join(rng.choices(words["abc"[k % 3]], k=80)), "abc"[k % 3]) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 180"))
    assert model.predict([t for k, t, _ in rows if k >= 180])[0] == [lang for k, _, lang in rows if k >= 180]


def test_language_sample_is_the_smallest_hashes(spark):
    from pyspark.sql import Window
    from moodmap.llm.language import smallest_hashes
    keys = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 50 = 0, 'rare', 'common') AS lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    plain = keys.withColumn("rank", rank).where("rank <= 300").select("doc_id", "lang")
    assert {*smallest_hashes(keys, 300).collect()} == {*plain.collect()}
    assert smallest_hashes(keys.limit(0), 300).count() == 0
