"""File formats: quoted corpus CSV, JSON text lines and Matrix Market round trips."""

from __future__ import annotations

import json
import os
import tempfile


from moodmap.sources import files
from tests.conftest import assert_same_rows

# Odd texts made up for the test: quotes, line breaks, padding, N/A, Unicode.
ODD = [("kw", "positive", 1, 'say "hi"'), ("kw", "neutral", 2, "two\nlines\r\nhere"),
       (None, None, 3, "  padded  "), ("kw", "negative", 4, ""), ("kw", "irrelevant", 5, "café 😀, \\ back"),
       (None, None, 6, None), ("k,w", "neutral", 7, "N/A")]


def test_corpus_csv_round_trip(spark):
    df = spark.createDataFrame(ODD, files.CORPUS_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="moodmap-csv-"), "c")
    files.write_corpus_csv(df, path)
    back = files.read_corpus_csv(spark, path).collect()
    want = [r if r[3] != "N/A" else (r[0], r[1], r[2], None) for r in ODD]
    assert_same_rows(back, want)


def test_text_lines_decode_to_text(spark):
    df = spark.createDataFrame([(i, t) for _, _, i, t in ODD if t is not None], "id bigint, text string")
    lines = files.text_lines(df).collect()
    texts = dict((i, t) for _, _, i, t in ODD)
    for r in lines:
        assert "\n" not in r.line and "\r" not in r.line
        assert json.loads(r.line) == texts[r.id]


def test_matrix_market_round_trip(spark):
    counts = spark.createDataFrame([(10, 0, 2), (10, 3, 1), (30, 1, 5)], "id bigint, term_id int, count bigint")
    docs = spark.createDataFrame([(10,), (20,), (30,)], "id bigint")
    lines = files.matrix_market_lines(counts, docs, 4)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == [files.MM_BANNER, "3 4 3", "1 1 2", "1 4 1", "3 2 5"]
    path = os.path.join(tempfile.mkdtemp(prefix="moodmap-mm-"), "m.mm")
    files.write_matrix_market(lines, path)
    back = files.read_matrix_market(spark, path).collect()
    assert_same_rows(back, [(1, 1, 2.0), (1, 4, 1.0), (3, 2, 5.0)])
