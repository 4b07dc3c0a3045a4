"""Documents rearranged so that a language model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.llm.boundary_set import BoundarySet

#: Mark the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters in a batch of results; bounds a task's memory.
BATCH_CHARS = 4 << 20
_OUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut each document at two random token ends and move its middle to the end.

    A token is a run of the letters A-Z and a-z or any other single character.
    Both cuts and the form follow from a hash of ``seed`` and doc_id, so every
    run gives the same result. Of the texts, ``plain_percent`` stay as they
    are; of the others, ``suffix_first_percent`` put the suffix first (form
    ``spm``) and the rest the prefix (``psm``). Empty texts and texts that
    hold a marker already stay ``plain``.

    Returns one row per row of ``docs``: doc_id, n (tokens), form,
    prefix_chars and middle_chars (null if plain), text. A null text counts as
    empty. Repeated rows give equal results, a null id is hashed as an empty
    one, and other columns are ignored. One pass, without a shuffle.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]

    def arranged(text: str, first: int, second: int, form: int, order: int) -> tuple:
        ends = BoundarySet(text)
        n = len(ends)
        if not text or form % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        a, b = sorted((ends.end_of(first % (n + 1)), ends.end_of(second % (n + 1))))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < suffix_first_percent:
            return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        size = 0
        for batch in batches:
            ids, texts, *numbers = batch.columns
            for doc_id, text, *drawn in zip(ids.to_pylist(), texts, *(c.to_pylist() for c in numbers), strict=True):
                found.append((doc_id, *arranged(text.as_py() or "", *drawn)))
                size += len(found[-1][-1])
                if size >= BATCH_CHARS:
                    yield _batch(found)
                    found, size = [], 0
        if found:
            yield _batch(found)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       *[d.alias(f"draw{k}") for k, d in enumerate(draws)]).mapInArrow(rows, _OUT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                           ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])


def restored(text: Column, form: Column) -> Column:
    """The document from which ``rearrange`` made a text of the given form."""
    part = F.split(text, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text))
