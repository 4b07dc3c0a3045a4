"""Exact Jaccard join of documents on word shingles, down to classes of linked documents.

Similar sets share a shingle among the first few of each, in any fixed order.
Documents that do, and whose set sizes lie in one band, meet in a tile. There
the bits in which their bitmaps differ bound the overlap from above, and only
pairs that may reach the similarity have their sorted sets intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import stored
from moodmap.llm.components import connected_components
from moodmap.llm.words import shingle_sets

#: Fewest 64-bit words of a set's bitmap; a power of two.
BITMAP = 16
#: Slots of the table of common shingles, which has this size for any input.
SLOTS = 1 << 22
#: Documents that in a tile all others are compared with first.
PIVOTS = 8


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Each bit is the parity of the shingles that fall on it, so two bitmaps differ in no more bits than their sets in shingles.

    Large sets have a bit per shingle or more. The exclusive or of a bitmap's
    halves is the bitmap of half the size.
    """
    bits = 64 * max(BITMAP, 1 << (len(shingles) // 64).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The first shingles of a set, those in common slots last: a similar set has one of them among its own."""
    size = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if not len(shingles):
        return shingles
    late = common[(shingles % np.uint64(SLOTS)).astype(np.int64)]
    return np.concatenate([shingles[~late], shingles[late]])[:size]


def _common_slots(texts: DataFrame, words: int, fraction: float) -> np.ndarray:
    """Slots of shingles that several documents of a sample share. They only steer the order, never the result."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                found = np.concatenate([*shingle_sets(batch.column(1).slice(at, 200), words)])
                yield pa.record_batch([pa.array(found.view(np.int64))], ["shingle"])

    counts = texts.sample(fraction, seed=1).mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    slot = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1).cast("long")).alias("slot")
    common = np.zeros(SLOTS, bool)
    common[counts.where(F.col("count") >= 4).select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return common


def _sketches(texts: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document its set's size, a hash of the set, its bitmap and its prefix."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [(len(s), int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)), bitmap(s),
                         prefix(s, percent, common).view(np.int64)) for s in shingle_sets(part.column(1), words)]
                sizes, keys, bits, first = zip(*rows, strict=True)
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                       pa.array(bits, pa.list_(pa.int64())), pa.array(first, pa.list_(pa.int64()))],
                                      ["doc_id", "n_shingles", "set_key", "bits", "first"])

    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_key long, bits array<long>, first array<long>")


def _may_link(percent: int, differ: Column) -> Column:
    """Whether sets ``a`` and ``b`` can reach the similarity, by their sizes and the bits in which they differ."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b))
            & ((100 + percent) * (a + b - differ) >= 2 * percent * (a + b)))


def _possible(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (low, high) that sizes and bitmaps don't rule out."""
    differ = F.expr("""aggregate(sequence(0, least(size(a.bits), size(b.bits)) - 1), 0, (n, i) -> n + bit_count(
        if(size(a.bits) > size(b.bits), a.bits[i] ^ a.bits[i + size(b.bits)], a.bits[i])
        ^ if(size(b.bits) > size(a.bits), b.bits[i] ^ b.bits[i + size(a.bits)], b.bits[i])))""")
    sizes = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    return (pairs.join(facts.alias("a"), F.col("low") == F.col("a.doc_id"))
            .join(facts.alias("b"), F.col("high") == F.col("b.doc_id")).where(sizes)
            .where(_may_link(percent, differ)).select("low", "high"))


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (low, high) whose shingle sets reach the similarity."""
    pairs = stored(pairs, "jaccard-pairs")
    needed = stored(pairs.select(F.col("low").alias("doc_id")).union(pairs.select("high")).distinct(), "jaccard-needed")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = pa.array([s.view(np.int64) for s in shingle_sets(part.column(1), words)], pa.list_(pa.int64()))
                yield pa.record_batch([part.column(0), found], ["doc_id", "shingles"])

    found = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>"),
                   "jaccard-sets")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    low = found.select(F.col("doc_id").alias("low"), F.col("shingles").alias("a"))
    high = found.select(F.col("doc_id").alias("high"), F.col("shingles").alias("b"))
    both = pairs.join(low, "low").join(high, "high").select("low", "high", "a", "b")
    return stored(both.mapInArrow(intersect, "low long, high long"), "jaccard-links")


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 80, sample: float = 0.05) -> DataFrame:
    """Classes of documents that are linked, directly or by way of others.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more. The classes are exact, whatever
    the number of links. The links themselves are neither listed nor counted:
    documents that others have already joined in one class are not compared. A
    share ``sample`` of the documents is looked at first to order shingles well,
    which changes the speed alone.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of the set)
    and component_id (smallest doc_id of the class, itself included). A text
    with fewer words is one shingle; a null or empty one has none and is alone.
    Documents with equal sets are linked without comparing them. Rows with a
    null doc_id link with nothing and keep a null class; a repeated doc_id
    stands for one document, as if its texts linked. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(_sketches(texts, words, percent, _common_slots(texts, words, sample)), "jaccard-sketches")
    members = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    same = stored(members.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "jaccard-distinct")
    distinct = members.join(same, ["set_key", "n_shingles", "doc_id"], "left_semi")

    # Shingles that start one set only meet nothing. In a tile, a few documents are compared with all others first.
    starts = distinct.select("doc_id", F.explode("first").alias("shingle"))
    shared = starts.withColumn("most", F.expr("max(doc_id) over (partition by shingle)")).withColumn(
        "pivot", F.expr(f"min(struct(xxhash64(doc_id, pmod(shingle, {PIVOTS})) as h, doc_id as id)) over (partition by shingle)")["id"]
    ).withColumn("least", F.expr("min(doc_id) over (partition by shingle)")).where("least < most")
    shared = stored(shared.select("shingle", "doc_id", "pivot"), "jaccard-shared")
    facts = stored(distinct.select("doc_id", "n_shingles", "bits").join(shared.select("doc_id").distinct(), "doc_id", "left_semi"),
                   "jaccard-facts")
    pairs = shared.where("doc_id != pivot").select(
        F.least("doc_id", "pivot").alias("low"), F.greatest("doc_id", "pivot").alias("high")).distinct()
    links = _linked(_possible(pairs, facts, percent), texts, words, percent)
    classes = connected_components(links)

    # Now only documents that are still in different classes remain to be compared, so most shingles are done.
    mixed = (shared.select("shingle", "doc_id").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
             .withColumn("class", F.coalesce("component_id", "doc_id")).drop("component_id")
             .withColumn("low", F.expr("min(class) over (partition by shingle)"))
             .withColumn("high", F.expr("max(class) over (partition by shingle)")).where("low < high").drop("low", "high"))
    band = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    # Tiles carry bitmaps of four words, folded from the whole ones.
    folded = [F.expr(f"aggregate(filter(bits, (b, i) -> i % 4 = {k}), 0L, (x, b) -> x ^ b)").alias(f"bits{k}") for k in range(4)]
    tiles = stored(mixed, "jaccard-open").join(facts.select("doc_id", "n_shingles", *folded), "doc_id").withColumn("band", band)
    differ = sum((F.bit_count(F.col(f"a.bits{k}").bitwiseXOR(F.col(f"b.bits{k}"))) for k in range(4)), F.lit(0))
    lower = tiles.withColumn("tile", F.explode(F.array("band", F.col("band") + 1)))
    rest = (tiles.alias("a").join(lower.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.band") == F.col("b.tile"))
                                  & (F.col("a.class") != F.col("b.class"))
                                  & ((F.col("a.band") > F.col("b.band")) | (F.col("a.doc_id") < F.col("b.doc_id")))
                                  & _may_link(percent, differ))
            .select(F.least("a.doc_id", "b.doc_id").alias("low"), F.greatest("a.doc_id", "b.doc_id").alias("high")).distinct())
    links = links.union(_linked(_possible(rest, facts, percent), texts, words, percent))

    copies = members.select("doc_id", "set_key", "n_shingles").join(
        same.withColumnRenamed("doc_id", "first_id"), ["set_key", "n_shingles"]).where("doc_id != first_id")
    classes = connected_components(links.union(copies.select("doc_id", "first_id")))
    return (sketches.select("doc_id", "n_shingles").join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_first_of_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that have a smaller doc_id in their class; all columns stay.

    Rows with a null doc_id stay; so do all rows of a kept doc_id.
    """
    classes = jaccard_classes(docs, words, percent)
    dropped = stored(classes.where("doc_id != component_id").select("doc_id").distinct(), "jaccard-dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
