"""Near-duplicate vectors: every pair whose cosine reaches a bound, by blocks of a sharded table.

Each vector lives in the shard of its nearest centre. It also visits every
shard where a vector near enough to it can live, which follows from its
distance to the plane halfway between the two centres. So each pair meets in
exactly one shard, and there it is compared in a product of two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmap.llm.common import stored
from moodmap.llm.components import connected_components

_BLOCK = 256


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of a sample of unit vectors by a few rounds of spherical k-means."""
    centres = sample[np.random.default_rng(0).choice(len(sample), count, replace=False)]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def shards_of(rows: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The shard where each unit vector lives, and a table of the shards that it is dealt to.

    Those are its own and all earlier ones where a vector at a cosine of
    ``least`` or more can live. Such a vector is at most sqrt(2 - 2 least) away,
    so the plane between the two centres is no farther.
    """
    cosines = rows @ centres.T
    home = cosines.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, (centres ** 2).sum(axis=1)[home][:, None] + (centres ** 2).sum(axis=1) - 2 * centres[home] @ centres.T))
    behind = cosines[np.arange(len(rows)), home][:, None] - cosines
    meets = behind <= np.sqrt(max(0.0, 2 - 2 * least)) * apart + 1e-6
    return home, meets & (np.arange(len(centres)) <= home[:, None])


def _choose_centres(sample: np.ndarray, count: int, most: float, least: float) -> np.ndarray:
    """``count`` centres, or fewer if vectors would be dealt to more than ``most`` shards on average."""
    while True:
        centres = _centres(sample, count)
        if count == 1 or shards_of(sample[:1000], centres, least)[1].sum(axis=1).mean() <= most:
            return centres
        count //= 2


def near_pairs(a: np.ndarray, b: np.ndarray | None, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a row of ``a`` and one of ``b`` with a cosine of ``least`` or more, block by block.

    Without ``b``, the pairs within ``a``, each once. Single precision decides
    where its error can't matter, double precision the rest.
    """
    small_a = a.astype(np.float32)
    small_b, other = (small_a, a) if b is None else (b.astype(np.float32), b)
    error = (a.shape[1] + 8) * float(np.finfo(np.float32).eps)
    for at in range(0, len(a), _BLOCK):
        first = at if b is None else 0
        cosines = small_a[at:at + _BLOCK] @ small_b[first:].T
        i, j = np.divmod(np.flatnonzero(cosines >= least - error), cosines.shape[1])
        unsure = np.flatnonzero(cosines[i, j] < least + error)
        i, j = i + at, j + first
        keep = np.ones(len(i), bool) if b is not None else i < j
        for k in range(0, len(unsure), 10_000):
            some = unsure[k:k + 10_000]
            keep[some] &= np.einsum("nd,nd->n", a[i[some]], other[j[some]]) >= least
        if keep.any():
            yield i[keep], j[keep]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each place's class, after the classes of every pair (a, b) became one."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    return root


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def unit_vector(vectors: pa.Array) -> pa.Array:
    """A vector divided by its length; null if it is null, zero, or has null or non-finite components."""
    out: list[np.ndarray | None] = []
    for vector in vectors:
        values = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], dtype=np.float64)
        top = np.abs(values).max(initial=0.0)
        good = 0 < top < np.inf
        values = values / top if good else values
        out.append(values / np.linalg.norm(values) if good else None)
    return pa.array(out, pa.list_(pa.float64()))


def near_duplicates(vectors: DataFrame, least: float = 0.9, shard_rows: int = 2000, sample: int = 20_000,
                    largest_part: int = 10_000) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    ``vectors`` holds vec_id and embedding. Returns one row per row: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links, itself included) and kept (whether it is that one).
    Null, zero and non-finite vectors and rows with a null id link with
    nothing; shorter vectors count as padded with zeros; other columns are
    ignored. Every pair that has the cosine is linked, and no other.

    Equal vectors are compared once. Centres come from about ``sample``
    vectors and change the speed alone: the better vectors cluster, the fewer
    shards of about ``shard_rows`` each one visits. Without clusters all are
    compared with all. A task compares two parts of at most about
    ``largest_part`` vectors, so none grows with the input.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), unit_vector(F.col("embedding").cast("array<double>")).alias("unit"))
    rows = stored(rows, "unit-vectors")
    valid = rows.dropna()
    distinct = stored(valid.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("unit")).alias("width")).first()
    if not size.n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    width = size.width

    def matrix(column) -> np.ndarray:
        out = np.zeros((len(column), width))
        for k, row in enumerate(column):
            out[k, :len(row)] = row
        return out

    picked = distinct.orderBy(F.xxhash64("vec_id")).select("unit").limit(sample).toPandas()["unit"]
    centres = _choose_centres(matrix(picked), max(1, min(len(picked) // 10, size.n // shard_rows)), size.n / largest_part, least)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.iloc[at:at + 1000]
                home, dealt = shards_of(matrix(batch["unit"]), centres, least)
                yield batch.assign(home=home, shards=[np.flatnonzero(row) for row in dealt])

    dealt = stored(distinct.select("vec_id", "copies", "unit").mapInPandas(
        deal, "vec_id long, copies long, unit array<double>, home int, shards array<int>"), "vector-shards")
    dealt = dealt.withColumn("shard", F.explode("shards")).withColumn("lives", F.col("home") == F.col("shard")).drop("home", "shards")
    # Residents and visitors of a shard are cut into parts by hash; a task gets one part of residents, or it and another part.
    parts = dealt.groupBy("shard").agg(*[F.ceil(F.count_if(who) / largest_part).alias(name)
                                         for name, who in (("own", F.col("lives")), ("visiting", ~F.col("lives")))])
    place = F.xxhash64("vec_id")
    part = F.when(F.col("lives"), F.pmod(place, "own")).otherwise(F.col("own") + F.pmod(place, "visiting"))
    meets = F.when(F.col("lives"), F.col("own") + F.col("visiting")).otherwise(F.col("own"))
    tasks = (dealt.join(F.broadcast(parts.where("own > 0")), "shard").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1)))
             .select("vec_id", "copies", "unit", "part", F.struct("shard", F.least("part", "other").alias("low"),
                                                                  F.greatest("part", "other").alias("high")).alias("task")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        ids, copies, units, n = group["vec_id"].to_numpy(), group["copies"].to_numpy(), matrix(group["unit"]), len(group)
        low, high = (np.flatnonzero(group["part"] == key[0][k]) for k in ("low", "high"))
        links, root = np.zeros(n, np.int64), np.arange(n)
        for a, b in near_pairs(units[low], None if key[0]["low"] == key[0]["high"] else units[high], least):
            a, b = low[a], high[b]
            links += (np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)).astype(np.int64)
            root = _joined(root, a, b)
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": ids[root[found]]})

    found = stored(tasks.groupBy("task").applyInPandas(compare, "vec_id long, links long, root long"), "vector-links")
    classes = connected_components(found.select("vec_id", "root")).withColumnRenamed("id", "vec_id")
    facts = (distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(classes, "vec_id", "left")
             .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")))
    linked = rows.where(F.col("vec_id").isNotNull()).join(facts, "unit", "left").union(
        rows.where(F.col("vec_id").isNull()).select("unit", "vec_id", F.lit(None).cast("long"), F.lit(None).cast("long")))
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
