"""Exact nearest binary codes by multi-index hashing.

Codes are cut into m segments, and each segment's value is a hash key. A query
looks up keys at a growing radius in one segment after the other. After radius
r in a segments, and r - 1 in the others, every code within distance
m * r + a - 1 has been seen, so a query is done as soon as its k-th nearest
code lies within that distance.
"""

from __future__ import annotations

import math
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmap.llm.common import stored

BITS = 64


@F.arrow_udf(T.LongType())
def sign_code(vectors: pa.Array) -> pa.Array:
    """A 64-bit code of a vector: bit j tells whether its components j, j + 64, ... have a positive sum.

    Null for a vector that is null or empty or has a null or non-finite component.
    """
    codes: list[int | None] = []
    for vector in vectors:
        values = np.array(vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else [], dtype=np.float64)
        if not len(values) or not np.isfinite(values).all():
            codes.append(None)
            continue
        sums = np.pad(values, (0, -len(values) % BITS)).reshape(-1, BITS).sum(axis=0)
        codes.append(int(np.packbits(sums > 0, bitorder="little").view(np.int64)[0]))
    return pa.array(codes, pa.int64())


def _segment(code: Column, low: int, high: int) -> Column:
    return F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1).cast("long"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance; ties go to the smaller id.

    Both tables hold id and code (64-bit, as a long). Returns query_id, rank
    (from 1), id, distance; a query finds fewer than ``k`` only if there are
    fewer. It doesn't find its own id. Rows with a null id or code are ignored.
    Equal codes are looked up once, with their ``k`` + 1 smallest ids, which is
    all that a result can hold of them.
    """
    codes, queries = codes.select("id", "code").dropna().distinct(), queries.select("id", "code").dropna().distinct()
    order = Window.partitionBy("code").orderBy("id")
    distinct = stored(codes.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                      .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")), "codes")
    count = distinct.count()
    # As many values as codes: a key then finds one code on average, however many there are.
    m = math.ceil(BITS / max(4.0, math.log2(max(2, count))))
    bounds = [(BITS * j // m, BITS * (j + 1) // m) for j in range(m)]
    keys = stored(distinct.select("code", F.posexplode(F.array(*[_segment(F.col("code"), *b) for b in bounds])).alias("segment", "value")),
                  "code-segments")
    waiting = stored(queries.select(F.col("code").alias("asked")).distinct(), "asked-codes")
    nearest = Window.partitionBy("asked").orderBy("distance", F.col("ids")[0])
    best = done = None
    widths = [high - low for low, high in bounds]
    steps = [(radius, j) for radius in range(max(widths) + 1) for j in range(m) if radius <= widths[j]]
    # The nearest keys are few, so they are looked up in all segments at once.
    for _, group in groupby(steps, key=lambda step: step if step[0] > 1 else 0):
        group = list(group)
        radius, last = group[-1]
        probes = None
        for r, j in group:
            flips = [sum(1 << bit for bit in bits) for bits in combinations(range(widths[j]), r)]
            value = F.explode(F.transform(F.expr(f"array({', '.join(f'{f}L' for f in flips)})"), _segment(F.col("asked"), *bounds[j]).bitwiseXOR))
            part = waiting.select("asked", F.lit(j).alias("segment"), F.lit(r).alias("radius"), value.alias("value"))
            probes = part if probes is None else probes.union(part)
        differ = F.col("asked").bitwiseXOR(F.col("code"))
        apart = F.array(*[F.bit_count(_segment(differ, *b)) for b in bounds])
        # A code is taken in the segment where it is nearest, the first of them: once in all rounds.
        first = (F.array_min(apart) == F.col("radius")) & (F.array_position(apart, F.col("radius")) == F.col("segment") + 1)
        # There are far more probes than queries, which the planner can't know; only a shuffle is safe.
        found = (probes.join(keys.hint("merge"), ["segment", "value"]).where(first).select("asked", "code", F.bit_count(differ).alias("distance"))
                 .join(distinct, "code").select("asked", "distance", "ids"))
        if best is not None:
            found = found.union(best.join(waiting, "asked", "left_semi"))
        best = stored(found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).drop("n"), "nearest-codes")
        seen = F.sum(F.when(F.col("distance") <= m * radius + last, F.size("ids")).otherwise(0))
        complete = best.groupBy("asked").agg(seen.alias("seen")).where(F.col("seen") > k)
        waiting = stored(waiting.join(complete, "asked", "left_anti"), "asked-codes")
        ready = best.join(waiting, "asked", "left_anti")
        done = ready if done is None else done.union(ready)
        if waiting.isEmpty():
            break
    else:
        done = done.union(best.join(waiting, "asked", "left_semi"))
    order = Window.partitionBy("query_id", "code").orderBy("distance", "id")
    return (queries.withColumnRenamed("id", "query_id").join(done, F.col("code") == F.col("asked"))
            .select("query_id", "code", "distance", F.explode("ids").alias("id")).where("id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance"))

