"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked id's component.

    ``links`` holds pairs of long ids in its first two columns; their order,
    repeats and self-links don't matter, and pairs with a null are ignored.
    Returns one row (id, component_id) per id that is linked to a smaller one;
    every other id is the smallest of its own component. Each pass halves the
    depth of the remaining chains, at least, and stores its result, which is
    never larger than ``links``.
    """
    a, b = (links[c].cast("long") for c in links.columns[:2])
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        size = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")).first()
        if size == before or not size.n:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        before = size
        both = edges.select(F.col("high").alias("at"), F.col("low").alias("near")).union(edges.select("low", "high"))
        least = both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("root"))
        wide = (both.join(least, "at").where(F.col("near") > F.col("at"))
                .select(F.col("near").alias("high"), F.col("root").alias("low")).distinct())
        least = wide.groupBy("high").agg(F.min("low").alias("root"))
        near = (wide.join(least, "high").where(F.col("low") != F.col("root"))
                .select(F.col("low").alias("high"), F.col("root").alias("low")))
        edges = stored(near.union(least.select("high", "root")).distinct(), "links")
