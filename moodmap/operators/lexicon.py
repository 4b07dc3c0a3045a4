"""Rule-based sentiment scores from a word lexicon, and score-to-label rules.

Each post's words are exploded with their positions and joined to the
lexicon (a fixed list of a few hundred words, broadcast). Only the matched
positions are regrouped per post, where short array functions apply the
modifier rules. Posts arrive partitioned by ``id``, so the regrouping does
not shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmap.functions import text as T

BOOST_STEP = 0.293        # booster / dampener increment
CAPS_BOOST = 0.733        # all-capitals emphasis in mixed-case text
NEGATION_SCALE = -0.74    # negator within three preceding words
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
COMPOUND_ALPHA = 15.0
TEXTBLOB_NEGATION = -0.5


def _lexicon_side(lexicon: DataFrame, usable: Column) -> DataFrame:
    """The lexicon keyed by term, keeping only entries that carry the values a scorer needs."""
    return F.broadcast(lexicon.filter(usable).select(F.col("term").alias("key"), "kind", "valence", "polarity",
                                                     "subjectivity", "intensity"))


def _valence_usable() -> Column:
    """Entries the valence scorer can use: sentiment words need a valence."""
    return ~((F.col("kind") == "word") & F.col("valence").isNull())


def _polarity_usable() -> Column:
    """Entries the polarity scorer can use: words need polarity and subjectivity, boosters an intensity."""
    return (~((F.col("kind") == "word") & (F.col("polarity").isNull() | F.col("subjectivity").isNull()))
            & ~((F.col("kind") == "booster") & F.col("intensity").isNull()))


def valence_scores(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """``(id, compound, matched)``: compound score in [-1, 1] on raw text."""
    base = posts.select(
        "id", F.col(text_col).alias("_text"),
        F.col(text_col).rlike(r"\p{Ll}").alias("has_lower"),
        F.least(F.lit(EXCLAIM_MAX), (F.length(text_col) - F.length(F.regexp_replace(text_col, "!", "")))).alias("excl"))
    words = base.select("id", "has_lower", "excl",
                        F.posexplode_outer(T.whitespace_pieces(F.col("_text"))).alias("pos", "piece"))
    words = (words.withColumn("stripped", T.strip_edge_punctuation(F.col("piece")))
             .withColumn("key", F.lower("stripped"))
             .withColumn("caps", (F.col("stripped") == F.upper("stripped")) & (F.col("stripped") != F.lower("stripped"))))
    joined = words.join(_lexicon_side(lexicon, _valence_usable()), "key", "left")
    entry = F.when(F.col("kind").isNotNull(), F.struct("pos", "kind", "valence", "intensity", "caps"))
    grouped = joined.groupBy("id").agg(
        F.first("has_lower").alias("has_lower"), F.first("excl").alias("excl"),
        F.min(F.when(F.col("key") == "but", F.col("pos"))).alias("but_pos"),
        F.array_sort(F.collect_list(entry)).alias("entries"))

    # Entries are in text order (structs sort by position first), so the sum
    # runs word by word as the rules read.
    entries = F.col("entries")

    def contribution(e: Column) -> Column:
        window = lambda x: (x["pos"] >= e["pos"] - 3) & (x["pos"] < e["pos"])
        boost = F.aggregate(F.filter(entries, lambda x: window(x) & (x["kind"] == "booster")), F.lit(0.0),
                            lambda acc, x: acc + F.when(x["intensity"] > 1, BOOST_STEP)
                            .when(x["intensity"] < 1, -BOOST_STEP).otherwise(0.0))
        caps = F.when(e["caps"] & F.col("has_lower"), CAPS_BOOST).otherwise(0.0)
        c = F.signum(e["valence"]) * (F.abs(e["valence"]) + boost + caps)
        negated = F.exists(entries, lambda x: window(x) & (x["kind"] == "negator"))
        c = c * F.when(negated, NEGATION_SCALE).otherwise(1.0)
        but = F.col("but_pos")
        return c * (F.when(but.isNull(), 1.0).when(e["pos"] < but, BUT_BEFORE)
                    .when(e["pos"] > but, BUT_AFTER).otherwise(1.0))

    matched_words = F.filter(entries, lambda x: x["kind"] == "word")
    s = F.aggregate(F.transform(matched_words, contribution), F.lit(0.0), lambda a, b: a + b)
    amp = F.col("excl") * EXCLAIM_STEP
    s2 = F.when(F.col("s") > 0, F.col("s") + amp).when(F.col("s") < 0, F.col("s") - amp).otherwise(F.col("s"))
    return (grouped.select("id", s.alias("s"), F.size(matched_words).cast("long").alias("matched"), "excl")
            .select("id", F.when(F.col("matched") == 0, F.lit(0.0))
                    .otherwise(s2 / F.sqrt(s2 * s2 + COMPOUND_ALPHA)).alias("compound"), "matched"))


def polarity_subjectivity(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """``(id, polarity, subjectivity)``: mean over matched words of the cleaned text."""
    words = posts.select("id", F.posexplode_outer(F.split(F.lower(T.clean_text(F.col(text_col))), " "))
                         .alias("pos", "key"))
    joined = words.join(_lexicon_side(lexicon, _polarity_usable()), "key", "left")
    entry = F.when(F.col("kind").isNotNull(), F.struct("pos", "kind", "polarity", "subjectivity", "intensity"))
    grouped = joined.groupBy("id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    entries = F.col("entries")

    def at(pos: Column, kind: str) -> Column:
        return F.try_element_at(F.filter(entries, lambda x: (x["pos"] == pos) & (x["kind"] == kind)), F.lit(1))

    def scored(e: Column) -> Column:
        booster = at(e["pos"] - 1, "booster")
        boosted = booster.isNotNull()
        p = F.when(boosted, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), e["polarity"] * booster["intensity"]))) \
            .otherwise(e["polarity"])
        s = F.when(boosted, F.greatest(F.lit(0.0), F.least(F.lit(1.0), e["subjectivity"] * booster["intensity"]))) \
            .otherwise(e["subjectivity"])
        negated = at(e["pos"] - 1, "negator").isNotNull() | (boosted & at(e["pos"] - 2, "negator").isNotNull())
        return F.struct(F.when(negated, p * TEXTBLOB_NEGATION).otherwise(p).alias("p"), s.alias("s"))

    matches = F.transform(F.filter(entries, lambda x: x["kind"] == "word"), scored)
    n = F.size(matches)
    mean = lambda f: F.when(n > 0, F.aggregate(matches, F.lit(0.0), lambda a, x: a + x[f]) / n).otherwise(0.0)
    return grouped.select("id", mean("p").alias("polarity"), mean("s").alias("subjectivity"))


def label_by_threshold(score: Column, t: float | Column = 0.8) -> Column:
    """``negative`` when ``score <= -t``, ``positive`` when ``score > t``, else ``neutral``."""
    t = F.lit(t) if not isinstance(t, Column) else t
    return F.when(score <= -t, "negative").when(score > t, "positive").when(score.isNotNull(), "neutral")


def label_by_sign(score: Column) -> Column:
    """``negative`` below 0, otherwise ``positive``; NULL for a NULL score."""
    return F.when(score < 0, "negative").when(score.isNotNull(), "positive")


def label_gated(score: Column, magnitude: Column, min_magnitude: float = 0.9) -> Column:
    """``neutral`` below ``min_magnitude``, otherwise the sign label; NULL when either is NULL."""
    return (F.when(score.isNull() | magnitude.isNull(), F.lit(None).cast("string"))
            .when(magnitude < min_magnitude, "neutral").otherwise(label_by_sign(score)))
