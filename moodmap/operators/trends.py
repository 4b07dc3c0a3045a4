"""Words on the rise: how a session's vocabulary of one day differs from that of the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rising_words(counts: DataFrame, days: int = 7, top: int = 20) -> DataFrame:
    """The ``top`` words whose share of a session's words grew most against the ``days`` before.

    ``counts`` holds ``stream_id, day, word, n``, in any number of rows per word
    and day. Shares are exact. Days without words in the days before are left
    out, since everything would be new on them.
    """
    def before(*keys: str):
        # One row per day and key, so a window frame holds at most ``days`` rows.
        return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)

    words = counts.groupBy("stream_id", "day", "word").agg(F.sum("n").alias("n"))
    totals = (counts.groupBy("stream_id", "day").agg(F.sum("n").alias("total"))
              .withColumn("total_before", F.sum("total").over(before("stream_id"))).filter("total > 0 AND total_before > 0"))
    shares = (words.withColumn("n_before", F.coalesce(F.sum("n").over(before("stream_id", "word")), F.lit(0)))
              .join(totals, ["stream_id", "day"])
              .select("stream_id", "day", "word", (F.col("n") / F.col("total")).alias("share"),
                      (F.col("n_before") / F.col("total_before")).alias("previous")))
    order = Window.partitionBy("stream_id", "day").orderBy(F.col("rise").desc(), "word")
    return (shares.withColumn("rise", F.col("share") - F.col("previous")).filter("rise > 0")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("stream_id", "day", "rank", "word", "share", "previous", "rise"))
