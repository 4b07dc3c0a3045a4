"""The model bundle: vocabulary, classifier and topic model as Parquet tables plus parameters.

A bundle is a folder:

* ``vocabulary/``  (term_id, term, cf, df)
* ``classifier/``  (sentiment, term_id, log_prior, log_theta)
* ``topics/``      (topic_id, term_id, term, weight)
* ``top_terms/``   (topic_id, rank, term, weight)
* ``params/``      one JSON row: labels, k, min_prob, window, stop_words
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from moodmap.operators.analysis import Models
from moodmap.session import LABELS


def save_vocabulary(vocab: DataFrame, path: str) -> None:
    vocab.write.mode("errorifexists").parquet(path)


def save_bundle(models: Models, path: str) -> None:
    spark = models.vocab.sparkSession
    models.vocab.write.parquet(os.path.join(path, "vocabulary"))
    models.classifier.write.parquet(os.path.join(path, "classifier"))
    models.topic_model.write.parquet(os.path.join(path, "topics"))
    models.top.write.parquet(os.path.join(path, "top_terms"))
    params = dict(labels=LABELS, k=models.k, min_prob=models.min_prob, window=models.window,
                  stop_words=list(models.stop_words))
    spark.createDataFrame([(json.dumps(params),)], "params string").write.json(os.path.join(path, "params"))


def load_bundle(spark: SparkSession, path: str) -> Models:
    params = json.loads(spark.read.json(os.path.join(path, "params")).first()["params"])
    return Models(vocab=spark.read.parquet(os.path.join(path, "vocabulary")),
                  classifier=spark.read.parquet(os.path.join(path, "classifier")),
                  topic_model=spark.read.parquet(os.path.join(path, "topics")),
                  top=spark.read.parquet(os.path.join(path, "top_terms")),
                  k=int(params["k"]), stop_words=list(params["stop_words"]),
                  min_prob=float(params["min_prob"]), window=int(params["window"]))
