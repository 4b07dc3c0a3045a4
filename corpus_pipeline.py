"""Prepares a document table for training: good documents, one of each group of near copies, without secrets, mixed and packed.

``STAGES`` are applied in order; each result is written and read again before
the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmap.llm import jaccard, mixing, packing, quality, secrets
from moodmap.llm.common import held_out, stored
from moodmap.llm.queries import END_ID
from moodmap.llm.word_bpe import read_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the folder's ``labels`` outside the held-out quarter."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return quality.keep_good(docs, model)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return jaccard.keep_first_of_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_documents(docs, read_tokenizer(), END_ID)


STAGES = [
    ("keep good documents", keep_good),
    ("keep one of near copies", keep_one_of_copies),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return docs
