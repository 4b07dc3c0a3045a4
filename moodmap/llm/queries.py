"""The training-data jobs over stored tables: functions of the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.llm import (hamming, infilling, jaccard, language, mixing, packing, quality, secrets, token_counts, toxicity,
                         vector_graph, warc, whitening)
from moodmap.llm.common import held_out, stored
from moodmap.llm.word_bpe import read_tokenizer
from moodmap.session import output_dir

#: Ends each document in packed sequences.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document, to size training runs and token budgets."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), read_tokenizer())


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences, with a checksum of each sequence's ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), read_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    score = quality.quality_score(F.col("text"), model)
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0)))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.predicted_language(F.col("text"), model)
    return (docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return jaccard.jaccard_classes(_table(spark, folder, "documents"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each base kind, and where all of them stand."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)
    base = ("assign", "access", "hex")
    kinds = {f"n_{k}": F.size(F.filter("spans.kind", F.lit(k).eqNullSafe)).cast("long") for k in base}
    return found.withColumns(kinds).select(
        "doc_id", *kinds, F.sha2(secrets.written(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and what it revisits."""
    pages = _table(spark, folder, "pages")
    archives = output_dir(spark, "web-archives")
    written = warc.write_archives(pages, archives, warc.train_dictionary(pages))
    return warc.read_archives(written, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def search_nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by binary code for every fiftieth vector, against all of them."""
    codes = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code"))
    codes = stored(codes, "vector-codes")
    return hamming.nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: how many others each links with, and the one that is kept for them."""
    return vector_graph.near_duplicates(_table(spark, folder, "embeddings"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, with checksums of the result and of the text rebuilt from it."""
    found = infilling.rearrange(_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first 32 whitened components. Entries are taken in steps of 1/64; vectors with non-finite ones are left out."""
    entry = F.col("embedding").cast("array<double>")
    # Far beyond any embedding, entries no longer fit a 64-bit number; they count as infinite.
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 1e15))
    vectors = _table(spark, folder, "embeddings").where(finite)
    return whitening.whiten(vectors.select("vec_id", F.transform(entry, lambda c: F.floor(c * 64) + 1_000_000).alias("x")))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and where its toxic words stand, learned from labels outside the held-out third."""
    docs, apart = _table(spark, folder, "documents"), held_out(parts=3, part=1)
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~apart))
    return toxicity.find_toxic(docs, model).select("doc_id", apart.alias("held_out"), "score",
                                                   F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "spans")
