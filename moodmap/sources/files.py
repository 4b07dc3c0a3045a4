"""File formats for exchanging corpora and matrices with other tools.

* Headerless corpus CSV: every field quoted, inner quotes doubled, NULL as
  ``N/A``, nothing trimmed; text may hold line breaks.
* Text lines: one JSON string literal per post.
* Matrix Market coordinate files: banner, size line, then 1-based triples.

Writers produce folders of part files in line order (concatenating the parts
in name order gives the single file); no write funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.functions.ranking import ordered_index
from moodmap.session import collect_bounded

#: Headerless layouts: the label list (3 columns), the labelled corpus (4) and the scored corpus (5).
LABEL_LIST_SCHEMA = "keyword STRING, sentiment STRING, id BIGINT"
CORPUS_SCHEMA = "keyword STRING, sentiment STRING, id BIGINT, text STRING"
SCORED_LAYOUT_SCHEMA = "text STRING, sentiment STRING, id BIGINT, score DOUBLE, magnitude DOUBLE"
LAYOUTS = {3: LABEL_LIST_SCHEMA, 4: CORPUS_SCHEMA, 5: SCORED_LAYOUT_SCHEMA}
#: The scored corpus written with named columns (header) and the keyword kept.
SCORED_SCHEMA = "text STRING, sentiment STRING, id BIGINT, score DOUBLE, magnitude DOUBLE, keyword STRING"
MM_BANNER = "%%MatrixMarket matrix coordinate real general"

_CSV_OPTIONS = dict(sep=",", quote='"', escape='"', nullValue="N/A", header=False,
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_corpus_csv(df: DataFrame, path: str, quote_all: bool = True, header: bool = False) -> None:
    """Write a corpus as CSV; inner quotes are doubled and NULL becomes ``N/A``."""
    opts = dict(_CSV_OPTIONS, quoteAll=quote_all, header=header, emptyValue='""')
    df.write.mode("errorifexists").options(**opts).csv(path)


def read_corpus_csv(spark: SparkSession, path: str, schema: str | int = CORPUS_SCHEMA,
                    header: bool = False) -> DataFrame:
    """Read the quoted CSV layout back; ``N/A`` is NULL, line breaks stay inside fields.

    ``schema`` is a DDL string or a column count (3, 4 or 5) naming one of the layouts.
    """
    if isinstance(schema, int):
        schema = LAYOUTS[schema]
    opts = dict(_CSV_OPTIONS, multiLine=True, header=header, mode="FAILFAST")
    return spark.read.options(**opts).schema(schema).csv(path)


def text_lines(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """``(id, line)``: each text as one escaped JSON string literal."""
    wrapped = F.to_json(F.struct(F.col(text_col).alias("t")))
    line = F.expr("substring(w, 6, length(w) - 6)")
    return posts.select("id", wrapped.alias("w")).select("id", line.alias("line"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    lines.orderBy("id").select("line").write.mode("errorifexists").text(path)


def matrix_market_lines(counts: DataFrame, doc_ids: DataFrame, n_terms: int) -> DataFrame:
    """``(line_no, line)`` of a Matrix Market file for ``(id, term_id, count)`` counts.

    Documents are numbered 1..N by ascending id (all of ``doc_ids``, empty ones
    included) and terms by ``term_id + 1``; entries are sorted by document,
    then term.
    """
    spark = counts.sparkSession
    docs = ordered_index(doc_ids.select("id"), [F.col("id")], "doc")
    entries = counts.join(docs, "id").select("doc", (F.col("term_id") + 1).alias("term"), "count")
    stats = entries.agg(F.count(F.lit(1)).alias("nnz")).first()
    n_docs = doc_ids.count()
    ordered = ordered_index(entries, [F.col("doc"), F.col("term")], "_r")
    body = ordered.select((F.col("_r") + 2).alias("line_no"),
                          F.concat_ws(" ", F.col("doc").cast("string"), F.col("term").cast("string"),
                                      F.col("count").cast("long").cast("string")).alias("line"))
    head = spark.createDataFrame([(1, MM_BANNER), (2, f"{n_docs} {n_terms} {stats['nnz']}")],
                                 "line_no bigint, line string")
    return head.unionByName(body)


def write_matrix_market(lines: DataFrame, path: str) -> None:
    """Write the lines in order: range-partitioned parts, each sorted."""
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)


def read_matrix_market(spark: SparkSession, path: str) -> DataFrame:
    """``(doc, term_id, count)`` from a coordinate file; the size line is found by position.

    Lines starting with ``%`` are comments. The first other line in file order
    (by file name, then position) is the size line, even though it looks like
    an entry.
    """
    raw = (spark.read.text(path)
           .select("value", F.col("_metadata.file_path").alias("_f"),
                   F.monotonically_increasing_id().alias("_m"))
           .filter(~F.col("value").startswith("%") & (F.trim("value") != "")))
    first = collect_bounded(raw.agg(F.min(F.struct("_f", "_m")).alias("s")), 1, "size line")[0]["s"]
    parts = F.split(F.trim("value"), r"\s+")
    entries = raw.filter(~((F.col("_f") == first["_f"]) & (F.col("_m") == first["_m"])))
    return entries.select(parts[0].cast("long").alias("doc"), parts[1].cast("int").alias("term_id"),
                          parts[2].cast("double").alias("count"))
