"""Training sequences by power-of-two decomposition: no padding, and no sequence crosses documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.llm.word_bpe import encoder

_OUT = "doc_id long, start long, length long, doc_tokens long, tokens binary"
#: Texts encoded at once; bounds a task's memory.
TEXTS = 200


def binary_pieces(sizes: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's document and length: full sequences first, then one for each set bit of the rest."""
    lengths = 1 << np.arange(max_length.bit_length() - 1, -1, -1)
    counts = (sizes[:, None] & lengths) != 0
    counts = np.concatenate([sizes[:, None] // max_length, counts[:, 1:]], axis=1)
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), np.repeat(np.tile(lengths, len(sizes)), counts.ravel())


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_length: int = 4096) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    A document is its text's token ids by ``tokenizer`` (the content of a
    tokenizer file, see ``word_bpe``) and then ``end_id``. ``max_length`` must
    be a power of two. Each piece is a sequence of its own, so nothing is
    padded; ``length`` is the bucket from which a training batch takes equally
    long sequences (``write_buckets`` stores them so).

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, doc_tokens, tokens (4-byte little-endian ids), sequence_id
    (unique), offset (0). A null or empty text has only ``end_id``; repeated
    rows and null ids are packed like others; other columns are ignored. One
    pass over the text, without a shuffle.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS):
                part = batch.slice(k, TEXTS)
                ids = encode([t or "" for t in part.column(1).to_pylist()])
                yield _pieces(part.column(0), np.array([len(i) // 4 + 1 for i in ids]), end.join([*ids, b""]), max_length)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, _OUT)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _pieces(doc_ids: pa.Array, sizes: np.ndarray, ids: bytes, max_length: int) -> pa.RecordBatch:
    """Cut documents of the given sizes, whose ids follow each other in ``ids``."""
    document, lengths = binary_pieces(sizes, max_length)
    ends = np.cumsum(lengths)
    starts = ends - lengths - (np.cumsum(sizes) - sizes)[document]
    # Pieces follow each other too, so they need only offsets into the same bytes.
    offsets = pa.py_buffer(4 * np.concatenate([[0], ends]).astype(np.int64))
    tokens = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids)])
    return pa.record_batch([doc_ids.take(pa.array(document)), pa.array(starts), pa.array(lengths), pa.array(sizes[document]), tokens.cast(pa.binary())],
                           ["doc_id", "start", "length", "doc_tokens", "tokens"])


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences to a new folder with one subfolder per length."""
    sequences.write.partitionBy("length").parquet(folder)
