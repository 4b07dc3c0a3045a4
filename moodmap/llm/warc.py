"""Web archives (WARC 1.1) of Zstandard frames, written and read by Spark tasks.

An archive starts with a skippable frame that holds the dictionary; every
record is a frame of its own. A payload that stands in the archives already is
written as a revisit record, which refers to the first one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmap.llm.common import stored

#: Starts the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The value that revisit records state as their profile.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20
#: Payload bytes after which a task starts its next archive, and in a batch of records.
ARCHIVE_BYTES, BATCH_BYTES = 256 << 20, 8 << 20
_RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
           "payload binary, error string")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if folder.startswith("/"):
        return fs.LocalFileSystem(), "/" + folder.strip("/")
    # Spark's names for the same object store.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, sample: int = 400, size: int = 32_768) -> bytes:
    """A Zstandard dictionary from the beginnings of at most ``sample`` pages; empty if they are too few to learn from."""
    starts = pages.where(F.length("html") > 0).limit(sample).select(F.left("html", F.lit(50_000)).alias("html"))
    texts = [r.html.encode() for r in starts.collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id: int | None, url: str, payload: bytes, first: int | None) -> bytes:
    """One record; ``first`` is the page that has the payload already."""
    digest = payload_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
               "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if first is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": REVISIT_PROFILE}
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, dictionary: bytes = b"") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in a shared ``folder``.

    Returns the archives (archive, records), stored: a task that is run again
    writes new files, and only those it reports are part of the result. Of
    records with equal payloads, the one with the smallest page_id is a
    response, the others revisit it. Null html is an empty payload, null url an
    empty one; rows that repeat a page_id with the same html are all responses
    if it is the smallest; rows with a null page_id are responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                          payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    again = stored(hashed.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                   .where("first < last").drop("last"), "archive-repeats")
    rows = hashed.join(again, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=known, write_content_size=True)
        out, name, records, size = None, "", 0, 0
        done = []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, html, first = (v.as_py() for v in row)
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(packer.compress(_record(page_id, url, html.encode(), first)))
                records, size = records + 1, size + len(html)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, records))
                    out, records, size = None, 0, 0
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.record_batch([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                              ["archive", "records"])

    return stored(rows.mapInArrow(write, "archive string, records long"), "archives")


def read_frames(file) -> Iterator[bytes]:
    """The records of an open archive, one per frame, with the dictionary of its leading skippable frame."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = file.read(size)
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = b""
    while rest or (rest := file.read(_READ)):
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            if not (rest := file.read(_READ)):
                raise ValueError("the archive ends within a frame")
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(record: bytes) -> tuple:
    """The fields of a record as ``read_archives`` returns them; raises ValueError where a header or length is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1.1\r\n"):
        raise ValueError("no WARC 1.1 header")
    fields = _headers(head)
    length = int(fields.get("content-length", -1))
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, kind = int(_headers(http).get("content-length", -1)), fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response":
        if len(payload) != size or payload_digest(payload) != digest:
            raise ValueError("the payload has another length or digest")
    elif kind != "revisit" or payload or not fields.get("warc-refers-to"):
        raise ValueError(f"unexpected record of type {kind}")
    return (_page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, size, digest, _page(fields.get("warc-refers-to")),
            payload if kind == "response" else None, None)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the ``archives`` (column archive) in ``folder``.

    Returns page_id, url, record_type, payload_bytes and payload_digest (of
    the full payload, for revisits too), refers_to, payload (null for
    revisits) and error. A record that fails its checks has only an error; an
    archive that breaks off has one more row with an error. Each archive is
    read by one task, a frame at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        names = [f.strip().split()[0] for f in _RECORD.split(",")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.string())
        rows, size = [], 0
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                frames = read_frames(file)
                while True:
                    try:
                        if (record := next(frames, None)) is None:
                            break
                        rows.append(parse_record(record))
                        size += len(record)
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append((None,) * 7 + (f"{name}: {error}",))
                    if size >= BATCH_BYTES or len(rows) >= 5000:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = archives.select("archive")
    return names.repartition(max(1, min(10_000, names.count())), "archive").mapInArrow(read, _RECORD)
