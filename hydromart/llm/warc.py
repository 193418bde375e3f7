"""Write pages as WARC archives and read them back, one bounded chunk at a time.

Payloads become a table of chunks: a record number, a chunk number and some text.  Tasks
pass over a record's chunks in order and carry its SHA-1 along, so no task builds a whole
payload.  A record's first chunk is written as a ``response`` and the others as
``continuation`` records, which is how WARC files hold segmented records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydromart.llm.common import saved

#: Bytes of payload in one chunk (up to three more, so that no character is cut), and in one batch of chunks.
CHUNK, BATCH = 1 << 16, 1 << 24
LINE = "\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def chunk_table(pages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``record, number, last, id, uri, data, bytes, digest`` for ``pages`` (``id, uri, payload``).

    ``bytes`` and ``digest`` (SHA-1, base32) cover the payload up to the end of the chunk,
    so the last chunk holds those of the whole.  A null payload is one empty chunk.  Each
    payload is read once, from start to end.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("record"), F.col("id").cast("long"), "uri",
                        F.coalesce("payload", F.lit("")).cast("binary").alias("payload"))

    def cut(record: int, page: int | None, uri: str | None, payload: pa.Buffer) -> Iterator[tuple]:
        view, digest, start, number = memoryview(payload), hashlib.sha1(), 0, 0
        while number == 0 or start < len(view):
            end = min(start + chunk, len(view))
            while end < len(view) and view[end] & 0xC0 == 0x80:  # inside a character
                end += 1
            digest.update(view[start:end])
            yield (record, number, end == len(view), page, uri, str(view[start:end], "utf-8"), end,
                   base64.b32encode(digest.digest()).decode())
            start, number = end, number + 1

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = zip(*(b.column(i).to_pylist() for i in range(3)))
            parts = (part for key, payload in zip(keys, b.column(3)) for part in cut(*key, payload.as_buffer()))
            while some := list(islice(parts, max(1, BATCH // chunk))):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

    names = ["record", "number", "last", "id", "uri", "data", "bytes", "digest"]
    types = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return rows.mapInArrow(chunks, "record long, number int, last boolean, id long, uri string, data string, "
                                   "bytes long, digest string")


def field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(LINE)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, date: str, min_bytes: int = 0, chunk: int = CHUNK) -> None:
    """Write one record per row of ``pages`` (``id, uri, payload``) as gzipped WARC files.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is a ``response``; the others are ``revisit`` records that refer to it and
    hold no payload.  Rows without an id come last; of rows that repeat an id one leads.
    ``folder`` must be new.
    """
    chunks = saved(chunk_table(pages, chunk), "warc-chunks")
    whole = chunks.where("last").select("record", "id", "digest", F.col("bytes").alias("total"))
    leaders = (whole.where(F.col("total") >= min_bytes).groupBy("digest")
               .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "record")).alias("first")))
    roles = whole.join(leaders, "digest", "left").select(
        "record", "total", F.col("digest").alias("payload_digest"),
        F.when(F.col("first.record") != F.col("record"), F.col("first")).alias("first"))
    revisit = F.col("first").isNotNull()
    name = lambda record: F.concat(F.lit("<urn:record:"), record.cast("string"), F.lit(">"))
    head = F.col("number") == 0
    http = F.when(head, F.lit(HTTP)).otherwise("")
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "data"))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).when(head, F.lit("response")).otherwise("continuation")),
        F.when(head, field("WARC-Record-ID", name(F.col("record"))))
        .otherwise(field("WARC-Record-ID", F.concat(F.lit("<urn:record:"), "record", F.lit(":"), "number", F.lit(">")))),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.col("uri")), field("Page-ID", F.col("id")),
        field("WARC-Payload-Digest", F.when(head, F.concat(F.lit("sha1:"), "payload_digest"))),
        field("WARC-Refers-To", F.when(revisit, name(F.col("first.record")))),
        field("Refers-To-Page-ID", F.when(revisit, F.col("first.id"))),
        field("Payload-Length", F.when(head, F.col("total"))),
        field("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        field("WARC-Segment-Number", F.when(~revisit & ~(head & F.col("last")), F.col("number") + 1)),
        field("WARC-Segment-Origin-ID", F.when(~head, name(F.col("record")))),
        field("WARC-Segment-Total-Length", F.when(~head & F.col("last"), F.col("total") + len(HTTP))),
        field("Content-Type", F.when(head & ~revisit, F.lit("application/http;msgtype=response"))),
        field("Content-Length", F.octet_length(block)))
    # the writer ends each row with one more line break, as the format wants
    (chunks.drop("bytes", "digest").repartition("record").join(roles, "record").where(head | ~revisit)
     .sortWithinPartitions("record", "number").select(F.concat(header, F.lit(LINE), block, F.lit(LINE)).alias("value"))
     .write.option("lineSep", LINE).option("compression", "gzip").text(folder))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each record.

    Sizes and digests of responses are taken from the stored payload, over all its
    segments.  Gzipped files are not split, so each is read in order by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, missing, record, file = None, 0, None, None
        http = False

        def row(r: dict) -> tuple:
            whole = r["type"] == "response"
            number = lambda x: None if x is None else int(x)
            return (number(r["fields"].get("Page-ID")), r["bytes"] if whole else int(r["fields"]["Payload-Length"]),
                    base64.b32encode(r["sha1"].digest()).decode() if whole
                    else r["fields"]["WARC-Payload-Digest"].removeprefix("sha1:"), r["type"],
                    number(r["fields"].get("Refers-To-Page-ID")))

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for b in batches:
            rows = []
            for path, line in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if path != file:
                    file, fields, missing = path, None, 0
                if missing > 0:  # inside a block; a line break belongs to it unless the block ends
                    raw = line.encode() + b"\r\n"
                    part, missing = raw[:missing], missing - len(raw)
                    if http:
                        http = part != b"\r\n"
                    else:
                        record["sha1"].update(part)
                        record["bytes"] += len(part)
                elif fields is None:
                    if line:
                        fields = {}
                elif line:
                    key, _, value = line.partition(": ")
                    fields[key] = value
                else:
                    if fields["WARC-Type"] != "continuation":
                        if record:
                            rows.append(row(record))
                        record = {"type": fields["WARC-Type"], "fields": fields, "sha1": hashlib.sha1(), "bytes": 0}
                    http, missing, fields = fields["WARC-Type"] == "response", int(fields["Content-Length"]), None
            if rows:
                yield batch(rows)
        if record:
            yield batch([row(record)])

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    lines = spark.read.option("lineSep", LINE).text(folder).select(F.col("_metadata.file_path"), "value")
    return lines.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
