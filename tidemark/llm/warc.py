"""Web archives (WARC 1.1) that hold every distinct payload once.

Payload digests are grouped to find the record that keeps each payload; all
others become revisit records that refer to it. Spark's own text writer writes
the archives, so a retried task leaves no half-written file behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Records per archive file, which bounds what one task holds when it reads a file back.
RECORDS_PER_FILE = 10_000

READ_SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, smallest: int = 0) -> DataFrame:
    """Adds ``refers_to`` and ``refers_uri``: null for a record that keeps its payload.

    ``records`` has ``record_id``, ``uri``, ``digest`` and ``bytes``. Of records
    with equal payloads of at least ``smallest`` bytes, the one with the largest
    id keeps the payload; repeated rows of that record all keep it.
    """
    originals = (records.where(F.col("bytes") >= smallest).groupBy("digest")
                 .agg(F.max("record_id").alias("original"), F.max_by("uri", "record_id").alias("original_uri"),
                      F.count("*").alias("copies")).where("copies > 1 and original is not null").drop("copies"))
    again = (F.col("bytes") >= smallest) & ~F.col("record_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    return (records.join(originals.hint("shuffle_hash"), "digest", "left")
            .withColumn("refers_to", F.when(again, F.col("original")))
            .withColumn("refers_uri", F.when(again, F.col("original_uri"))).drop("original", "original_uri"))


def _field(name: str, value: Column) -> Column:
    """A header line; none for a null value, and no line break inside one."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x1F]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_END)), F.lit(""))


def _urn(value: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, *, id_column: str, uri_column: str, payload_column: str,
                   captured_at: str = "1970-01-01T00:00:00Z", smallest_revisit: int = 0) -> None:
    """Writes one record per row to gzipped archives below ``path``, a new folder.

    ``payload_column`` is text, written in UTF-8; null is an empty payload. Null
    ids and addresses leave out their header lines. Columns that are not named
    are ignored.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    records = pages.select(F.col(id_column).alias("record_id"), F.col(uri_column).alias("uri"), payload.alias("payload"),
                           base32_sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    known = resolve_revisits(records, smallest_revisit)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
                    _field("Content-Length", F.col("bytes")), F.lit(_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit(f"WARC/1.1{_END}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn(F.col("record_id"))), _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("uri")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        _field("WARC-Refers-To", _urn(F.col("refers_to"))), _field("WARC-Refers-To-Target-URI", F.col("refers_uri")),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        _field("Content-Length", F.octet_length("block")), F.lit(_END))
    (known.withColumn("block", block).select(F.concat(head, "block").alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := lines.readline().strip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.decode().lower()] = value.decode("utf-8", "replace").strip()
    return found


def _records(archive: io.BufferedIOBase, payloads: bool) -> Iterator[tuple]:
    """The records of one open archive, one at a time."""
    while (version := archive.readline()):
        if not version.strip():
            continue
        head = _headers(archive)
        block = io.BytesIO(archive.read(int(head["content-length"])))
        block.readline()
        http = _headers(block)
        payload = block.read()
        own = head["warc-type"] == "response"
        yield (head["warc-type"], head.get("warc-record-id"), head.get("warc-target-uri"), head.get("warc-refers-to"),
               b32encode(hashlib.sha1(payload).digest()).decode() if own else head["warc-payload-digest"].removeprefix("sha1:"),
               len(payload) if own else int(http["content-length"]), payload if own and payloads else None)


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``.

    A response's digest and size are taken from the payload as read; a revisit's
    from its headers. ``payloads=False`` leaves the payload column null.
    """
    names = [field.split()[0] for field in READ_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                held = 0
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    for record in _records(archive, payloads):
                        rows.append(record)
                        held += len(record[-1] or b"") + 500
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, READ_SCHEMA)
