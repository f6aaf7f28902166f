"""Web archives without repeated payloads: writing, resolving revisits, and reading back.

Headers alone, without payloads, are brought together by payload digest. Of each group of equal
payloads one record stays a response; the others become revisit records that refer to it and
carry only their HTTP headers. The archives are written anew with fresh headers by Spark's text
writer: records are UTF-8 text, and the two line ends that close a WARC record part the rows.

An archive file is one gzip stream of WARC 1.1 records. Files stay about as large as a shuffle
partition, so a task can read one as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import paths
from caseflow.llm.tables import read_table, saved

LINE = "\r\n"
ARCHIVED_AT = "2024-01-01T00:00:00Z"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNPACKED_BYTES = 64 * 1024
BATCH_BYTES = 4 * 1024 * 1024
RECORD_FIELDS = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"


def payload_digest(payload: Column | str) -> Column:
    """SHA-1 in base 32, as WARC headers have it: four letters for every five hex digits."""
    digest = F.sha1(payload)
    letters = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Each different (``record_id``, ``payload_digest``), with ``refers_to`` for revisits.

    The record with the greatest id of equal payloads is the response, with a null
    ``refers_to``; payloads below ``least_bytes`` are all responses. A null id never is the
    response if its payload has another record.
    """
    known = headers.select("record_id", "payload_digest", "payload_bytes").distinct()
    responses = known.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("record_id").alias("response"))
    revisits = F.when(~F.col("record_id").eqNullSafe(F.col("response")), F.col("response"))
    return known.join(responses, "payload_digest", "left").select("record_id", "payload_digest", revisits.alias("refers_to"))


def _lines(**fields: Column | str) -> Column:
    """Header lines; a null value leaves out its line, and values keep to one line."""
    lines = [
        F.concat(F.lit(name.replace("_", "-") + ": "), F.regexp_replace(value, r"[\r\n]+", " ") if isinstance(value, Column) else F.lit(value))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE))


def _record_uri(number: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))


def records(pages: DataFrame) -> Column:
    """The text of a WARC record, without the line ends that close it."""
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK" + LINE), _lines(Content_Type="text/html; charset=utf-8", Content_Length=size), F.lit(LINE))
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    revisit = F.col("refers_to").isNotNull()
    headers = _lines(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=_record_uri(F.col("record_id")),
        WARC_Date=ARCHIVED_AT,
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("payload_digest")),
        WARC_Profile=F.when(revisit, IDENTICAL_PAYLOAD),
        WARC_Refers_To=F.when(revisit, _record_uri(F.col("refers_to"))),
        Content_Type="application/http; msgtype=response",
        Content_Length=F.octet_length(block).cast("string"),
    )
    return F.concat(F.lit("WARC/1.1" + LINE), headers, F.lit(LINE), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``record_id``, ``url``, ``payload``) to new archives in the folder ``path``.

    A null payload counts as empty, a null URL has no header line. Every row becomes a record;
    rows that repeat a record's id and payload are of its type.
    """
    bodies = pages.select("record_id", "url", F.coalesce("payload", F.lit("")).alias("payload")).withColumn("payload_digest", payload_digest("payload"))
    headers = saved(bodies.select("record_id", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes")), "headers")
    resolved = resolve_revisits(headers, least_bytes).select(
        F.struct("record_id").alias("id"), F.col("payload_digest").alias("digest"), "refers_to"
    )
    # A struct holding a null equals another one, so that records without an id are found too.
    typed = bodies.join(resolved, (F.struct("record_id") == F.col("id")) & (F.col("payload_digest") == F.col("digest")))
    typed.select(records(typed)).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one gzipped archive, in the order of ``RECORD_FIELDS``.

    The content is unpacked piece by piece. A response whose payload does not match its digest
    raises an error.
    """
    unpacker, waiting, at = zlib.decompressobj(31), b"", 0

    def take(size: int) -> bytes:
        nonlocal waiting
        parts = [waiting]
        length = len(waiting)
        while length < size and (more := unpack()):
            parts.append(more)
            length += len(more)
        waiting = b"".join(parts)
        if len(waiting) < size:
            raise ValueError("the archive ends within a record")
        taken, waiting = waiting[:size], waiting[size:]
        return taken

    def unpack() -> bytes:
        nonlocal at
        while at < len(content) or unpacker.unconsumed_tail:
            packed = unpacker.unconsumed_tail
            if not packed:
                packed, at = content[at:at + UNPACKED_BYTES], at + UNPACKED_BYTES
            if found := unpacker.decompress(packed, UNPACKED_BYTES):
                return found
        return b""

    while waiting or (waiting := unpack()):
        while (end := waiting.find(b"\r\n\r\n")) < 0:
            if not (more := unpack()):
                raise ValueError("the archive ends within a header")
            waiting += more
        header = _fields(take(end + 4))
        block = take(int(header["content-length"]) + 4)[:-4]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = header["warc-payload-digest"].removeprefix("sha1:")
        revisit = header["warc-type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {header['warc-record-id']} does not match its digest")
        yield (
            _number(header["warc-record-id"]), header.get("warc-target-uri"), header["warc-type"], _number(header.get("warc-refers-to", "")),
            digest, int(_fields(http)["content-length"]), None if revisit else payload.decode("utf-8"),
        )


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in header.decode("utf-8").split(LINE)[1:])
    return {name.lower(): value for name, _, value in lines if name}


def _number(uri: str) -> int | None:
    found = re.search(r"-?\d+", uri)
    return int(found[0]) if found else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path`` (see ``RECORD_FIELDS``); without ``payloads``, these are null."""
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()])))
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    size += len(rows[-1][-1] or "") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, RECORD_FIELDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the records read back."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    path = paths.new_run_dir(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
