"""Web archives: captured pages written as WARC records, and read back whole.

A capture's record holds an HTTP response whose body is sent in chunks.  A long
record is cut into segments: a first record and continuation records that name
its id, their number and, on the last one, the total length.  The reader groups
segments by the id of the first, joins them by number, checks the total length
and takes the chunks apart.  Captures with equal payloads are stored once; the
others are revisit records that refer to the first.

Archives are written and read by Spark's text source, so they may lie in any
store, and large ones are read in splits: records are told apart by their first
line.  A chunk ends within every "WARC/1.1" of a payload, so no written record
holds that line.  In an archive from elsewhere, a record with that line in its
payload is read as not intact.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.lookup import with_values
from changeflow.llm.staging import staged
from changeflow.sources.tables import work_root

VERSION = "WARC/1.1"
CHUNK_BYTES = 1 << 16
SEGMENT_BYTES = 1 << 20
# Shorter payloads are stored again each time.
LEAST_REVISIT_BYTES = 100
BATCH_BYTES = 1 << 24

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
                 "payload binary, intact boolean")
SEGMENT_SCHEMA = ("origin string, number int, total_length long, record_type string, url string, "
                  "payload_digest string, block binary, intact boolean")


# -- records -----------------------------------------------------------------------


def chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunks that never hold a record's first line."""
    marks = (m.start() + 5 for m in re.finditer(re.escape(VERSION.encode()), payload))
    cuts = sorted({*range(0, len(payload), chunk_bytes), *marks, len(payload)})
    return b"".join(b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in pairwise(cuts)) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes | None:
    """What :func:`chunked` (or a web server) sent, or None if it breaks off or is malformed."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        n, at = int(size, 16), end + 2
        if n == 0:
            return b"".join(parts)
        if body[at + n:at + n + 2] != b"\r\n":
            return None
        parts.append(body[at:at + n])
        at += n + 2
    return None


def http_body(block: bytes) -> bytes | None:
    """The body of an HTTP response, with chunked transfer framing removed; None if it is damaged."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def _record(fields: dict[str, object], block: bytes = b"") -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{VERSION}\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one capture: a revisit, or a response in as many segments as it needs."""
    uri = None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~").replace(VERSION, "WARC/1%2E1")
    common = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to,
                       "WARC-Profile": REVISIT_PROFILE, **common})
        return
    block = HTTP_HEAD + chunked(payload)
    first = {"WARC-Type": "response", "WARC-Record-ID": record_id, "Content-Type": "application/http; msgtype=response", **common}
    if len(block) <= segment_bytes:
        yield _record(first, block)
        return
    yield _record({**first, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), start=2):
        last = at + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}:{number}>",
                       "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None, "WARC-Date": date},
                      block[at:at + segment_bytes])


def parse_record(text: bytes) -> tuple[dict[str, str], bytes, bool]:
    """Fields by lower-case name, content block, and whether the block is as long as it says."""
    head, _, rest = text.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = fields.get("content-length", "")
    n = int(length) if re.fullmatch("[0-9]+", length) else len(rest) + 1
    return fields, rest[:n], len(rest) >= n


# -- writing -----------------------------------------------------------------------


def _in_batches(rows: Iterator[tuple], columns: list[str], size_of: int) -> Iterator[pd.DataFrame]:
    """``rows`` in frames of bounded size, counted by the bytes in the column number ``size_of``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"") + 200
        if size >= BATCH_BYTES:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns, dtype=object)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
                   least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write a record for each row (page_id, url, payload) as WARC files to the new folder ``path``.

    Of rows with equal payloads of at least ``least_revisit_bytes``, those with
    the smallest page_id are responses and the others revisit them.  A missing
    payload is empty, a missing url is left out, and a missing page_id is never
    the smallest unless all are missing.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeats = (pages.where(F.octet_length("payload") >= least_revisit_bytes)
               .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("captures"))
               .where("captures > 1"))

    def record_id(page: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))

    stored = F.col("first_id").isNull() | F.col("first_id").eqNullSafe(F.col("page_id"))
    captures = with_values(pages, ["digest"], repeats, "captures", "page_id").select(
        record_id("page_id").alias("record_id"), "url", F.when(stored, F.col("payload")).alias("payload"), "digest",
        F.when(~stored, record_id("first_id")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((record,) for batch in batches for r in batch.itertuples(index=False)
                for record in page_records(r.record_id, r.url, r.payload, r.digest, r.refers_to, date, segment_bytes))
        return _in_batches(rows, ["record"], 0)

    # Two line ends close a record.
    (captures.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").text(path))


# -- reading -----------------------------------------------------------------------


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for text in batch["value"]:
                fields, block, intact = parse_record(text)
                kind = fields.get("warc-type")
                payload = None if kind == "revisit" or not intact else http_body(block) if kind == "response" else block
                yield (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                       fields.get("warc-payload-digest"), payload, intact and (kind == "revisit" or payload is not None))

    return _in_batches(rows(), RECORD_SCHEMA.replace(",", "").split()[::2], 5)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def number(text: str | None) -> int | None:
        return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for text in batch["value"]:
                fields, block, intact = parse_record(text)
                yield (fields.get("warc-segment-origin-id") or fields.get("warc-record-id"), number(fields["warc-segment-number"]),
                       number(fields.get("warc-segment-total-length")), fields.get("warc-type"), fields.get("warc-target-uri"),
                       fields.get("warc-payload-digest"), block, intact)

    return _in_batches(rows(), SEGMENT_SCHEMA.replace(",", "").split()[::2], 6)


def _reassembled(segments: DataFrame) -> DataFrame:
    """Records from their segments; one with a gap, a damaged segment or another total length is not intact."""
    # Captures that repeat id and payload have the same segments, so one of each number is enough.
    numbered = segments.groupBy("origin", "number").agg(
        F.max("total_length").alias("total"), F.min("intact").alias("intact"), F.first("block").alias("block"),
        F.collect_list(F.when(F.col("number") == 1, F.struct("record_type", "url", "payload_digest"))).alias("firsts"))
    whole = numbered.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
        F.min("intact").alias("intact"), F.flatten(F.collect_list("firsts")).alias("firsts"))

    @F.pandas_udf("binary")
    def body(parts: pd.Series, total: pd.Series, intact: pd.Series) -> pd.Series:
        def joined(blocks, length, sound):
            data = b"".join(b["block"] for b in blocks)
            complete = [b["number"] for b in blocks] == list(range(1, len(blocks) + 1)) and len(data) == length
            return http_body(data) if sound and complete else None
        return pd.Series([joined(*row) for row in zip(parts, total, intact, strict=True)], dtype=object)

    return (whole.select("origin", body("parts", "total", "intact").alias("payload"), F.explode_outer("firsts").alias("first"))
            .select(F.col("origin").alias("record_id"), "first.record_type", "first.url", F.lit(None).cast("string").alias("refers_to"),
                    "first.payload_digest", "payload", F.col("payload").isNotNull().alias("intact")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files at ``path`` (plain or gzip), segments joined and chunks removed.

    Returns record_id, record_type, url, refers_to, payload_digest as stored,
    payload (NULL for revisits and damaged records) and intact.
    """
    texts = spark.read.option("lineSep", f"{VERSION}\r\n").text(path).where("value <> ''")
    head = F.lower(F.substring_index("value", "\r\n\r\n", 1))
    segment = F.concat(F.lit("\r\n"), head).contains("\r\nwarc-segment-number:")
    content = F.col("value").cast("binary").alias("value")
    whole = texts.where(~segment).select(content).mapInPandas(_whole_records, RECORD_SCHEMA)
    return whole.union(_reassembled(texts.where(segment).select(content).mapInPandas(_segments, SEGMENT_SCHEMA)))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe each capture as read back from the archives.

    A revisit's payload is that of the response it refers to, so its length is
    looked up there.
    """
    path = f"{work_root(spark)}/archives"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)

    def page(record_id: str):
        return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]*):", 1).try_cast("long")

    read = staged(read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_extract("payload_digest", "^sha256:(.*)$", 1)).alias("payload_digest")))
    revisits = read.where("record_type = 'revisit'").groupBy(F.col("refers_to").alias("_id")).agg(F.count(F.lit(1)).alias("revisits"))
    stored = read.where("record_type = 'response'").groupBy("record_id").agg(F.max("own_bytes").alias("stored_bytes"))
    known = revisits.join(stored, F.col("_id") == F.col("record_id")).select(F.col("_id").alias("refers_to"), "revisits", "stored_bytes")
    return with_values(read, ["refers_to"], known, "revisits", "record_id").select(
        page("record_id").alias("page_id"), F.coalesce("own_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", page("refers_to").alias("refers_to"))
