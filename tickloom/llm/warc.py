"""Web archives in WARC format: writing them, and reading back records that were cut into segments.

Files are plain text for Spark: it writes each record as a line that ends with
two line breaks, and reads records split at the version line.  A payload is
sent in chunks, and a chunk border is set inside any version line that a payload
itself contains, so that no record can be cut in the wrong place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.tokens import rows

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: Characters of payload in a chunk, and chunks in a record before it continues in another one.
CHUNK, SEGMENT_CHUNKS = 4096, 8
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
FIELDS = "record_id string, type string, refers_to string, origin string, segment int, total long, digest string, block binary"


def chunks(text: str) -> list[str]:
    """A payload in chunked transfer framing, one string per chunk, the closing empty chunk last."""
    parts = re.split(r"(?<=WARC/1\.1\r)(?=\n)", text)
    return [f"{len(c.encode()):x}\r\n{c}\r\n" for p in parts for at in range(0, len(p), CHUNK) if (c := p[at : at + CHUNK])] + ["0\r\n\r\n"]


def record(fields: dict[str, object], block: str) -> str:
    """A record without its version line's predecessor and its closing line breaks."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"{VERSION}{head}Content-Length: {len(block.encode())}\r\n\r\n{block}"


def page_records(page: int, url: str | None, html: str, digest: str, refers_to: int | None, row: int) -> Iterator[str]:
    """A page's response, cut into segments if long, or its revisit record; `row` tells repeated rows of a page apart."""
    name = f"urn:page:{page}/{row}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        more = {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(fields | more, f"{HTTP}Content-Length: {len(html.encode())}\r\n\r\n")
        return
    sent = chunks(html)
    blocks = ["".join(sent[at : at + SEGMENT_CHUNKS]) for at in range(0, len(sent), SEGMENT_CHUNKS)]
    blocks[0] = f"{HTTP}Transfer-Encoding: chunked\r\n\r\n{blocks[0]}"
    if len(blocks) == 1:
        yield record(fields, blocks[0])
        return
    yield record(fields | {"WARC-Segment-Number": 1}, blocks[0])
    for k, block in enumerate(blocks[1:], 2):
        last = sum(len(b.encode()) for b in blocks) if k == len(blocks) else None
        yield record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{k}>", "WARC-Date": fields["WARC-Date"], "WARC-Segment-Number": k,
            "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Total-Length": last,
        }, block)


def write(pages: DataFrame, path: str, revisit_bytes: int = 1000) -> None:
    """Write one record per row of page_id, url and html as gzipped WARC files under `path`.

    The payload is the html in UTF-8, null counting as empty.  Of pages with equal
    payloads of at least `revisit_bytes`, that with the largest page_id is a
    response and the others refer to it.  Repeated rows are records of their own; a
    null url becomes about:blank; other columns are left out.
    """
    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    read = read.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copied = read.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "page_id", "url", "html", "digest", "refers_to", "row"):
            yield pa.RecordBatch.from_arrays([pa.array([r for page in part for r in page_records(*page)], pa.string())], ["value"])

    records = read.join(copied.select("digest", "kept"), "digest", "left").select("page_id", "url", "html", "digest", refers_to, F.monotonically_increasing_id().alias("row")).mapInArrow(run, "value string")
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def parse(text: bytes) -> dict | None:
    """A record's fields and block from what follows its version line; None before the first record."""
    head, found, rest = text.partition(BREAK.encode())
    if not found:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n"))}
    length = int(fields["content-length"])
    if rest[length:] not in (b"", BREAK.encode()) or len(rest) < length:
        raise ValueError(f"{fields.get('warc-record-id')}: the block is not {length} bytes long")
    number = lambda name: int(fields[name]) if name in fields else None
    own = fields["warc-record-id"].strip("<>")
    return {
        "record_id": own, "type": fields["warc-type"], "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "origin": fields.get("warc-segment-origin-id", own).strip("<>"), "segment": number("warc-segment-number"), "total": number("warc-segment-total-length"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "block": rest[:length],
    }


def unchunk(body: bytes) -> bytes:
    """Undo chunked transfer framing; raises ValueError where a chunk is cut short."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where it should")
        out.append(body[end + 2 : at])
        at += 2


def payload(block: bytes) -> tuple[int, bytes]:
    """The payload's length as the HTTP header or the framing states it, and the payload (empty in a revisit record)."""
    head, _, body = block.partition(BREAK.encode())
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") == b"chunked":
        body = unchunk(body)
    return int(fields.get(b"content-length", len(body))), body


def read(spark: SparkSession, path: str) -> DataFrame:
    """Whole records from the WARC files under `path`: record_id, type, refers_to, digest, payload_bytes and payload.

    Segments are brought together by their origin's id and joined by number.  A
    missing segment, a wrong length or a broken chunk raises an error.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "value"):
            yield pa.RecordBatch.from_pylist([r for (text,) in part if (r := parse(text))], schema)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "record_id", "type", "refers_to", "digest", "segments"):
            out = []
            for name, kind, refers_to, digest, segments in part:
                total = segments[-1]["total"]
                block = b"".join(s["block"] for s in segments)
                if [s["segment"] for s in segments] not in ([None], [*range(1, len(segments) + 1)]) or (segments[0]["segment"] and total != len(block)):
                    raise ValueError(f"{name}: segments are missing or their length is not {total}")
                out.append((name, kind, refers_to, digest, *payload(block)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.string()] * 4, pa.int64(), pa.binary()))], ["record_id", "type", "refers_to", "digest", "payload_bytes", "payload"])

    records = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary").alias("value")).mapInArrow(split, FIELDS)
    segment = F.struct("segment", "total", "block")
    whole = records.where("segment is null").select("record_id", "type", "refers_to", "digest", F.array(segment).alias("segments"))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = records.where("segment is not null").groupBy("origin").agg(first("type"), first("refers_to"), first("digest"), F.sort_array(F.collect_list(segment)).alias("segments"))
    return whole.union(joined.select("origin", "type", "refers_to", "digest", "segments")).mapInArrow(decode, "record_id string, type string, refers_to string, digest string, payload_bytes long, payload binary")


def page_digests(records: DataFrame) -> DataFrame:
    """Per page: page_id, the payload's length and SHA-1, the record's type and the page it refers to."""
    page = lambda c: F.regexp_extract(c, r"\Aurn:page:(-?\d+)(?:/\d+)?\z", 1)
    digest = F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha1("payload"))
    return records.select(
        page("record_id").cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"),
        F.nullif(page("refers_to"), F.lit("")).cast("long").alias("refers_to"),
    )
