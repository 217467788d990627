"""WARC archives of web pages: writing, and reading with segment reassembly.

``write_archives`` stores one WARC 1.1 record per page. A payload that several pages
share is stored once, under the smallest page id; the other pages become revisit records
that refer to it. HTTP bodies use chunked transfer encoding, and a block longer than
``segment_bytes`` is split over continuation records.

``read_archives`` turns archives back into pages: continuation records are grouped by
their origin id, ordered by segment number, checked against the declared total length,
and the chunked body is decoded. Only segmented records are shuffled.

Archives of WARC 1.0 and 1.1 can be read, also those of other writers; records other than
responses and revisits are passed over. Spark's text source splits archives at the record
marker, so large plain files are read in parallel; a compressed one is read by one task. The
writer ends an HTTP chunk inside any marker that a page itself contains, which keeps the
marker out of every block.
"""

from __future__ import annotations

import base64
import hashlib
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import Batches, batch_of, map_batches, text_bytes

# Starts every record, followed by the minor version and the end of the line.
MARKER = b"WARC/1."
VERSION = MARKER + b"1\r\n"
RECORD_END = "\r\n\r\n"
CHUNK_BYTES = 64 * 1024
SEGMENT_BYTES = 1024 * 1024

PAGE = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string, complete boolean"
)
SEGMENT = "origin string, segment int, total bigint, head binary, block binary"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the form archives label payloads with."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """body in chunked transfer encoding, with no record marker left whole."""
    out, start = [], 0
    while start < len(body):
        end = min(start + size, len(body))
        marker = body.find(MARKER, start, end + len(MARKER))
        if marker >= 0:
            end = min(end, marker + 4)
        out += [b"%x\r\n" % (end - start), body[start:end], b"\r\n"]
        start = end
    return b"".join([*out, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """Decode chunked transfer encoding; None when the framing is broken."""
    out, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        if line_end < 0:
            return None
        try:
            size = int(body[at:line_end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        at = line_end + 2 + size
        if body[at : at + 2] != b"\r\n":
            return None
        out.append(body[line_end + 2 : at])
        at += 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return VERSION + f"{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _records(row: dict, date: str, segment_bytes: int) -> list[bytes]:
    """The records of one page: one, or an origin record and its continuations."""
    payload = row["payload"]
    digest = digest_of(payload)
    page, copy = "" if row["page_id"] is None else row["page_id"], f":{row['copy']}" if row["copy"] else ""
    record_id = f"<urn:page:{page}:{digest}{copy}>"
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    fields = [
        ("WARC-Type", "response" if row["first"] is None else "revisit"),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if row["first"] is not None:
        fields += [
            ("WARC-Refers-To", f"<urn:page:{row['first']}:{digest}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
        return [_record(fields, f"{http}Content-Length: {len(payload)}\r\n\r\n".encode())]
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    # A cut inside the record marker is harmless; a cut never creates one.
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    records = [_record([*fields, ("WARC-Segment-Number", 1)], parts[0])]
    for number, part in enumerate(parts[1:], 2):
        last = len(block) if number == len(parts) else None
        records.append(_record([
            ("WARC-Type", "continuation"),
            ("WARC-Record-ID", f"{record_id[:-1]}:{number}>"),
            ("WARC-Date", date),
            ("WARC-Segment-Origin-ID", record_id),
            ("WARC-Segment-Number", number),
            ("WARC-Segment-Total-Length", last),
        ], part))
    return records


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write pages (page_id, url, html) as gzip-compressed WARC files under path.

    A null html is an empty payload. Rows that repeat the smallest page id of a payload
    are all stored in full. A page without an id refers to the payload's smallest id, and
    is stored in full where no page has one.
    """
    pages = pages.select("page_id", "url", text_bytes("html").alias("payload")).withColumn(
        "sha", F.sha1("payload")
    )
    ids = pages.groupBy("page_id", "sha").agg(F.count(F.lit(1)).alias("n"))
    firsts = ids.groupBy("sha").agg(F.min("page_id").alias("first"))
    # Ids alone meet on the payload's hash, which copies may skew; pages join on their id.
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    r = ids.join(firsts, "sha").where(revisit | (F.col("n") > 1)).select(
        F.col("page_id").alias("r_page"), F.col("sha").alias("r_sha"), F.when(revisit, F.col("first")).alias("first"), "n"
    )
    tagged = pages.join(r, F.col("page_id").eqNullSafe(F.col("r_page")) & (F.col("sha") == F.col("r_sha")), "left")
    # Rows equal in id and payload are numbered, so that no two records share an id.
    copy = F.row_number().over(Window.partitionBy("page_id", "sha").orderBy("url")) - 1
    repeated = tagged.where("n > 1").withColumn("copy", copy)
    tagged = (
        tagged.where("n is null or n = 1").withColumn("copy", F.lit(0)).unionByName(repeated)
        .select("page_id", "url", "payload", "first", "copy")
    )

    def build(batches: Batches) -> Batches:
        for batch in batches:
            # Row by row: the records of one page at a time are held as Python objects.
            for i in range(0, batch.num_rows, 64):
                rows = batch.slice(i, 64).to_pylist()
                yield batch_of(record=pa.array(
                    [r for row in rows for r in _records(row, date, segment_bytes)], pa.binary()
                ))

    (
        map_batches(tagged, build, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
    )


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n"))
    return {k.decode().lower(): v.strip().decode("utf-8", "replace") for k, _, v in pairs if k}


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").split(":")[2:3]
    return int(number[0]) if number and number[0].lstrip("-").isdigit() else None


def _page(head: bytes, block: bytes | None) -> dict:
    """One page from a record's header and its whole block (None: segments missing)."""
    fields = _fields(head)
    revisit = fields.get("warc-type") == "revisit"
    payload, length = None, None
    if block is not None:
        http, _, body = block.partition(b"\r\n\r\n")
        sent = _fields(http.partition(b"\r\n")[2])
        if revisit:
            length = int(sent.get("content-length", 0))
        else:
            payload = dechunked(body) if sent.get("transfer-encoding") == "chunked" else body
            length = None if payload is None else len(payload)
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = digest_of(payload) if payload is not None else declared
    return {
        "record_id": fields.get("warc-record-id"),
        "page_id": _page_number(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _page_number(fields.get("warc-refers-to")),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "complete": length is not None and digest == (declared or digest),
    }


def _block(value: bytes, head_end: int, length: int) -> bytes | None:
    block = value[head_end + 4 : head_end + 4 + length]
    return block if len(block) == length else None


_PAGE_ARROW = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("complete", pa.bool_()),
])


def _whole_records(batches: Batches) -> Batches:
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            pages = []
            for value in batch.column(0).slice(i, 64).to_pylist():
                head_end = value.find(b"\r\n\r\n")
                head = value[:head_end]
                length = int(_fields(head).get("content-length", 0))
                pages.append(_page(head, _block(value, head_end, length)))
            yield pa.RecordBatch.from_pylist(pages, schema=_PAGE_ARROW)


def _segments(batches: Batches) -> Batches:
    for batch in batches:
        for value in batch.column(0).to_pylist():
            head_end = value.find(b"\r\n\r\n")
            head = value[:head_end]
            fields = _fields(head)
            number = int(fields["warc-segment-number"])
            total = fields.get("warc-segment-total-length")
            yield batch_of(
                origin=[fields.get("warc-segment-origin-id", fields["warc-record-id"])],
                segment=pa.array([number], pa.int32()),
                total=pa.array([None if total is None else int(total)], pa.int64()),
                head=pa.array([head if number == 1 else None], pa.binary()),
                block=pa.array([_block(value, head_end, int(fields["content-length"]))], pa.binary()),
            )


def _reassembled(batches: Batches) -> Batches:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            parts = row["parts"]
            numbers = [p["segment"] for p in parts]
            blocks = [p["block"] for p in parts]
            whole = numbers == list(range(1, len(parts) + 1)) and None not in blocks
            whole = whole and sum(map(len, blocks)) == row["total"]
            page = _page(row["head"] or b"", b"".join(blocks) if whole else None)
            page["record_id"] = row["origin"]
            page["page_id"] = _page_number(row["origin"])
            yield pa.RecordBatch.from_pylist([page], schema=_PAGE_ARROW)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages stored in the archives under path, one row per response or revisit.

    A page whose segments are missing, repeated or of the wrong total length has a null
    payload and length and ``complete`` false, as has one with broken chunk framing.
    """
    values = (
        spark.read.option("lineSep", MARKER.decode()).text(path).where(F.length("value") > 0)
        .select(F.expr("substring(value, locate('\n', value) + 1)").alias("value"))
    )
    segmented = F.substring_index("value", RECORD_END, 1).contains("\r\nWARC-Segment-Number:")
    raw = F.col("value").cast("binary").alias("value")
    whole = map_batches(values.where(~segmented).select(raw), _whole_records, PAGE)
    groups = (
        map_batches(values.where(segmented).select(raw), _segments, SEGMENT)
        .groupBy("origin")
        .agg(
            F.max("total").alias("total"),
            F.max("head").alias("head"),
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        )
    )
    return whole.unionByName(map_batches(groups, _reassembled, PAGE)).where(F.col("record_type").isin("response", "revisit"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages table in the shared work folder, and list what the archives hold."""
    from ledgerflow.session import work_path

    path = work_path(spark, "web-archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
