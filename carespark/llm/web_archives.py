"""Web pages in WARC archives: writing them, and reading them with segments put together.

Archives are gzip files of WARC 1.1 records; version 1.0 can be read too.  A page is an HTTP response with
chunked transfer coding.  A long one is cut into segments: the first record
is the response, ``continuation`` records name it as their origin and are
numbered, and the last states the total length.  A page with the same payload
as another is a ``revisit`` record that points to it.

Reading splits the files at the records' version lines, so a task holds one
record at a time and not a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
ANY_VERSION = b"WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CLOSE = b"\r\n\r\n"
_PARSED = "record_id string, record_type string, origin_id string, refers_to string, url string, digest string, segment int, total long, block binary"
_PAGE = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer coding."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        length = int(body[at:line].split(b";")[0], 16)
        if not length:
            return b"".join(parts)
        if body[line + 2 + length : line + 4 + length] != b"\r\n":
            raise ValueError("a chunk doesn't end where its length says")
        parts.append(body[line + 2 : line + 2 + length])
        at = line + 4 + length


def _urn(page_id: int | None, row: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{row}>"


def _record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    """A record without the two line ends that close it."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return VERSION + head.encode() + block


def page_records(own: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> list[bytes]:
    """The records of the page with record id ``own``: one revisit, or a response and its continuations."""
    uri = re.sub(r"\s", lambda x: f"%{ord(x[0]):02X}", url) if url else own[1:-1]
    common = {"WARC_Date": date, "WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        return [_record("revisit", own, b"", WARC_Refers_To=refers_to, WARC_Profile=SAME_PAYLOAD, **common)]
    common["Content_Type"] = "application/http; msgtype=response"
    block = _HTTP_HEAD + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record("response", own, block, **common)]
    cuts = range(0, len(block), SEGMENT_BYTES)
    records = [_record("response", own, block[:SEGMENT_BYTES], WARC_Segment_Number=1, **common)]
    for number, at in enumerate(cuts[1:], 2):
        total = len(block) if at == cuts[-1] else None
        fields = {"WARC_Segment_Origin_ID": own, "WARC_Segment_Number": number, "WARC_Segment_Total_Length": total}
        fields |= {"WARC_Date": date, "WARC_Target_URI": uri}
        records.append(_record("continuation", f"{own[:-1]}:{number}>", block[at : at + SEGMENT_BYTES], **fields))
    return records


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write every row of (page_id, url, html) to gzip archives in a new folder.

    The payload is ``html`` in UTF-8, empty for null.  Of rows with equal
    payloads of ``revisit_bytes`` or more, the one of largest page_id is
    written whole and the others refer to it.  Record ids hold the page_id,
    nothing for null, and the row's number, so rows that share a page_id keep
    records of their own.  A page without url has its record id as its target.
    Other columns are ignored.  Rows are numbered by their place in the table,
    so ``pages`` should be a stored one, which reads the same each time.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.monotonically_increasing_id().alias("row"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("same"))
    latest = rows.groupBy("same").agg(F.max(F.struct("page_id", "row")).alias("latest"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                page_id, row, url, html, latest_id, latest_row = (column[at].as_py() for column in batch.columns)
                payload = html.encode()
                refers_to = _urn(latest_id, latest_row) if len(payload) >= revisit_bytes and latest_row != row else None
                written = page_records(_urn(page_id, row), url, payload, refers_to, date)
                yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], ["value"])

    found = rows.join(latest, "same").select("page_id", "row", "url", "html", "latest.*")
    found = found.toDF("page_id", "row", "url", "html", "latest_id", "latest_row").mapInArrow(records, "value binary")
    found.select(F.col("value").cast("string")).write.option("lineSep", _CLOSE.decode()).option("compression", "gzip").text(folder)


def _complete(record: bytes) -> bool:
    """Whether a record, given from the end of its version number on, is as long as it says."""
    head, found, rest = record.partition(_CLOSE)
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    if not found or not length:
        return False
    if len(rest) > int(length[1]) + len(_CLOSE):
        raise ValueError("a record is longer than it says")
    return len(rest) == int(length[1]) + len(_CLOSE)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(_CLOSE)
    lines = (line.partition(":") for line in head.decode().split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "origin_id": fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "digest": fields.get("warc-payload-digest"),
        "segment": int(number) if number else None,
        "total": int(total) if total else None,
        "block": rest[: -len(_CLOSE)],
    }


def _records(segmented: bool):
    """Parse pieces between version lines, joining those that a payload's own version line parted."""
    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in _PARSED.split(", "))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, file = None, None
        for batch in batches:
            rows, size = [], 0
            for piece, path in zip(batch["piece"], batch["file"].to_pylist()):
                piece = piece.as_py()
                if path != file:
                    if begun is not None:
                        raise ValueError(f"{file} ends within a record")
                    file = path  # what stands before the first version line is no record
                    if not piece:
                        continue
                begun = piece if begun is None else begun + ANY_VERSION + piece
                if _complete(begun):
                    record, begun = _parse(begun), None
                    if (record["segment"] is not None) == segmented:
                        rows.append(record)
                        size += len(record["block"])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)
        if begun is not None:
            raise ValueError(f"{file} ends within a record")

    return parse


def _page(record: dict, block: bytes) -> dict:
    payload = None
    if record["record_type"] == "response":
        head, _, body = block.partition(_CLOSE)
        payload = unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body
        if record["digest"] and record["digest"] != f"sha1:{payload_digest(payload)}":
            raise ValueError(f"the payload of {record['record_id']} doesn't have the digest that its record states")
    digest = (record["digest"] or "").removeprefix("sha1:") or None
    return {"payload_digest": digest, "payload": payload, **{k: record[k] for k in ("record_id", "record_type", "refers_to", "url")}}


_PAGE_SCHEMA = pa.schema([(n, pa.binary() if t == "binary" else pa.string()) for n, t in (x.split() for x in _PAGE.split(", "))])


def _whole_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([_page(record, record["block"]) for record in batch.to_pylist()], _PAGE_SCHEMA)


def _joined_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments in batch["segments"]:
            parts = segments.as_py()
            block = b"".join(part["block"] for part in parts)
            numbers = [part["segment"] for part in parts]
            if numbers != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
                raise ValueError(f"segments of {parts[0]['origin_id']} are missing or repeated: {numbers}")
            yield pa.RecordBatch.from_pylist([_page(parts[0], block)], _PAGE_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, record_type, refers_to, url, payload_digest, payload) of the pages in gzip archives.

    Segments are put together in order, wherever their records lie, and
    checked against the total length; payloads are freed of chunked coding
    and checked against their digest.  Damage is an error.  The payload of a
    revisit is null.
    """
    lines = spark.read.option("lineSep", ANY_VERSION.decode()).text(folder)
    pieces = lines.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"))
    whole = pieces.mapInArrow(_records(segmented=False), _PARSED).mapInArrow(_whole_pages, _PAGE)
    parts = pieces.mapInArrow(_records(segmented=True), _PARSED)
    of_record = F.struct("segment", "total", *[n for n in parts.columns if n not in ("segment", "total")])
    joined = parts.groupBy("origin_id").agg(F.array_sort(F.collect_list(of_record)).alias("segments"))
    return whole.unionByName(joined.select("segments").mapInArrow(_joined_pages, _PAGE))
