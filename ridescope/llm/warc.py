"""Web pages in WARC archives: writing them, and putting segmented records together again.

A record whose content is too large for one piece is written as segments: the first one keeps the record's
type, the others are ``continuation`` records that name it as their origin. The reader groups the segments
by origin, puts them in order, verifies the total length that the last one states, and removes the chunked
transfer framing of the HTTP response inside.

A payload that an earlier page already has is written as a ``revisit`` record that refers to that page.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.files import NewFile
from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize, new_folder

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_BYTES = 8192

RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("problem", pa.string())])
RECORD_SQL = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
              "payload_bytes long, payload_digest string, problem string")
SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int64()), ("total_length", pa.int64()),
                     ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
SEGMENT_SQL = "origin string, number long, total_length long, headers map<string,string>, block binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes) -> bytes:
    """HTTP chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        piece = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(piece), piece, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def from_chunks(body: bytes) -> bytes:
    """The payload inside chunked framing; ValueError where the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        start = end + 2
        if size < 0 or body[start + size:start + size + 2] != b"\r\n":
            raise ValueError("a chunk has another length than stated")
        parts.append(body[start:start + size])
        at = start + size + 2


def one_record(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str,
                 segment_bytes: int) -> list[bytes]:
    """The records of one page: a revisit, a response, or a response in segments."""
    about = {"WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
             "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
             "WARC-Payload-Digest": f"sha1:{digest(payload)}",
             "Content-Type": "application/http; msgtype=response"}
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        return [one_record({"WARC-Type": "revisit", **about, "WARC-Profile": SAME_PAYLOAD,
                            "WARC-Refers-To": f"<urn:page:{refers_to}>"},
                           f"{head}Content-Length: {len(payload)}\r\n\r\n".encode())]
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + to_chunks(payload)
    if len(block) <= segment_bytes:
        return [one_record({"WARC-Type": "response", **about}, block)]
    pieces = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    records = [one_record({"WARC-Type": "response", **about, "WARC-Segment-Number": 1}, pieces[0])]
    for number, piece in enumerate(pieces[1:], 2):
        records.append(one_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:segment:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": about["WARC-Record-ID"], "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece))
    return records


def first_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Payloads that several pages share: ``sha1`` and ``first_id``, the smallest id among them."""
    return materialize(
        pages.where(F.octet_length("payload") >= min_bytes).groupBy(F.sha1("payload").alias("sha1"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, segment_bytes: int = 1 << 15,
                   file_bytes: int = 1 << 25) -> None:
    """Write every page as a record of an archive in ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A null html is an empty
    payload. Of the pages that share a payload of at least ``min_bytes``, the one with the smallest id holds
    it and the others refer to it. Each record is compressed on its own, so a reader can start at any of them.
    Archives take a new file above ``file_bytes``, counted before compression: that is what a task holds to read
    one. Rows that repeat a page id are written one by one; the reader returns them all. A null id is written as
    an empty one.
    """
    payloads = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    shared = first_pages(payloads, min_bytes)
    marked = (payloads.withColumn("sha1", F.sha1("payload")).join(broadcast_if_small(shared), "sha1", "left")
              .select(F.coalesce(F.col("page_id").cast("string"), F.lit("")), "url", "payload",
                      F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).cast("string")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        archive, number, size = None, 0, 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                for record in page_records(*row, date, segment_bytes):
                    if archive is None:
                        archive = NewFile(folder, f"pages-{TaskContext.get().partitionId():05d}-{number:04d}.warc.gz")
                    archive.write(gzip.compress(record, 1))
                    size += len(record)
                    if size >= file_bytes:
                        archive.close()
                        archive, number, size = None, number + 1, 0
        if archive is not None:
            archive.close()
            number += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([number], pa.int64())})

    marked.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def sound_members(archive: bytes) -> bytes:
    """The content of an archive's compressed members, of which there is one for each record; an error if one is damaged."""
    parts, at = [], 0
    while at < len(archive):
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            piece = archive[at:at + 4096]
            if not piece:
                raise EOFError("the last member is cut off")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
    return b"".join(parts)


def unpacked(archive: bytes) -> tuple[bytes, bool]:
    """An archive's bytes without compression, and whether it was sound; of a damaged one, what comes before that."""
    if archive[:2] != b"\x1f\x8b":
        return archive, True
    try:
        return sound_members(archive), True
    except (EOFError, zlib.error):
        parts = []
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as packed:
        try:
            while piece := packed.read1(1 << 16):
                parts.append(piece)
        except (OSError, EOFError, zlib.error):
            return b"".join(parts), False
    return b"".join(parts), True


def records_of(archive: bytes):
    """Headers (names in lower case), block and problem (or none) of every record in an archive's bytes.

    After a damaged stretch, reading goes on with the next record that begins behind a blank line. The stretch
    itself gives one entry, with the headers that can still be read.
    """
    (archive, sound), at = unpacked(archive), 0
    while at < len(archive):
        end = archive.find(b"\r\n\r\n", at)
        lines = archive[at:end if end >= 0 else None].decode("utf-8", "replace").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size, start = headers.get("content-length", ""), end + 4
        if not lines[0].startswith("WARC/"):
            problem, headers = f"no record begins at byte {at}", {}
        elif end < 0:
            problem = "the archive ends inside the headers"
        elif not (size.isascii() and size.isdigit()):
            problem = "the record does not state its length"
        elif start + int(size) > len(archive):
            problem = f"the record states {size} bytes, of which {len(archive) - start} are there"
        else:
            at = start + int(size) + 4
            yield headers, archive[start:at - 4], None
            continue
        yield headers, b"", problem
        following = archive.find(b"\r\n\r\nWARC/", at)
        at = following + 4 if following >= 0 else len(archive)
    if not sound:
        yield {}, b"", "the archive's compression is damaged or cut off"


def is_segment(headers: dict, problem: str | None) -> bool:
    """Whether a record is a sound part of a segmented one; damaged parts are reported on their own."""
    number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length", "0")
    return problem is None and number is not None and number.isdigit() and total.isdigit() and "warc-record-id" in headers


def decoded(headers: dict, block: bytes, problem: str | None = None) -> dict:
    """A reader's row for one whole record."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    row = {"record_id": headers.get("warc-record-id", "").strip("<>"), "record_type": headers.get("warc-type"),
           "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
           "payload_digest": stated, "problem": problem}
    if row["record_type"] == "revisit":
        size = fields.get(b"content-length", b"")
        return row | {"payload_bytes": int(size) if size.isdigit() else None}
    if problem is None and fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        try:
            body = from_chunks(body)
        except ValueError as error:
            problem = f"chunked framing: {error}"
    if problem is None and stated not in (None, found := digest(body)):
        problem = f"the payload's digest is {found}"
    if problem is not None:
        return row | {"problem": problem}
    return row | {"payload": body, "payload_bytes": len(body), "payload_digest": digest(body)}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, segmented ones put together.

    A record that is damaged keeps its row: it has no payload, and ``problem`` says why. A damaged archive gives
    the records around the damage. A revisit has the
    size and digest of the payload it refers to, and no payload of its own. Each file is read whole by one
    task, and each record must fit in a task's memory.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).select("content")

    def whole(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = [decoded(h, b, problem) for h, b, problem in records_of(content.as_py()) if not is_segment(h, problem)]
                yield from pa.Table.from_pylist(rows, RECORD).to_batches(1000)

    def segments(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = [{"origin": h.get("warc-segment-origin-id") or h["warc-record-id"],
                         "number": int(h["warc-segment-number"]), "headers": h, "block": b,
                         "total_length": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None}
                        for h, b, problem in records_of(content.as_py()) if is_segment(h, problem)]
                yield from pa.Table.from_pylist(rows, SEGMENT).to_batches(1000)

    parts = files.mapInArrow(segments, SEGMENT_SQL).repartition("origin").sortWithinPartitions("origin", "number")
    return files.mapInArrow(whole, RECORD_SQL).unionByName(parts.mapInArrow(reassemble, RECORD_SQL))


def reassemble(batches):
    """Whole records from segments that arrive sorted by origin and number."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda row: row["origin"]):
        headers, blocks, numbers, total = {}, [], [], None
        for row in group:
            if numbers and row["number"] == numbers[-1] and row["block"] == blocks[-1]:
                continue  # the same segment, archived twice
            numbers.append(row["number"])
            blocks.append(row["block"])
            headers = dict(row["headers"]) if row["number"] == 1 else headers or {"warc-record-id": row["origin"]}
            total = row["total_length"] if row["total_length"] is not None else total
        block, problem = b"".join(blocks), None
        if numbers != list(range(1, len(numbers) + 1)):
            problem = f"segments {numbers} are not complete"
        elif total != len(block):
            problem = f"the segments have {len(block)} bytes; the last one states {total}"
        yield pa.RecordBatch.from_pylist([decoded(headers, block, problem)], RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and describe each page from its record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1, base 32), ``record_type`` (response
    or revisit), ``refers_to`` (the page that holds a revisit's payload) and ``problem`` (null for sound
    records).
    """
    folder = new_folder(spark, "archives")
    # About half of usual pages are longer than one such segment.
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder, segment_bytes=2048)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")
