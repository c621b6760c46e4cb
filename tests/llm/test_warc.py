import gzip
import os

import pytest

from ridescope.llm import warc
from ridescope.storage import new_folder

# Made-up pages: shared, empty, missing and large payloads, and one that looks like a record.
PAGES = [(1, "http://a.example/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "u\r\nWARC-Type: x", "ü" * 50_000),
         (6, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (7, "u", "<p>one</p>")]


@pytest.mark.parametrize("file_bytes", [1 << 25, 1000])
def test_archives_round_trip(spark, file_bytes):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string").repartition(2)
    folder = new_folder(spark, "test-archives")
    warc.write_archives(pages, folder, segment_bytes=4000, file_bytes=file_bytes)
    got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(PAGES) and all(r.problem is None for r in got.values())
    for page_id, _, html in PAGES:
        row, payload = got[f"urn:page:{page_id}"], (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "") == (html or ""))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.digest(payload))
        if first == page_id:
            assert row.record_type == "response" and bytes(row.payload) == payload and row.refers_to is None
        else:
            assert row.record_type == "revisit" and row.refers_to == f"urn:page:{first}"


def test_archives_take_less_room_than_their_pages(spark, scratch_dir):
    # Made-up pages, each in several segments.
    pages = spark.range(50).selectExpr("id AS page_id", "'u' AS url", "concat(id, repeat('<p>some words</p>', 1000)) AS html")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/archives", segment_bytes=4000, file_bytes=200_000)
    archives = [open(f"{scratch_dir}/archives/{name}", "rb").read() for name in os.listdir(f"{scratch_dir}/archives") if ".warc" in name]
    assert sum(map(len, archives)) < 50 * 17_000 / 4
    assert len(archives) >= 4 and max(len(warc.unpacked(archive)[0]) for archive in archives) < 210_000


def test_small_payloads_are_always_responses(spark):
    pages = spark.createDataFrame([(1, "u", "x"), (2, "u", "x"), (3, "u", "long enough"), (4, "u", "long enough")], "page_id long, url string, html string")
    folder = new_folder(spark, "test-archives")
    warc.write_archives(pages, folder, min_bytes=5)
    assert {r.record_id[-1]: r.record_type for r in warc.read_archives(spark, folder).collect()} == {
        "1": "response", "2": "response", "3": "response", "4": "revisit"}


def segments(payload, size=100):
    records = warc.page_records("9", "u", payload, None, "2024-01-01T00:00:00Z", size)
    return [{"origin": h.get("warc-segment-origin-id") or h["warc-record-id"], "number": int(h["warc-segment-number"]), "headers": h, "block": b,
             "total_length": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None}
            for record in records for h, b, _ in warc.records_of(record)]


def put_together(rows):
    import pyarrow as pa
    return [r for batch in warc.reassemble([pa.RecordBatch.from_pylist(rows, warc.SEGMENT)]) for r in batch.to_pylist()]


def test_damaged_segments_are_reported():
    rows = segments(bytes(range(256)) * 2)
    assert len(rows) > 4 and put_together(rows)[0]["payload"] == bytes(range(256)) * 2
    assert put_together([rows[0], *rows])[0]["problem"] is None  # a segment archived twice
    for damaged in (rows[:-1], rows[1:], rows[:2] + rows[3:]):
        row, = put_together(damaged)
        assert row["payload"] is None and row["problem"]


def test_chunked_framing():
    data = b"x" * 20_000
    assert warc.from_chunks(warc.to_chunks(data)) == data and warc.from_chunks(b"3;a=b\r\nabc\r\n0\r\n\r\n") == b"abc"
    for broken in (b"5\r\nabc\r\n0\r\n\r\n", b"zz\r\n", b"3\r\nabc\r\n"):
        with pytest.raises(ValueError):
            warc.from_chunks(broken)


def test_compressed_archives_are_read():
    records = [warc.one_record({"WARC-Type": "response", "WARC-Record-ID": f"<urn:{i}>"}, b"x" * i) for i in range(3)]
    assert [len(b) for _, b, _ in warc.records_of(b"".join(map(gzip.compress, records)))] == [0, 1, 2]


def test_damaged_archives_give_the_records_around_the_damage():
    first, second, third = (warc.one_record({"WARC-Type": "response", "WARC-Record-ID": f"<urn:{i}>"}, b"x" * 9) for i in range(3))

    def read(archive):
        return [(h.get("warc-record-id"), problem is None) for h, _, problem in warc.records_of(archive)]

    assert read(first + second.replace(b"Content-Length", b"Length") + third) == [("<urn:0>", True), ("<urn:1>", False), ("<urn:2>", True)]
    assert read(first + b"noise" + second + third) == [("<urn:0>", True), (None, False), ("<urn:2>", True)]
    assert read(first + second[:-8]) == [("<urn:0>", True), ("<urn:1>", False)]
    assert read(first + second[:20]) == [("<urn:0>", True), (None, False)]
    packed = gzip.compress(first) + gzip.compress(second)
    assert read(packed[:-3])[0] == ("<urn:0>", True) and read(packed[:-3])[-1] == (None, False)


def test_a_damaged_archive_does_not_end_the_job(spark, scratch_dir):
    sound = warc.one_record({"WARC-Type": "response", "WARC-Record-ID": "<urn:1>"}, b"HTTP/1.1 200 OK\r\n\r\nx")
    for name, content in (("a.warc", sound + sound[:30]), ("b.warc", b""), ("c.warc", sound)):
        with open(f"{scratch_dir}/{name}", "wb") as out:
            out.write(content)
    got = [(r.record_id, r.payload_bytes, r.problem is None) for r in warc.read_archives(spark, scratch_dir).collect()]
    assert sorted(got, key=str) == [("", None, False), ("urn:1", 1, True), ("urn:1", 1, True)]


def test_pages_of_the_test_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    holders = {}
    for page in pages:
        payload = (page.html or "").encode()
        holders[payload] = min(holders.get(payload, page.page_id), page.page_id)
    want = []
    for page in pages:
        payload = (page.html or "").encode()
        first = holders[payload] == page.page_id
        want.append((page.page_id, len(payload), warc.digest(payload), "response" if first else "revisit", None if first else holders[payload]))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in warc.archived_pages(spark, folder).collect())
