"""Archives give back what was written, however it was cut, and damage is seen."""

from __future__ import annotations

import hashlib

import pytest

from changeflow.llm import warc

PAGES = "page_id long, url string, payload binary, digest string"


def _pages(spark, rows):
    """Made-up captures (page_id, url, payload) beside a column with the name of one the operator uses."""
    return spark.createDataFrame([(*r, "clash") for r in rows], PAGES)


def _digest(payload: bytes) -> str:
    return "sha256:" + hashlib.sha256(payload).hexdigest()


@pytest.mark.parametrize("payload", [b"", b"a", b"WARC/1.1\r\n" * 3, b"x" * 999, b"0\r\n\r\nWARC/1.1", bytes(range(256)) * 4])
def test_chunks_come_apart_again(payload):
    sent = warc.chunked(payload, 100)
    assert warc.dechunked(sent) == payload
    assert b"WARC/1.1" not in sent
    assert warc.dechunked(sent[:-5]) is None or not payload


def test_archive_round_trip(spark, tmp_path):
    same, short = b"\xff\x00 long enough to be stored once " * 5, b"short"
    rows = [(1, "http://a/?q=\r\nWARC/1.1", b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 20), (2, None, None), (3, "http://c/é", same),
            (4, "http://d", same), (-5, "http://e", same), (None, "http://f", same), (6, "g", short), (7, "h", short), (8, "i", b"z" * 5000),
            (8, "again", b"z" * 5000), (8, "other", b"y" * 4000)]
    path = str(tmp_path / "archives")
    warc.write_archives(_pages(spark, rows).repartition(3), path, segment_bytes=700)
    read = warc.read_archives(spark, path).collect()
    assert all(r.intact for r in read)
    assert len(read) == len(rows)
    got = sorted((r.record_id.split(":")[2], r.record_type, r.payload_digest, None if r.payload is None else bytes(r.payload),
                  r.refers_to and r.refers_to.split(":")[2]) for r in read)

    def described(page_id, payload):
        if payload == same and page_id != -5:
            return "revisit", _digest(same), None, "-5"
        return "response", _digest(payload or b""), payload or b"", None

    assert got == sorted(("" if i is None else str(i), *described(i, p)) for i, _, p in rows)
    assert {r.url for r in read} == {"http://a/?q=%0D%0AWARC/1%2E1", None, "http://c/%C3%A9", "http://d", "http://e", "http://f", "g", "h", "i",
                                     "again", "other"}


def test_lost_and_damaged_segments_are_seen(spark, tmp_path):
    records = [r.decode("latin-1") for r in warc.page_records("<urn:a>", None, b"x" * 900, "d", None, "2024-01-01T00:00:00Z", 300)]
    assert len(records) == 4
    for name, left in (("whole", records[::-1]), ("gap", records[:1] + records[2:]), ("no_end", records[:-1]),
                       ("cut", [*records[:-1], records[-1][:-9]])):
        (tmp_path / name).mkdir()
        for i, record in enumerate(left):  # each segment in a file of its own
            (tmp_path / name / f"{i}.warc").write_text(record + "\r\n\r\n" * (name != "cut"), newline="")
        (read,) = warc.read_archives(spark, str(tmp_path / name)).collect()
        assert (read.intact, read.record_type) == (name == "whole", "response"), name
        assert (read.payload and bytes(read.payload)) == (b"x" * 900 if name == "whole" else None)


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    warc.write_archives(_pages(spark, []), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).collect() == []


def test_pages_are_described_as_read_back(spark, tmp_path):
    html = {1: "<p>made up</p>" * 9, 2: "<p>made up</p>" * 9, 3: None, 4: "", 5: "é" * 50}
    spark.createDataFrame([(i, "u", h) for i, h in html.items()], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    digest = {i: hashlib.sha256((h or "").encode()).hexdigest() for i, h in html.items()}
    got = warc.archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [
        (1, 126, digest[1], "response", None), (2, 126, digest[2], "revisit", 1), (3, 0, digest[3], "response", None),
        (4, 0, digest[4], "response", None), (5, 100, digest[5], "response", None)]
