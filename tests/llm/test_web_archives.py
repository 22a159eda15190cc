import hashlib

import pytest

from vaultkit.llm.web_archives import archived_pages, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"

# A made-up page that holds what looks like a whole record.
FAKE = "before\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\nWARC/1.0\r\nafter"


@pytest.fixture
def pages(spark):
    long = "<p>é漢</p>" * 200
    rows = [(i, f"http://a.example/{i}", f"<html>{i}" + "x" * (i * 37 % 900), "p") for i in range(150)]
    rows += [(200, None, None, None), (201, "http://a b.example/\r\nX: y", "", "p"), (202, "u", "ends in lines\r\n\r\n", "p"), (203, "u", "WARC/1.1\r\n", "p")]
    rows += [(300 + i, "u", FAKE * (1 + 40 * (i % 2)), "p") for i in range(6)]
    rows += [(400 + i, "u", long, "p") for i in range(5)] + [(404, "u", long, "p"), (None, "u", long, "p"), (500, "u", "short", "p"), (501, "u", "short", "p")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def small_parts(spark):
    """Parts of files much smaller than a record, so that records and marks are cut anywhere."""
    names = {"spark.sql.files.maxPartitionBytes": "701b", "spark.sql.files.openCostInBytes": "0b", "spark.sql.files.minPartitionNum": "1"}
    before = {n: spark.conf.get(n, None) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.unset(n) if v is None else spark.conf.set(n, v)


def described(rows):
    """What the archives should say about each page."""
    found, texts = [], [(r["page_id"], (r["html"] or "").encode()) for r in rows]
    for page_id, data in texts:
        ids = [i for i, other in texts if other == data and i is not None]
        revisit = len(data) >= 1000 and ids and page_id != max(ids)
        found.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", max(ids) if revisit else None))
    return sorted(found, key=str)


def test_pages_come_back(pages):
    assert sorted((tuple(r) for r in archived_pages(pages).collect()), key=str) == described(pages.collect())


def test_records_are_found_from_any_place(spark, pages, small_parts, tmp_path):
    rows = pages.collect()
    write_archives(pages.coalesce(2), f"{tmp_path}/archive", least_revisit=10**9)
    found = read_archives(spark, f"{tmp_path}/archive").collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in found) == sorted(
        (f"<urn:page:{'' if r['page_id'] is None else r['page_id']}>", (r["html"] or "").encode()) for r in rows)


def test_nothing_behind_a_damaged_record(spark, tmp_path):
    record = lambda name, size, text: f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\nContent-Length: {size}\r\n\r\n{text}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes((record("a1", 3, "abc") + record("a2", 2, "damaged") + record("a3", 1, "x")).encode())
    (tmp_path / "b.warc").write_bytes((record("b1", 3, "abc") + record("b2", 99, "cut off")).encode())
    (tmp_path / "c.warc").write_bytes(("no archive\r\n\r\n" + record("c1", 3, "abc")).encode())
    found = read_archives(spark, str(tmp_path)).collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in found) == [("a1", b"abc"), ("a2", b"da"), ("b1", b"abc")]


def test_no_pages(spark):
    assert archived_pages(spark.createDataFrame([], SCHEMA)).collect() == []
