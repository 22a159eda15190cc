"""The temporal URL filter on a small made-up list."""

from vaultkit.llm.url_filters import judge_captures


def test_entries_hold_at_fetch_time(spark):
    entries = spark.createDataFrame(
        [("Bad.example", "2024-01-10", True), ("bad.example", "2024-03-05", False), ("bad.example", "2024-03-05", None), ("bad.example", "2024-06-01", True),
         ("a.bad.example", "2024-02-01", True), (None, "2024-01-01", True), ("x.example", None, True)],
        "domain string, dated string, listed boolean").selectExpr("domain", "cast(dated as timestamp) dated", "listed")
    rows = [(1, "http://bad.example/x", "2024-01-09"), (2, "http://BAD.example:80/x", "2024-01-10"), (3, "https://u@w.bad.example", "2024-02-29"),
            (4, "http://bad.example", "2024-03-05"), (5, "http://bad.example", "2025-01-01"), (6, "http://a.bad.example/", "2024-02-02"),
            (6, "http://a.bad.example/", "2024-02-02"), (7, None, "2024-02-02"), (8, "http://bad.example", None), (9, "http://notbad.example", "2024-02-02")]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at string").selectExpr(
        "page_id", "url", "cast(fetched_at as timestamp) fetched_at", "'old' host")
    got = judge_captures(captures, entries)
    assert got.columns == [*captures.columns, "blocked_by"]
    assert sorted((r.page_id, r.blocked_by) for r in got.collect()) == [
        (1, None), (2, "bad.example"), (3, "bad.example"), (4, None), (5, "bad.example"), (6, "a.bad.example"), (6, "a.bad.example"), (7, None), (8, None), (9, None)]
    assert judge_captures(captures.limit(0), entries).count() == 0
    assert judge_captures(captures, entries.limit(0)).filter("blocked_by is not null").count() == 0
