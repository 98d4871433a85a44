"""Captures judged by dated list entries. Hosts and entries are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from tidemark.llm import url_filter


def day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_entries_count_while_in_force(spark):
    entries = spark.createDataFrame(
        [("bad.example", "spam", True, day(5)), ("bad.example", "spam", False, day(10)), ("BAD.example ", "bets", True, day(8)),
         ("x.bad.example", "spam", True, day(12)), (None, "spam", True, day(1)), ("ok.example", "spam", None, day(1)),
         ("bad.example", "spam", True, day(5))],
        "domain string, category string, listed boolean, since timestamp",
    )
    captures = spark.createDataFrame(
        [(1, "http://bad.example/a", day(4), 0), (2, "https://www.BAD.example:80/a", day(5), 0), (3, "//u@bad.example./", day(9), 0),
         (4, "http://bad.example", day(10), 0), (5, "http://x.bad.example/?q", day(13), 0), (6, "http://notbad.example/", day(9), 0),
         (7, None, day(9), 0), (8, "http://bad.example/", None, 0), (9, "http://ok.example/", day(9), 0), (None, "bad.example", day(9), 0)],
        "page_id long, url string, fetched_at timestamp, salt int",
    )
    rows = {r.page_id: r.categories for r in url_filter.judge_captures(captures, entries).collect()}
    assert rows == {1: [], 2: ["spam"], 3: ["bets", "spam"], 4: ["bets"], 5: ["bets", "spam"], 6: [], 7: [], 8: [], 9: [], None: []}
    assert url_filter.judge_captures(captures, entries.limit(0)).where("blocked").count() == 0
    assert url_filter.judge_captures(captures.limit(0), entries).count() == 0
