"""The paged-API connector, offline: fetch functions here stand in for the web API."""

import json

import pytest

from vaultwright.sources.paged_api import FetchError, fetch_pages, follow_feed, incomplete_feeds

# Made-up feed pages.
PAGES = {
    "u/1": json.dumps({"info": {"next": "u/2"}, "results": [{"id": 1}]}),
    "u/2": json.dumps({"info": {"next": "u/3"}, "results": [{"id": 1}]}),
    "u/3": json.dumps({"info": {"next": ""}, "results": [{"id": 2}]}),
    "c/1": json.dumps({"info": {"next": "c/2"}, "results": []}),
    "c/2": json.dumps({"info": {"next": "c/1"}, "results": []}),
}


def serve(url, headers, timeout):
    return PAGES[url]


def flaky(failures):
    state = {"n": 0}

    def fetch(url, headers, timeout):
        state["n"] += 1
        if state["n"] <= failures:
            raise OSError("503 Service Unavailable")
        return PAGES[url]
    return fetch, state


def test_follows_cursors_and_keeps_duplicates():
    pages = list(follow_feed("u/1", serve, pause=0, backoff=0, sleep=lambda s: None))
    assert [p[2] for p in pages] == ["u/1", "u/2", "u/3"] and [p[1] for p in pages] == [1, 2, 3]


def test_four_failures_then_success():
    fetch, state = flaky(4)
    slept = []
    pages = list(follow_feed("u/3", fetch, pause=0, backoff=5, sleep=slept.append))
    assert len(pages) == 1 and state["n"] == 5 and slept.count(5) == 4


def test_five_failures_raise():
    fetch, state = flaky(5)
    with pytest.raises(FetchError):
        list(follow_feed("u/3", fetch, pause=0, backoff=0, sleep=lambda s: None))
    assert state["n"] == 5


def test_bad_json_is_not_retried():
    calls = []

    def fetch(url, headers, timeout):
        calls.append(url)
        return "<html>oops</html>"
    with pytest.raises(ValueError):
        list(follow_feed("x", fetch, pause=0, backoff=0, sleep=lambda s: None))
    assert calls == ["x"]
    landed = list(follow_feed("x", fetch, pause=0, backoff=0, sleep=lambda s: None, strict=False))
    assert len(landed) == 1


def test_cycle_guard():
    pages = list(follow_feed("c/1", serve, pause=0, backoff=0, sleep=lambda s: None))
    assert [p[2] for p in pages] == ["c/1", "c/2"]


def test_data_source_fetches_feeds_in_parallel(spark):
    df = fetch_pages(spark, ["u/1", "c/1"], fetch=serve, pause=0, backoff=0)
    got = sorted((r.feed, r.page_no) for r in df.collect())
    assert got == [("c/1", 1), ("c/1", 2), ("u/1", 1), ("u/1", 2), ("u/1", 3)]


def test_unreadable_middle_page_is_reported_and_the_feed_resumes(spark):
    # Made-up feed whose second page is always cut off; the third is a known start.
    bodies = dict(PAGES, **{"u/2": '{"info": {"next": "u/3"}, "resu'})
    df = fetch_pages(spark, {"u/1": [(3, "u/3"), (1, "u/1")]}, fetch=lambda url, headers, timeout: bodies[url],
                     pause=0, backoff=0, strict=False)
    rows = df.cache()
    assert [(r.page_no, r.error is None) for r in rows.orderBy("page_no").collect()] == [(1, True), (2, False), (3, True)]
    assert [(r.feed, r.page_no) for r in incomplete_feeds(rows).collect()] == [("u/1", 2)]


def test_unreadable_answers_are_retried_when_not_strict():
    answers = iter(["<html>busy</html>", '{"error": "busy"}', PAGES["u/3"]])
    pages = list(follow_feed("u/3", lambda *a: next(answers), pause=0, backoff=0, sleep=lambda s: None, strict=False))
    assert [(p[4], p[5]) for p in pages] == [(PAGES["u/3"], None)]
