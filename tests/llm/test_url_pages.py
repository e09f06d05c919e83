"""Lists of single pages, in other spellings than the pages' URLs."""

from __future__ import annotations

from roamsettle.llm import url_filter


def test_listed_pages_and_spellings(spark):
    entries = ["https://Example.ORG/a/page.html#top", "example.org/a/", "WWW.Example.com/", "b.org/find?q=1", "b.org", "b.org/x?u=http://c.org/"]
    urls = {"http://example.org/a/page.html": 0, "http://EXAMPLE.org/a/page.html?x=1#y": 0, "http://example.org/a/Page.html": 1,
            "http://sub.example.org/a/page.html": 1, "https://www.example.com/z": 2, "http://b.org/find?q=1#z": 3,
            "http://b.org/find?q=2": None, "http://b.org/find": None, "http://b.org": 4, "http://b.org/x?u=http://c.org/": 5}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([(e, "block") for e in entries], "entry string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {i: (None, "allow") if e is None else (entries[e], "block") for i, e in enumerate(urls.values())}
