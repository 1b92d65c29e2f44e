"""URL rules against a search through every rule; all URLs are made up."""

from __future__ import annotations

from strongroom.llm.url_filters import filter_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "", "block"),
         ("example.com", "/en/a", "allow"), (None, "/", "block")]
URLS = [None, "", "no scheme", "://", "http://", "http://com", "http://COM/x", "http://xcom/", "https://example.com/en/?q", "https://a.example.com/en/abc#x",
        "http://www.Example.com/en/a", "http://m.www.example.com/en/b", "http://net/es/1", "http://a.net/fr", "http://a?b/c", "a://b://c/d", "http://example.com./en/", "http://com.example/"]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, URLS[i % len(URLS)], "x") for i in range(2000)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got == {i: expected(URLS[i % len(URLS)]) for i in range(2000)}
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.rule for r in filter_urls(pages, rules.limit(0)).collect()} == {None}
