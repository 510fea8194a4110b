"""Url rules: parsing, precedence of given rules, and mined rules held against a plain count."""

from __future__ import annotations

import random
from itertools import combinations

from loglens.llm.url_filter import judge_urls, labelled_by_rules, mine_url_rules

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
URLS = {
    "https://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "http://x.net": ("x.net", "", None, "allow"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://example.com/de/3": ("example.com", "/de/3", "example.com/de/", "block"),
    "ftp://q.org/fr/#a://b": ("q.org", "/fr/", "org/fr/", "allow"),
    "http://h.org?q=/fr/": ("h.org", "", None, "allow"),
    "no scheme.net/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_given_rules_and_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*URLS, None])], "page_id long, url string, rule string")
    none = mine_url_rules(pages.selectExpr("url", "true AS bad").limit(0))
    rows = judge_urls(pages, none, BLOCK, ALLOW).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url]
    assert judge_urls(pages.limit(0), none, BLOCK, ALLOW).collect() == []


def test_mined_rules_equal_plain_counts(spark):
    rng = random.Random(1)
    words = ["cheap", "pills", "news", "blog", "en", "shop"]
    urls = [(f"http://{rng.choice(words)}-{rng.choice(words)}.test/{rng.choice(words)}/{rng.choice(words)}", None) for _ in range(400)]
    urls = [(u, "cheap" in u and "pills" in u and rng.random() < 0.95) for u, _ in urls] + [(None, True), ("http://a.test/", None)]
    labelled = spark.createDataFrame(urls, "url string, bad boolean")
    mined = mine_url_rules(labelled, 0.01, 0.8, min_examples=3)

    def tokens(url):
        host, _, path = url.partition("://")[2].partition("/")
        return {f"host:{w}" for w in host.replace("-", ".").split(".")} | {f"path:{w}" for w in path.split("/") if w}

    known = [(tokens(u), b) for u, b in urls if u and b is not None]
    want = {}
    for combo in {c for t, _ in known for n in range(1, len(t) + 1) for c in combinations(sorted(t), n)}:
        fits = [b for t, b in known if set(combo) <= t]
        if sum(fits) >= 0.01 * len(known) and sum(fits) / len(fits) >= 0.8:
            want[combo] = round(sum(fits) / len(fits), 9)
    assert want and {tuple(sorted(r.tokens)): round(r.confidence, 9) for r in mined.collect()} == want
    judged = judge_urls(labelled, mined, [], []).where("url IS NOT NULL").collect()
    for r in judged:
        assert (r.verdict == "block") == any(set(c) <= tokens(r.url) for c in want)


def test_rules_learned_from_judged_urls_hold_on_hidden_ones(spark):
    rng = random.Random(2)
    sites = ["example.net", "example.com", "example.org", "other.net"]
    urls = [f"http://{rng.choice('abc')}.{rng.choice(sites)}/{rng.choice(['en', 'de', 'fr', 'es'])}/{rng.randrange(1000)}" for _ in range(2000)]
    shown, hidden = (spark.createDataFrame([(u,) for u in part], "url string") for part in (urls[:1000], urls[1000:]))
    mined = mine_url_rules(labelled_by_rules(shown, BLOCK, ALLOW), 0.01, 0.95)
    # Both blocking rules cover German pages; Spanish ones are known from one rule alone.
    assert ["path:de"] in [r.tokens for r in mined.collect()]
    assert not [r for r in mined.collect() if "path:de" not in r.tokens]
    truth = {r.url: r.bad for r in labelled_by_rules(hidden, BLOCK, ALLOW).collect()}
    judged = judge_urls(hidden, mined, [], []).collect()
    blocked = [r for r in judged if r.verdict == "block"]
    known = [truth[r.url] for r in blocked if r.url in truth]
    assert len(known) > 100 and sum(known) / len(known) > 0.95
    assert {r.url.split("/")[3] for r in blocked if r.url not in truth} == {"de"}
