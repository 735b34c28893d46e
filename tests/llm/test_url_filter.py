"""Url rules against a plain version, and the trees on urls with a clear lexical pattern."""

import re

from zonalytics.llm.url_filter import RULES, apply_rules, judge_urls, split_urls, suffix_rates

# Made up for the test: hosts, paths and broken urls.
URLS = [
    None,
    "",
    "no-scheme.com/en/",
    "http://EXAMPLE.com/en/a?x=http://b.net/fr/",
    "https://www.example.com/en/",
    "http://a.b.example.com/en/1#f",
    "http://notexample.com/en/1",
    "http://x.net/es/1",
    "http://net/fr/",
    "http://x.net?/fr/",
    "http://com",
    "http://com/\n/x",
    "ftp://ünï.org/É/",
    "http://x.org/" + "a/" * 40_000,
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(h + p, a) for a, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *max(fits, key=lambda x: len(x[0]), default=(None, None))


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    for r in judge_urls(pages).collect():
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages.where("page_id < 3")).collect()} == {"allow"}


def test_trees_learn_a_pattern(spark):
    good = [(i, f"http://a.com/page/{i}") for i in range(200)]
    bad = [(i, f"http://b.net/fr/{i}?a={i}&b={i}&c=1&d=2") for i in range(200, 400)]
    new = [(1000 + i, f"http://c{i}.org/p{i}") for i in range(20)] + [(2000 + i, f"http://c{i}.org/fr/{i}?a=1{i}&b=2&c=1&d=2") for i in range(20)]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(good + bad + new, "page_id long, url string")).collect()}
    right = sum(got[p] == ("block" if p >= 2000 else "allow") for p, _ in new)
    assert right >= 36


def test_every_suffix_is_counted_on_all_decided_urls(spark):
    rules = [("block" if k % 2 else "allow", f"s{k}", "/") for k in range(20)]
    urls = [(i, f"http://h{i}.s{i % 21}/") for i in range(21 * 1200)]
    urls = apply_rules(split_urls(spark.createDataFrame(urls, "page_id long, url string")), rules)
    assert {tuple(r) for r in suffix_rates(urls).collect()} == {(f"s{k}", (1201 if k % 2 else 1) / 1202) for k in range(20)}
