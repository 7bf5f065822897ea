"""URL rules against trying every rule on every URL."""

import re

from tidyseries.llm.url_filter import UrlRule, host_rule, judge_urls, word_rule

RULES = [host_rule("block", "net/"), host_rule("allow", "example.net/en/"), host_rule("block", "example.com/de/"),
         host_rule("allow", "org/fr/"), host_rule("block", "example.org/in"), word_rule("block", "casino")]

# host, path, rule, verdict
URLS = {
    "https://a.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/english": ("example.net", "/english", "net/", "block"),
    "http://notexample.net": ("notexample.net", "", None, "allow"),
    "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "http://m.example.com/de/x": ("m.example.com", "/de/x", "example.com/de/", "block"),
    "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "x://w.org/fr/casino": ("w.org", "/fr/casino", "org/fr/", "allow"),
    "http://example.org/index": ("example.org", "/index", "example.org/in", "block"),
    "http://best-CASINO.com/": ("best-casino.com", "/", "*casino*", "block"),
    "http://casinos.com/?u=http://a.net/": ("casinos.com", "/", None, "allow"),
    "http://a.com?x=/de/": ("a.com", "", None, "allow"),
    "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    "://": ("", "", None, "allow"), "http://x.net/\n/z": ("x.net", "/\n/z", "net/", "block"),
}


def test_every_url_gets_the_longest_rule(spark):
    rows = [(i, url, 1, "x") for i, url in enumerate([*URLS, *URLS])]
    pages = spark.createDataFrame(rows, "page_id long, url string, token int, rule string")
    out = judge_urls(pages, RULES).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url], r.url
        if r.rule is None:
            assert not any(re.search(x.pattern, r.host + r.path) for x in RULES)


def test_no_pages_and_no_rules(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
    assert judge_urls(spark.createDataFrame([("http://a.net/",)], "url string"), []).first().verdict == "allow"


def test_rules_without_tokens_reach_every_url(spark):
    urls = ["http://a.com", "http://a.com/x", "http://a.com/x/", "http://a.net/", None]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    out = {r.url: r.verdict for r in judge_urls(pages, [UrlRule("com", "com", "block")]).collect()}
    assert out == {url: "block" if url and "com" in url else "allow" for url in urls}
