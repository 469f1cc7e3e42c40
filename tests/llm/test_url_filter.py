"""URL parts and rules against plain Python, and what trees learn against held-out URLs. All URLs are made up for the tests."""

from __future__ import annotations

import random
import re

from bomwise.llm.url_filter import RULES, filter_urls

PAGES = "page_id long, url string, host int, label string"


def plain_rule(url):
    match = re.match(r"(?s:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://A.NET", "http://A.Net/", "x://y://z.net/a", "http://example.net/en/x?q=1#f", "http://m.example.net/en",
            "http://notexample.com/de/1", "https://Example.com/de/1?a=b&c=d", "http://a.org/fr/", "http://b.org/frog", "http://org/fr/x#y", "http://É.org/fr/",
            "http://a.net:80/x", "http://a.net?x=/en/", "http://a.com\n/de/", "http://" + "a" * 50_000 + ".net/" + "b/" * 50_000]
    rows = [(k, url, 1, "x") for k, url in enumerate([*urls, urls[5]])] + [(None, "http://a.net/", None, None)]
    found = filter_urls(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in found), key=repr) == sorted(((k, *plain_rule(url)) for k, url, *_ in rows), key=repr)
    assert all(r.verdict == RULES[r.rule] for r in found if r.rule)
    assert {r.verdict for r in found} <= {"block", "allow"}


def test_trees_judge_held_out_urls(spark):
    rnd = random.Random(2)

    def url(host, bad):
        if bad:
            return f"http://{host}/{rnd.randrange(10**9)}/{rnd.randrange(10**9)}?id={rnd.randrange(10**6)}&s={rnd.randrange(10**6)}"
        return f"http://{host}/{rnd.choice(['news', 'about', 'story'])}/{rnd.choice(['today', 'city', 'weather'])}"

    rules = {"bad.test/": "block", "good.test/": "allow"}
    rows = [(k, url(rnd.choice(["bad.test", "w.bad.test"]) if k % 2 else "good.test", k % 2), 1, "") for k in range(400)]
    rows += [(1000 + k, url(f"h{k % 30}.example", k % 2), 1, "") for k in range(200)]
    found = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert sum((found[k].verdict == "block") == bool(k % 2) for k in range(1000, 1200)) >= 190
    assert all(found[k].judged_by == "trees" for k in range(1000, 1200))


def test_without_examples_of_both_verdicts(spark):
    rows = [(1, "http://a.net/", 1, ""), (2, "http://b.com/", 1, "")]
    assert {r.page_id: r.verdict for r in filter_urls(spark.createDataFrame(rows, PAGES)).collect()} == {1: "block", 2: "block"}
    assert [r.verdict for r in filter_urls(spark.createDataFrame(rows[1:], PAGES)).collect()] == ["allow"]
    assert filter_urls(spark.createDataFrame([], PAGES)).collect() == []
