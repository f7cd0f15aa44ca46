"""The address filter: parts and rules against plain Python, and the trees on held-out addresses."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnwise.llm.url_filter import Rule, add_features, fit_url_filter, judge_pages

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"), Rule("block", "net", "/es/")]
URLS = [
    "https://WWW.Shop.com/en/1", "http://a.shop.com/en/2?x=1&y=2#top", "http://a.shop.com/EN/2", "https://noshop.com/en/", "https://shop.com", "https://shop.com?/en/", "ftp://b.net/es/a://b/",
    "b.net/es/", "://net/es/", "https://É.net/es/\n?", "https://xnet/es/", "", None, "https://b.org/en/1", "https://b.org/en/1",
]


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    return host, rest[cut:].split("?")[0].split("#")[0]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "z", 1) for i, u in enumerate(URLS)], "id long, url string, host string, length int").repartition(3)
    found = judge_pages(pages, RULES)
    assert found.columns == ["id", "url", "length", "host", "path", "rule", "verdict"]
    rows = {r.id: r for r in found.collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = parts(url)
        fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, best and best.host + best.path)
        assert rows[i].verdict == best.verdict if best else rows[i].verdict in ("allow", "block")


def test_features(spark):
    row = add_features(spark.createDataFrame([("http://a.b/c/d1?x=1&y=2#z&w",)], "url string")).first()
    assert (row.length, row.depth, row.parameters, row.suffix, row.folder) == (27, 2, 2, "b", "c")
    assert row.digits == pytest.approx(3 / 27)
    text = "http://a.b/c/d1?x=1&y=2#z&w"
    from math import log2

    assert row.entropy == pytest.approx(-sum(text.count(c) / 27 * log2(text.count(c) / 27) for c in set(text)))


def test_trees_judge_held_out_addresses(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        bad = rng.random() < 0.4
        tail = "".join(rng.choice("0123456789" if bad else "abcdefghij") for _ in range(rng.randrange(6, 14)))
        rows.append((i, f"https://{rng.choice('abc')}.{rng.choice(['org', 'com'])}/{rng.choice(['x', 'y'])}/{tail}", int(bad)))
    made = spark.createDataFrame(rows, "id int, url string, blocked int")
    judged = fit_url_filter(made.where("id % 3 > 0")).verdicts(made.where("id % 3 = 0"))
    assert judged.where((F.col("verdict") == "block") == (F.col("blocked") == 1)).count() >= 980


@pytest.mark.parametrize("labels, verdict", [([], "allow"), ([0, 0], "allow"), ([1, None], "block")])
def test_without_different_labels(spark, labels, verdict):
    known = spark.createDataFrame([("http://a.b/", x) for x in labels], "url string, blocked int")
    rows = spark.createDataFrame([("http://c.d/",), (None,)], "url string")
    assert {r.verdict for r in fit_url_filter(known).verdicts(rows).collect()} == {verdict}
    assert judge_pages(rows.where("url = ''"), RULES).count() == 0
