"""Rules, parts of addresses, and trees that learn what the rules decide."""

from __future__ import annotations

import os

from vitrine.llm import queries, urls
from vitrine.llm.queries import URL_RULES

# Made-up addresses with their host, path and deciding rule.
CASES = [
    (None, "", "", None),
    ("no scheme/x", "", "", None),
    ("http://A.Example.NET/en/1?q=://", "a.example.net", "/en/1", "example.net/en/"),
    ("http://example.net/de/1", "example.net", "/de/1", "net/"),
    ("http://badexample.com/de/1", "badexample.com", "/de/1", None),
    ("x://example.com/de/#a", "example.com", "/de/", "example.com/de/"),
    ("http://net?x", "net", "", None),
    ("http://net/", "net", "/", "net/"),
    ("http://É.org/fr/ü\n#x", "É.org", "/fr/ü\n", "org/fr/"),
    ("http://a.org/FR/", "a.org", "/FR/", None),
    ("://h/p://q", "h", "/p://q", None),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(CASES)], "page_id long, url string, host int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged(pages, URL_RULES, trees=2).collect()}
    said = dict(URL_RULES)
    for i, (_, host, path, rule) in enumerate(CASES):
        assert got[i][:3] == (host, path, rule)
        assert got[i][3] == said[rule] if rule else got[i][3] in ("allow", "block")


def test_trees_learn_lexical_signs(spark):
    # Made-up: blocked hosts are long and full of digits.
    rows = [(i, f"http://{'x' * 20 + str(i) * 5 if i % 2 else 'site'}.{'bad' if i % 2 else 'good'}/p/{i}") for i in range(200)]
    rows += [(1000 + i, f"http://{'x' * 20 + str(i) * 5 if i % 2 else 'site'}.new/p/{i}") for i in range(40)]
    found = urls.judged(spark.createDataFrame(rows, "page_id long, url string"), [("bad/", "block"), ("good/", "allow")]).filter("rule is null").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in found) >= 38


def test_without_labels_and_empty(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001/pages.parquet"))
    assert {r.verdict for r in urls.judged(pages, []).collect()} == {"allow"}
    assert urls.judged(pages.limit(0), URL_RULES).count() == 0
    assert queries.url_verdicts(spark, os.path.join(data_dir, "odd")).count() == spark.read.parquet(os.path.join(data_dir, "odd/pages.parquet")).count()
