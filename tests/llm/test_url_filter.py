"""URL rules case by case, and what the trees learn."""

import pytest

from reelrank.llm.url_filter import judge_urls, train_url_model

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SCHEMA = "page_id long, url string, features string, prediction string, label string, seen int"
CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, None),
    ("http://planet/x", "planet", "/x", None, None),
    ("https://EXAMPLE.net/en/a?b#c", "example.net", "/en/a", "example.net/en/", "allow"),
    ("https://www.example.net/EN/a", "www.example.net", "/EN/a", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://de.example.com/de/?q", "de.example.com", "/de/", "example.com/de/", "block"),
    ("//example.com/de/", "", "", None, None),
    ("http://x.org/fr/://y.net/", "x.org", "/fr/://y.net/", "org/fr/", "allow"),
    ("http://x.org?u=/fr/", "x.org", "", None, None),
    ("", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None),
    ("http://a.net/" + "p" * 100_000, "a.net", "/" + "p" * 100_000, "net/", "block"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented addresses: spam sites have digits, hyphens and many parameters."""
    rows = [(f"http://win-{i}-cash-{i * 7}.biz/p{i}?a={i}&b=2&c=3", 1) for i in range(150)]
    rows += [(f"https://library{chr(97 + i % 26)}.edu/books/chapter/{chr(97 + i // 26)}", 0) for i in range(150)]
    return spark.createDataFrame([*rows, (None, 1), ("http://x.y/", None)], "url string, block int")


def test_rules_and_parts(spark, labelled):
    urls = spark.createDataFrame([(i, c[0], "x", "x", "x", 1) for i, c in enumerate(CASES)], SCHEMA)
    found = judge_urls(urls, RULES, train_url_model(labelled))
    assert set(urls.columns) <= set(found.columns)
    rows = {r.page_id: r for r in found.collect()}
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_unseen_addresses_are_told_apart(spark, labelled):
    urls = spark.createDataFrame([(1, "http://win-999-cash-31.biz/p9?a=1&b=2&c=3"), (2, "https://archivez.edu/books/chapter/q")],
                                 "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(urls, RULES, train_url_model(labelled)).collect()}
    assert found == {1: "block", 2: "allow"}


def test_hosts_outside_the_sample_are_known(spark):
    """Invented hosts of one shape, so that only their own record tells them apart."""
    rows = [(host * 10 + i, f"http://site{host}.com/page{i}", host * 7919 % 1000 % 2) for host in range(100, 400) for i in range(10)]
    urls = spark.createDataFrame(rows, "page_id long, url string, block int")
    found = judge_urls(urls, {}, train_url_model(urls, sample=300)).select("block", "verdict").collect()
    assert sum((r.verdict == "block") == (r.block == 1) for r in found) == len(rows)


def test_without_labels_and_without_urls(spark, labelled):
    urls = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert judge_urls(urls, RULES, train_url_model(labelled.limit(0))).first().verdict == "allow"
    assert judge_urls(urls.limit(0), RULES, train_url_model(labelled)).count() == 0
    one_kind = train_url_model(labelled.where("block = 0"))
    assert judge_urls(urls, RULES, one_kind).first().verdict == "allow"
