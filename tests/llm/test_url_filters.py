import pytest

from regnet.llm import url_filters as uf
from regnet.llm.queries import URL_RULES

BAD = "casino poker jackpot freebets steroids phishing warez lottery pharmasale viagra clickbait popunder".split()
GOOD = ("museum library garden history orchestra bakery harbour physics cinema chemistry village ferry mountain "
        "recipes archive school theatre gallery botany railway").split()


def urls(words, blocked, hosts):
    return [(f"https://{host.format(word)}/en/{len(word) * 37}", blocked) for word in words for host in hosts]


@pytest.fixture(scope="module")
def model(spark):
    rows = urls(BAD, True, ["{}.example.com", "www.{}.example.org"]) + urls(GOOD, False, ["{}.example.com", "www.{}.example.org"])
    return uf.train(spark.createDataFrame(rows + [(None, True), ("http://x/", None)], "url string, blocked boolean"))


def test_unseen_hosts(spark, model):
    held_out = urls(BAD, True, ["m.best-{}.example.com"]) + urls(GOOD, False, ["m.old-{}.example.com"])
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(held_out)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict == "block" for r in uf.judge_urls(pages, (), model).collect()}
    right = sum(verdicts[i] == blocked for i, (_, blocked) in enumerate(held_out))
    assert right >= 0.9 * len(held_out)


def test_rules_and_parts(spark, model):
    cases = [
        ("http://a.NET/x?y", "a.net", "/x", "net/", "block"), ("http://net/", "net", "/", "net/", "block"),
        ("http://m.example.net/en/1#t", "m.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("ftp://x.org/fr/a://b", "x.org", "/fr/a://b", "org/fr/", "allow"),
        ("http://museum.example.com?a/b", "museum.example.com", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("museum.net/x", "", "", None, None), ("a\nb://c.org/fr/\nd", "c.org", "/fr/\nd", "org/fr/", "allow"),
        ("http://net", "net", "", None, None),
    ]
    table = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string") \
        .selectExpr("*", "1 as host", "2 as fit", "3 as score")
    rows = uf.judge_urls(table.union(table), URL_RULES, model).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        _, host, path, rule, verdict = cases[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.score > 0 else "allow"))
    assert uf.judge_urls(table.limit(0), URL_RULES, model).count() == 0


def test_training_needs_both_labels(spark):
    with pytest.raises(ValueError):
        uf.train(spark.createDataFrame([("http://a/", True)], "url string, blocked boolean"))
