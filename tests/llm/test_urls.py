"""URL rules against a plain look-up of every rule for every page."""

from collections import Counter

from tests.conftest import data_dir
from wattmap.llm import queries, urls


def plain(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([len(rest), *(rest.find(c) for c in "/?#" if c in rest)])
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = path[: min([len(path), *(path.find(c) for c in "?#" if c in path)])]
    fits = [r for r in rules if (host == r[0] or host.endswith(f".{r[0]}")) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=(None, None, "allow"))
    return host, path, best[0] and best[0] + best[1], best[2]


def test_equals_plain_look_up(spark):
    sf = data_dir("sf0.01")
    pages = spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "url").collect()
    wanted = Counter((r["page_id"], *plain(r["url"], queries.URL_RULES)) for r in pages)
    assert len({rule for _, _, _, rule, _ in wanted}) > 2
    assert Counter(map(tuple, queries.page_verdicts(spark, sf).collect())) == wanted


def test_odd_urls_and_nested_rules(spark):
    rules = [("com", "/", "allow"), ("b.com", "/", "block"), ("a.b.com", "/x", "allow"), ("a.b.com", "/x/y", "block"), ("net", "", "block")]
    found = [
        None, "", "b.com/", "http://", "http:///x", "http://B.com/", "http://xb.com/", "http://a.b.com/x/y/z?q#f", "http://a.b.com/x",
        "http://c.a.b.com/x/y", "http://b.com", "http://b.com?/", "http://com/", "http://.com/", "http://a.net", "x://y://z.com/",
        "http://a-b.com/", "http://a.b.com.org/", "http://\u00c9.com/a\nb", "http://b.com./",
    ]
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate([*found, found[7]])], "page_id int, url string, host string, stack string")
    judged = urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    rows = judged.select("page_id", "host", "path", "rule", "verdict").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: plain(u, rules) for i, u in enumerate([*found, found[7]])}
    assert judged.where("stack = 'own'").count() == len(found) + 1


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    assert [tuple(r)[2:] for r in urls.judge(pages, rules).collect()] == [("a.com", "/", None, "allow")]
    assert urls.judge(pages.limit(0), rules).count() == 0
