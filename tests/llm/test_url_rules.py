import os

import duckdb

from medallion.llm.url_rules import PAGE_URL_VERDICTS_SQL, judge_urls, page_url_verdicts
from tests.compare import assert_same_rows

RULES = "host string, path string, verdict string"


def test_page_verdicts_match_their_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{os.path.join(sf001, 'pages.parquet')}')")
    assert_same_rows(page_url_verdicts(spark, sf001).collect(), con.sql(PAGE_URL_VERDICTS_SQL).fetchall())


def plain(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if None not in (h, p, v) and host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, otherwise))
    return url, host, path, best[1], best[2]


def test_judged_urls_equal_plain_python(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/", "block"),
             ("a.com", "/x/y/z", "block"), ("org", "", "block"), ("a.com", "/x", "allow"), ("q.org", None, "allow")]
    urls = [None, "", "a.com/x", "http://A.com/x/q", "https://c.a.com/x/y/1?u=/x", "http://b.a.com/x/y/z", "http://b.a.com",
            "http://xa.com/x", "x://y://a.com/x", "http://z.org#f", "http://a.com:80/x", "http://a.com./x", "http:///x", "http://É.com/é/"]
    urls += [f"http://h{k % 7}.a.com/x/{'yz'[k % 2]}/{k}" for k in range(300)]
    given = spark.createDataFrame([(u, "k") for u in urls + urls[:50]], "url string, `key` string")
    found = judge_urls(given, spark.createDataFrame(rules, RULES)).collect()
    assert sorted(map(tuple, found), key=str) == sorted({plain(u, rules) for u in urls}, key=str)


def test_without_rules_or_urls(spark):
    urls = spark.createDataFrame([("http://a.com/",)], "url string")
    none = spark.createDataFrame([], RULES)
    assert [r.verdict for r in judge_urls(urls, none, otherwise="block").collect()] == ["block"]
    assert judge_urls(urls.limit(0), none).count() == 0
