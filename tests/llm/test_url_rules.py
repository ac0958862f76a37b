"""URL rules against a search through all rules for every URL."""

import random

from roaskit.llm.url_rules import Rule, judge_urls, rules_table
from tests.llm import plain


def test_sweep_matches_a_full_search(spark):
    draw = random.Random(4)
    labels, paths = ["a", "b", "c", "ab"], ["/", "/x/", "/x/y", "/xy", "/z"]
    host = lambda: ".".join(draw.choice(labels) for _ in range(draw.randint(1, 4)))
    rules = list({(h, p): Rule(draw.choice(["allow", "block"]), h, p) for h, p in (
        (host(), draw.choice(paths)) for _ in range(60))}.values())
    urls = [f"http://{host().upper()}{draw.choice(paths)}{draw.choice(['', '?q=/x/', '#top', '1'])}" for _ in range(900)]
    urls += ["http://a.b/x/y"] * 300 + [None, "", "no scheme", "ftp://", "http://a", "x://a..b/", "http://A.b\n/x/", "http://u@a:80/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    for pages_a_slice, slices in ((500_000, 64), (10, 121)):
        judged = judge_urls(pages, rules_table(spark, rules), pages_a_slice)
        assert judged.rdd.getNumPartitions() == slices
        got = {r["page_id"]: tuple(r)[1:] for r in judged.collect()}
        assert got == {i: plain.judge(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules_table(spark, rules)).count() == 0
