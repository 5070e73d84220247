"""The url filter: rules, templates and odd urls.  All urls are made up for the tests."""

from __future__ import annotations

import re

from matterlens.llm.url_filter import ALLOW, BLOCK, RULES, judge_urls


def _judged(spark, urls, rules):
    rows = [(i, url, "x", "y") for i, url in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    return {r.page_id: r for r in judge_urls(df, rules).collect()}


def test_rules_hosts_and_paths(spark):
    urls = [
        "http://A.Example.NET/en/1?x=/de/", "https://example.net/EN/1", "https://net/x", "https://notnet/x", "x://a.net", "http://a.org/fr/ü#t", "http://org/fr/",
        "http://example.com/de/1", "http://example.com/den/1", "http://www.example.com?u=http://a.net/", None, "", "example.net/en/", "a\nb://c.net/\nd", "://net/", "http://x.net//y",
    ]
    got = _judged(spark, urls, RULES)
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fitting = [r for r in RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0])) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert tuple(got[i])[1:5] == (host, path, rule, RULES[rule] if rule else ALLOW)


def test_templates_carry_labels_to_unlabelled_urls(spark):
    spam = [f"http://a.com/user{i}/offers/{k}" for i in range(60) for k in range(3)]
    news = [f"http://a.com/news/{i}/{w}" for i in range(60) for w in ("x", "y")]
    both = [f"http://b.com/{w}/{i}" for w in ("de", "fr") for i in range(80)]
    rules = {f"a.com/user{i}/": BLOCK for i in range(40)} | {"a.com/news/1": ALLOW, "b.com/de/": BLOCK}
    got = _judged(spark, spam + news + both + ["http://a.com/1/2/3/4/5/6/7/8/9"], rules)
    verdicts = [got[i].verdict for i in range(len(got))]
    assert set(verdicts[:180]) == {BLOCK} and got[179].rule is None and "offers" in got[179].template
    assert set(verdicts[180:300]) == {ALLOW}
    assert verdicts[300:460] == [BLOCK] * 80 + [ALLOW] * 80  # branches whose labels differ stay apart
    assert got[460].template == "/*" * 7  # six levels and one for all below


def test_alike_branches_merge_and_different_ones_do_not(spark):
    urls = [f"http://a.com/{w}/{i}" for w in ("en", "es") for i in range(200)] + [f"http://a.com/shop/{w}/{i}" for w in ("cart", "list") for i in range(100)]
    got = _judged(spark, urls, {"b.com/": BLOCK})
    assert {r.template for r in got.values()} == {"/en|es/#", "/shop/cart|list/#"}
    assert {r.verdict for r in got.values()} == {ALLOW}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
