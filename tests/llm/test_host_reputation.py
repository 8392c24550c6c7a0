"""URL rules against a plain restatement, and shrinking of host reputations."""

import re

from sirenscope.llm import queries
from sirenscope.llm.host_reputation import Rule, host_rates, judge_urls


def _expected(url, rules):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fitting, key=lambda r: len(str(r)), default=None) if found else None
    return host, path, str(rule) if rule else None, rule and rule.verdict


def test_rules_and_url_parts(spark, small_dir):
    urls = [r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("url").collect()]
    urls += [None, "", "no scheme", "x://", "http://EXAMPLE.com/en/1#a?b", "http://a.Example.COM/en/?q", "http://com/", "a://b://com/x"]
    urls += ["http://notexample.com/en/", "http://www.example.com/en/x", "http://é.net/fr/É", "http://a.net?x=/es/", "http://x.org\n/es/"]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(frame, queries.URL_RULES).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = _expected(url, queries.URL_RULES)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")


def test_rates_shrink_towards_the_domain_and_the_suffix(spark):
    rows = [(f"h{i}.{domain}.org", (j > 0) == (domain == "bad")) for domain in ("bad", "good") for i in range(30) for j in range(5)]
    rows += [("new.bad.org", False), ("new.good.org", True), ("quiet.bad.org", None), ("quiet.good.org", None), ("far.net", None)]
    rates = {r.host: r.bad_rate for r in host_rates(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert 0.7 < rates["h1.bad.org"] < 0.9 and 0.1 < rates["h1.good.org"] < 0.3
    assert 0.5 < rates["new.bad.org"] < rates["quiet.bad.org"] and rates["quiet.good.org"] < rates["new.good.org"] < 0.5
    assert 0.4 < rates["far.net"] < 0.6


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, None), (1, "http://a.net/fr/"), (1, "http://a.net/fr/"), (2, None)], "page_id long, url string")
    found = judge_urls(frame, [Rule("block", "net", "/fr/")]).collect()
    assert sorted((r.page_id or 0, r.host, r.rule or "") for r in found) == [(0, "", ""), *[(1, "a.net", "net/fr/")] * 2, (2, "", "")]
    assert judge_urls(frame.limit(0), []).collect() == []
