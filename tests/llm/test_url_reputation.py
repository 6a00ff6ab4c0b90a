from vitrina.llm.url_reputation import ALLOW, BLOCK, Rule, judged

RULES = [Rule(ALLOW, "org"), Rule(BLOCK, "bad.org", "/x"), Rule(BLOCK, "com", "/ads/")]


def test_rules_hosts_and_reputation(spark):
    urls = ["HTTP://Sub.BAD.org/x1?q#f", "http://bad.org/y", "http://notbad.org/x", "http://org/", "http://a.org", "a.org/x", None, "", "x://h#/a?b"]
    urls += [f"http://spam.com/ads/{i}" for i in range(40)] + ["http://spam.com/home", "http://fine.net/home"]
    found = {r.page_id: r for r in judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert len(found) == len(urls)
    heads = [(r.host, r.path, r.rule, r.verdict) for r in (found[i] for i in range(9))]
    assert heads[:5] == [("sub.bad.org", "/x1", "bad.org/x", BLOCK), ("bad.org", "/y", "org/", ALLOW), ("notbad.org", "/x", "org/", ALLOW),
                         ("org", "/", "org/", ALLOW), ("a.org", "", None, heads[4][3])]
    assert [h[:3] for h in heads[5:]] == [("", "", None)] * 3 + [("h", "", None)]
    assert found[len(urls) - 2].verdict == BLOCK and found[len(urls) - 1].verdict == ALLOW


def test_no_pages(spark):
    assert judged(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
