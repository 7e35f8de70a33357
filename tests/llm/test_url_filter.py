from tidemark.llm.url_filter import filter_urls

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))
#: Made-up URLs: (url, host, path, rule, verdict)
CASES = [
    ("http://A.Example.com/en/1?x=2", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://myexample.com/en/#top", "myexample.com", "/en/", "com/", "allow"),
    ("https://x.net/es/a/b", "x.net", "/es/a/b", "net/es/", "block"),
    ("https://casino-win.org", "casino-win.org", "", None, "block"),
    ("https://casinos.org/winner", "casinos.org", "/winner", None, "allow"),
    ("https://free.org/free", "free.org", "/free", None, "allow"),
    ("https://free.org/bets", "free.org", "/bets", None, "block"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_come_before_vocabulary(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    rows = filter_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [c[1:] for c in CASES]
    assert filter_urls(pages.where("page_id < 0"), RULES).count() == 0
