from bizlens.llm.urls import judge_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/es/ok", "allow"), ("a.b.example.org/", "block"), ("com/de/", "block")]


def test_longest_rule_of_host_or_parent_wins(spark):
    cases = {
        "https://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://m.EXAMPLE.org/es/ok?x#y": ("m.example.org", "/es/ok", "example.org/es/ok", "allow"),
        "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://a.b.example.org/zz": ("a.b.example.org", "/zz", "a.b.example.org/", "block"),
        "http://x.com/de/?q=/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/fr/": ("x.com", "/fr/", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "kept", "kept") for i, u in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, judged string")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    assert judged.columns == ["page_id", "url", "host", "judged"]
    found = judged.select("url", "host", "judged.*").collect()
    assert len(found) == len(rows) and {r[1] for r in found} == {"kept"}
    assert {r[0]: tuple(r[2:]) for r in found} == cases


def test_many_urls_match_a_plain_search(spark):
    hosts = ["org", "a.org", "b.a.org", "com", "c.com"]
    paths = ["/", "/x", "/x/y", "/x/y/z", "/w"]
    rules = [(h + p, "block") for i, h in enumerate(hosts) for j, p in enumerate(paths) if (i + j) % 3 == 0]
    urls = [f"http://{s}{h}{p}{t}" for s in ("", "q.", "z.") for h in hosts for p in paths for t in ("", "1", "/y")]

    def longest(url):
        host, _, path = url[7:].partition("/")
        fits = [r for r, _ in rules if ("." + host).endswith("." + r.split("/")[0]) and ("/" + path).startswith(r[r.index("/"):])]
        return max(fits, key=lambda r: (len(r), r), default=None)

    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(rules, "rule string, verdict string"))
    assert {r.url: r.judged.rule for r in found.collect()} == {u: longest(u) for u in urls}


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0
    assert judge_urls(spark.createDataFrame([("http://a/b",)], "url string"), rules).first().judged.verdict == "allow"
