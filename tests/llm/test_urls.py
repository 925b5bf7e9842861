import random

from pitwall.llm.urls import judge_urls


def test_hosts_paths_and_rules(spark):
    urls = {
        "HTTP://Blog.Example.ORG/en/12?x=/a": ("blog.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://x.example.com/fr/a#b://c": ("x.example.com", "/fr/a", "com/fr/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, None),
        "http://É.org?q": ("É.org", "", None, None),
        "a://b\n.org/x\ny": ("b\n.org", "/x\ny", "org/", "allow"),
        "example.org/en/1": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(df, ["org/", "com/fr/"], ["example.org/en/1", "com/de/"]).collect()}
    assert len(got) == len(urls) + 1
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict) and got[i].verdict in ("allow", "block")


def test_templates_learn_from_labels(spark):
    """Made-up pages: below one host, /shop/<number> is bad and everything else is good."""
    rows = []
    for i in range(400):
        part = ["shop", "news", "help", f"u{i}"][i % 4]
        rows.append((i, f"http://a.net/{part}/{i}", int(part != "shop") if i % 3 else None))
    df = spark.createDataFrame(rows, "page_id long, url string, good int")
    got = {r.page_id: r for r in judge_urls(df, [], [], good="good").collect()}
    assert all(r.verdict == ("block" if "/shop/" in rows[i][1] else "allow") for i, r in got.items())
    assert {r.template for r in got.values()} == {"/shop/*", "/*/*"}


def test_deep_and_rare_sections_are_found(spark):
    """Made-up pages: one bad section at the fourth level, and one among sixty equal ones."""
    deep = [(i, f"http://a.net/x/y/z/{'good' if i % 2 else 'bad'}/{i}", i % 2) for i in range(400)]
    wide = [(1000 + i, f"http://b.net/s{i % 60}/{i}", int(i % 60 != 7)) for i in range(1200)]
    rows = deep + wide
    df = spark.createDataFrame(rows, "page_id long, url string, good int")
    got = {r.page_id: r.verdict for r in judge_urls(df, [], [], good="good").collect()}
    assert got == {i: "allow" if good else "block" for i, _, good in rows}


def test_chance_makes_no_branches(spark):
    """Made-up pages of 300 sections that are all alike: a fifth of each is bad."""
    rnd = random.Random(4)
    rows = [(i, f"http://a.net/s{i % 300}/{i}", int(rnd.random() < 0.8)) for i in range(3000)]
    df = spark.createDataFrame(rows, "page_id long, url string, good int")
    assert {(r.template, r.verdict) for r in judge_urls(df, [], [], good="good").collect()} == {("/*", "allow")}


def test_empty_table_and_no_labels(spark):
    schema = "page_id long, url string"
    assert judge_urls(spark.createDataFrame([], schema), ["org/"], []).collect() == []
    alone = judge_urls(spark.createDataFrame([(1, "http://a.net/x"), (1, "http://a.net/x")], schema), ["org/"], []).collect()
    assert [(r.page_id, r.verdict) for r in alone] == [(1, "allow")] * 2
