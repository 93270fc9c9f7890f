"""URL rules, and blocks that reach pages through redirects and canonical links."""

import random

from pyspark.sql import functions as F

from tendero.functions.graph import connected
from tendero.llm.url_filter import Rule, address, full_address, judge_pages, without_entities

RULES = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "com", "/ads"),
         Rule("allow", "ok.com", "/ads/fine")]


def test_rules_and_aliases(spark):
    link = '<html><LINK href="{}" rel="canonical"></html>'
    pages = [
        (1, "http://A.Bad.org/x/1?q", None, "https://a.bad.org/x/1?q"),
        (2, "http://mirror.net/1#top", link.format("https://a.bad.org/x/1?q"), None),
        (3, "https://mirror.net/2", '<meta http-equiv="refresh" content="0; url=/1">', None),
        (4, "http://good.org/", link.format("http://mirror.net/2"), None),
        (5, "http://ok.com/ads/fine/1", None, None),
        (6, "http://ok.com/ads/other", "", None),
        (7, "no scheme", link.format("http://mirror.net/2"), None),
        (8, None, None, None),
        (9, "http://notbad.org?x", None, None),
        (9, "http://notbad.org?x", None, None),
    ]
    rows = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string, host string"), RULES)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows.collect()}
    assert found == {
        1: ("a.bad.org", "/x/1", "bad.org/x/", "block"), 2: ("mirror.net", "/1", None, "block"),
        3: ("mirror.net", "/2", None, "block"), 4: ("good.org", "/", "org/", "allow"),
        5: ("ok.com", "/ads/fine/1", "ok.com/ads/fine", "allow"), 6: ("ok.com", "/ads/other", "com/ads", "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notbad.org", "", None, "allow")}
    assert rows.count() == len(pages)


def test_relative_links(spark):
    page = "https://A.org/x/y/old.html?q#top"
    wanted = {"new.html": "/x/y/new.html", "?id=5": "/x/y/old.html?id=5", "../z?u=http://b.org": "/x/z?u=http://b.org",
              "./": "/x/y/", "..": "/x/", "../../../../w": "/w", "/a/./b": "/a/b", "/c": "/c"}
    links = spark.createDataFrame([(link, page) for link in wanted], "link string, page string")
    found = {r.link: r.full for r in links.select("link", full_address(links.link, links.page).alias("full")).collect()}
    assert found == {link: "http://a.org" + path for link, path in wanted.items()}
    pages = [(1, "http://m.net/d/1", '<link rel="canonical" href="2.html">'), (2, "http://m.net/d/2.html", None)]
    rows = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                       [Rule("block", "m.net", "/d/2")])
    assert {r.page_id: r.verdict for r in rows.collect()} == {1: "block", 2: "block"}


def test_links_are_read_as_markup(spark):
    pages = [(1, "http://m.net/1?a=1&b=2", None), (2, "http://n.net/2", '<link rel=canonical href="//m.net/1?a=1&amp;b=2">'),
             (3, "http://n.net/3", '<link rel=canonical href="http:&#47;&#x2F;m.net/1?a=1&#38;b=2">')]
    rows = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [Rule("block", "m.net", "/1")])
    assert {r.page_id: r.verdict for r in rows.collect()} == {1: "block", 2: "block", 3: "block"}
    once = spark.sql("SELECT '&amp;lt;&#38;gt;&lt;&#169;&#X41;' AS said").select(without_entities(F.col("said"))).first()[0]
    assert once == "&lt;&gt;<&#169;A"


def test_verdicts_equal_a_plain_search(spark):
    rng = random.Random(4)
    hosts, paths = ["a.org", "b.a.org", "ba.org", "c.com"], ["", "/", "/x", "/x/y", "/z"]
    rules = [Rule(rng.choice(["allow", "block"]), host, path) for host, path in
             [("a.org", "/x"), ("b.a.org", "/"), ("org", "/x/y"), ("c.com", "/z"), ("com", "/x")]]
    urls = [f"http://{host}{path}?{n}" for host in hosts for path in paths for n in range(3)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(35)]

    def ruled(url):
        host, _, path = url.removeprefix("http://").partition("?")[0].partition("/")
        path = "/" + path if _ else ""
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        return max(fits, key=lambda r: (len(r.host + r.path), len(r.host))).verdict if fits else None

    def aliases(url):
        found = {url}
        while more := {b for a, b in links + [(b, a) for a, b in links] if a in found} - found:
            found |= more
        return found

    expected = {n: ruled(url) or ("block" if "block" in map(ruled, aliases(url)) else "allow") for n, url in enumerate(urls)}
    pages = spark.createDataFrame([(n, u, None) for n, u in enumerate(urls)], "page_id long, url string, html string")
    pairs = spark.createDataFrame(links, "a string, b string").select(*(address(F.col(c)).alias(c) for c in "ab"))
    assert {r.page_id: r.verdict for r in judge_pages(pages, rules, pairs).collect()} == expected
    assert len(set(expected.values())) == 2


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(300, 300), (None, 301)]
    names = list(range(400))
    rng.shuffle(names)
    renamed = [(names[a] if a is not None else None, names[b]) for a, b in edges]
    found = {r.node: r.component for r in connected(spark.createDataFrame(renamed, "a long, b long")).collect()}
    for part in (range(41), range(100, 160), range(200, 203)):
        assert {found.pop(names[i]) for i in part} == {min(names[i] for i in part)}
    assert not found
