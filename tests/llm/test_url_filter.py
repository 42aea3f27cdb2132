"""Url rules, and blocks that follow redirects; all urls are made up for the tests."""

import random
import re
from urllib.parse import urljoin

from tracemill.llm.components import connected_components
from tracemill.llm.url_filter import RULES, Rule, filter_urls, page_links


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def verdicts(df):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in df.collect()}


def test_longest_rule_decides(spark):
    rows = [
        (1, "http://A.Example.org/en/17?x#y", None),
        (2, "http://example.org/en/2", ""),
        (3, "https://b.com/de/", "<p>"),
        (4, "https://b.com", None),
        (5, None, None),
        (6, "no scheme", None),
        (7, "x://notorg/", None),
        (8, "http://h?u=http://example.org/es/", None),
    ]
    got = verdicts(filter_urls(pages(spark, rows)))
    assert got[1] == ("a.example.org", "/en/17", "example.org/en/1", "block")
    assert got[2] == ("example.org", "/en/2", "org/", "allow")
    assert got[3] == ("b.com", "/de/", "com/de/", "block")
    assert got[4] == ("b.com", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("notorg", "/", None, "allow")
    assert got[8] == ("h", "", None, "allow")


def test_blocks_follow_links_unless_an_alias_is_allowed(spark):
    rows = [
        (1, "http://a.net/1", '<link rel="canonical" href="https://bad.net/x">'),
        (2, "http://a.net/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (3, "http://a.net/3", '<link href="http://good.net/" rel=canonical>'),
        (4, "http://a.net/4", '<link rel="canonical" href="http://a.net/3">'),
        (5, "http://bad.net/y", '<link rel="canonical" href="http://good.net/">'),
        (6, "http://good.net/z", '<link rel="canonical" href="http://bad.net/x">'),
        (7, "http://c.net/", None),
    ]
    rules = (Rule("block", "bad.net", "/"), Rule("allow", "good.net", "/"))
    got = {k: v[3] for k, v in verdicts(filter_urls(pages(spark, rows[:5] + rows[6:]), rules=rules)).items()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 7: "allow"}
    got = {k: v[3] for k, v in verdicts(filter_urls(pages(spark, rows), rules=rules)).items()}
    assert got[1] == got[2] == "allow" and got[6] == "allow"


def test_empty_table_and_extra_columns(spark):
    none = pages(spark, [])
    assert filter_urls(none).collect() == []
    more = spark.createDataFrame([(1, "http://a.org/", "", "x", 2)], "page_id long, url string, html string, rule string, verdict int")
    assert [tuple(r) for r in filter_urls(more.union(more)).collect()] == [(1, "a.org", "/", "org/", "allow")] * 2


def plain_verdicts(rows):
    def split(url):
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups()
        return host.lower(), path

    def judge(host, path):
        fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        return max(fits, key=lambda r: len(r.text)).action if fits else None

    def address(url):
        url = url.split("#")[0]
        host, _ = split(url)
        rest = url.split("://", 1)[1][len(host):]
        return host + ("" if rest.startswith("/") else "/") + rest

    group = {}
    for _, url, target in rows:
        if target:
            a, b = address(url), address(urljoin(url, target))
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(merged, merged))
    out = {}
    for i, url, _ in rows:
        actions = {judge(*split("x://" + a)) for a in group.get(address(url), ())}
        out[i] = judge(*split(url)) or ("block" if "block" in actions and "allow" not in actions else "allow")
    return out


def test_verdicts_match_plain_python(spark):
    rng = random.Random(6)
    hosts, paths = ["a.net", "b.com", "example.org", "c.io", "d.io", "w.b.com"], ["", "/", "/de/x", "/fr/y", "/es/", "/en/1", "/k/l/m", "/k/?q=1", "/k/n#f"]
    url = lambda: f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '', str(rng.randrange(40))])}"
    targets = [None, None, None, None, "x.html", "../up", "./same", "/de/x", "?q=2", "//c.io/k"]
    tags = ['<link rel="canonical" href="{}">', "<LINK href='{}'\nrel=canonical />", '<meta content="0; url={}" http-equiv=refresh>', '<p><meta http-equiv="Refresh" content="3;URL={}"><p']
    rows = [(i, url(), rng.choice([*targets, url()])) for i in range(300)]
    html = [(i, u, rng.choice(tags).format(t) if t else "<link rel=icon href=/i>") for i, u, t in rows]
    got = {i: v[3] for i, v in verdicts(filter_urls(pages(spark, html))).items()}
    want = plain_verdicts(rows)
    assert got == want and {"allow", "block"} == set(want.values())


def test_every_link_counts_and_long_html_takes_linear_time(spark):
    two = '<link rel=canonical href=/a><link rel=canonical href=/b><link rel=canonical href="mailto:x">'
    rows = [(1, "http://h.io/", two), (2, "http://h.io/", '<link rel="x" ' * 200_000), (3, "http://h.io/", "<meta http-equiv=refresh " * 100_000 + "url=/c>")]
    assert sorted(r.dst for r in page_links(pages(spark, rows)).collect()) == ["http://h.io/a", "http://h.io/b", "http://h.io/c"]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(5, None), (7, 7)]
    parent = list(range(500))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    ends = {x for a, b in edges if b is not None and a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len(ends)
    assert {r.node: r.component for r in got} == {x: root(x) for x in ends}
