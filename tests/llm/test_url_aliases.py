"""Hosts, paths and rules against plain string code, and verdicts carried over links.

All addresses are made up for the test.
"""

import random
import re
from urllib.parse import urljoin

from sitelens.llm.url_aliases import Rule, alias_links, judge

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_rules_equal_plain_code(spark):
    rng = random.Random(1)
    bits = ["http", "://", "A.example.NET", "example.com", "net", ".", "/", "en/", "de/", "fr/", "?", "#", "É.org", "x", "\n", ":", "//"]
    urls = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(2000)]
    urls += [f"http://{h}{p}" for h in ("a.net", "example.net", "xexample.net", "b.example.com", "c.org") for p in ("", "/", "/en/", "/en", "/de/x?y", "/fr/#z")]
    rows = [(i, u, None, "x") for i, u in enumerate([*urls, None, ""])]
    got = judge(spark.createDataFrame(rows, "page_id long, url string, html string, address string"), RULES).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: plain(u) for i, u, *_ in rows}


def test_verdicts_follow_links(spark):
    canonical = '<link href="{}" rel="canonical">'
    refresh = "<META http-equiv='refresh' content='0; url={}'>"
    pages = [
        (1, "http://a.example.com/1", canonical.format("https://bad.net/x?q=1")),  # of a blocked page that is not in the table
        (2, "http://a.example.com/2#top", refresh.format("/1")),  # over another page
        (3, "http://a.org/fr/1", refresh.format("//bad.net/x")),  # its own rule allows it, and so the rest of its group
        (4, "http://b.example.com/1", canonical.format("http://c.example.com/2")),
        (5, "https://c.example.com/2", None),
        (6, "http://d.example.com/1", canonical.format("http://worse.net/")),
        (7, "https://d.example.com/1?again", ""),
        (7, "https://d.example.com/1?again", ""),
        (8, None, canonical.format("http://worse.net/")),
        (None, "http://e.example.com/", canonical.format("relative")),
    ]
    schema = "page_id long, url string, html string"
    got = {r.page_id: r.verdict for r in judge(spark.createDataFrame(pages, schema), RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "block", 8: "allow", None: "allow"}
    without = [p for p in pages if p[0] != 3]
    got = {r.page_id: r.verdict for r in judge(spark.createDataFrame(without, schema), RULES).collect()}
    assert (got[1], got[2], got[5]) == ("block", "block", "allow")
    assert judge(spark.createDataFrame([], schema), RULES).count() == 0


def test_relative_links_resolve_as_in_a_browser(spark):
    bases = ["http://a.com", "http://a.com/", "https://a.com/x/y/z.html?q=/r/s"]
    links = ["next.html", "../a", "?p=2", "#top", "./b/", "..", ".", "../../../../c", "d/../e/./f", "/g/../h", "k?u=http://b.com/", "/k?u=http://b.com/", "m..n", "../.."]
    pages = [(b, f'<link rel="canonical" href="{x}">') for b in bases for x in links]
    got = {tuple(r) for r in alias_links(spark.createDataFrame(pages, "url string, html string")).collect()}
    address = lambda url: re.sub("[?#].*", "", url.split("://")[1])
    slash = lambda a: a if "/" in a else a + "/"
    assert got == {(slash(address(b)), slash(address(urljoin(b, x)))) for b in bases for x in links}
    # urljoin drops empty segments, which RFC 3986 keeps.
    double = spark.createDataFrame([("http://a.com/x//y/", '<link rel="canonical" href="../a">')], "url string, html string")
    assert [tuple(r) for r in alias_links(double).collect()] == [("a.com/x//y/", "a.com/x//a")]
    mail = spark.createDataFrame([("http://a.com/", '<link rel="canonical" href="mailto:x">')], "url string, html string")
    assert alias_links(mail).count() == 0


def test_blocked_pages_reach_aliases_by_relative_links(spark):
    pages = [(1, "http://c.org/x/old.html", "<meta http-equiv=refresh content='0; url=next.html'>"), (2, "http://c.org/x/next.html", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in judge(df, [Rule("block", "c.org", "/x/next")]).collect()} == {"block"}
