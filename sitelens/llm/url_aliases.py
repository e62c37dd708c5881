"""Verdicts on URLs, carried over redirects and canonical links.

A policy is a short list of rules for hosts with their subdomains and for the
beginnings of paths; the longest that fits a URL decides. A page that no rule
fits may still be another name of one that a rule blocks: its HTML redirects
there, or names it as canonical. Pages and the addresses they point to form a
graph, and each of its connected components is one group of aliases. A member
without a rule is blocked if some member is blocked and none is explicitly
allowed; a rule of its own always comes first.

An address is a host and a path; scheme, query and fragment make no
difference. Null URLs and those without ``://`` have an empty host and path,
are aliases of nothing and fit no rule. Repeated rows are judged alike. All work
is done by DataFrame expressions, and only pages that link somewhere or are
linked to take part in the search for components.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators.graph import connected_components
from sitelens.sources.checkpoints import materialize


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


_LINK = r"""(?is)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?\s*([^"'\s<>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?\s*([^"'\s<>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule], value: str = "name") -> Column:
    """``value`` of the longest rule that fits, null if none does; of equal ones that allow wins."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.lit(getattr(r, value))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """``path``, which begins with a slash, with its segments . and .. resolved."""

    def step(kept: Column, segment: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))

    # A dot segment at the end stands for a folder.
    segments = F.split(F.concat(path, F.when(path.rlike(r"/\.{1,2}\z"), "/").otherwise("")), "/")
    kept = F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"), step)
    return F.when(path.rlike(r"/\.{1,2}(/|\z)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def _target(url: Column, link: Column) -> Column:
    """The absolute form of a link; those of schemes without a host, as mailto:, are not followed."""
    site = F.concat(F.regexp_extract(url, r"^((?s:.*?)://)", 1), host_of(url))
    path, to = path_of(url), F.regexp_extract(link, r"^([^?#]*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"^((?s:.*)/)", 1))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, _without_dots(to)))
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(to == "", F.concat(site, path))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, to))))
    )


def _address(host: Column, path: Column) -> Column:
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path)))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): the address of a page and of each one it redirects to or calls canonical."""
    url, html = F.col("url"), F.col("html")
    links = F.array(*(F.regexp_extract(html, p, 1) for p in (_LINK, _REFRESH)))
    found = pages.where(html.rlike("(?i)canonical|http-equiv")).select("url", F.explode(links).alias("link"))
    found = found.where("link != ''").select("url", _target(url, F.col("link")).alias("target"))
    ends = (_address(host_of(F.col(c)), path_of(F.col(c))) for c in ("url", "target"))
    return found.select(*(e.alias(n) for e, n in zip(ends, "ab"))).where("a is not null and b is not null")


def blocked_aliases(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """(address): the members of groups that a rule blocks and none allows."""
    groups = materialize(connected_components(links))
    address = F.col("node")
    host, path = F.regexp_extract(address, "^([^/]*)", 1), F.regexp_extract(address, "^[^/]*((?s:.*))$", 1)
    verdict = rule_for(host, path, rules, "verdict")
    bad = groups.groupBy("component").agg(
        F.coalesce(F.bool_or(verdict == "block"), F.lit(False)).alias("block"),
        F.coalesce(F.bool_or(verdict == "allow"), F.lit(False)).alias("allow"),
    )
    bad = materialize(bad.where("block and not allow").select("component"))
    return groups.join(bad, "component").select(address.alias("address"))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of each row of ``pages``."""
    url = F.col("url")
    found = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    host, path = F.col("host"), F.col("path")
    found = found.withColumns({"rule": rule_for(host, path, rules), "own": rule_for(host, path, rules, "verdict"), "at": _address(host, path)})
    blocked = materialize(blocked_aliases(materialize(alias_links(pages)), rules))
    verdict = F.coalesce("own", F.when(F.col("address").isNotNull(), "block").otherwise("allow"))
    return found.join(blocked, F.col("at") == F.col("address"), "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
