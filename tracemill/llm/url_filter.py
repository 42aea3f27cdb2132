"""URL filtering with rules that follow redirects and canonical links.

Rules judge the urls that they fit. A url without a rule takes over a block from
its aliases: all urls reachable over redirects and canonical links, found as
connected components.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import discard, materialize, read_table
from .components import connected_components


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path prefix."""

    action: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A single link or meta tag. It ends before the next ``<``, so unclosed tags cost no more time than closed ones.
_TAG = r"(?i)<(?:link|meta)\b[^<>]*>"
_CANONICAL = r"(?i)^<link\b.*\brel\s*=\s*[\"']?canonical\b"
_REFRESH = r"(?i)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_URL = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the host or one of its parent domains and begins the path; null if none does."""
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.lit(r.text))
        for r in sorted(rules, key=lambda r: (-len(r.text), r.action, r.text))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _action(rule: Column, rules: Sequence[Rule]) -> Column:
    allowed = [r.text for r in rules if r.action == "allow"]
    return F.when(rule.isNull(), None).when(rule.isin(allowed), "allow").otherwise("block")


def _address(url: Column) -> Column:
    """Name of a url among its aliases: host, path and query, so that schemes, fragments and a missing first slash do not tell urls apart."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(url_host(url), F.when((url_host(url) != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, s: F.when(s == ".", done).when(s == "..", up(done)).otherwise(F.concat(done, F.array(s)))
    ended = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/"), ended)).otherwise(path)


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges ``(src, dst)`` that pages declare in their html, as absolute urls.

    All canonical links and refresh tags of a page count, with their attributes in any order. Relative targets are completed
    from the page's url; targets of other kinds, such as ``mailto:``, are left out.
    """
    tags = pages.where("url like '%://%' and html is not null").select("url", F.explode(F.regexp_extract_all("html", F.lit(_TAG), F.lit(0))).alias("tag"))
    tag = F.regexp_replace("tag", r"\s", " ")
    target = F.when(tag.rlike(_CANONICAL), F.regexp_extract(tag, _HREF, 1)).when(tag.rlike(_REFRESH), F.regexp_extract(tag, _URL, 1))
    found = tags.select("url", target.alias("target")).where("target != ''")
    site, scheme = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract("url", r"(?s)^.*?:", 0)
    path, target = url_path(F.col("url")), F.col("target")
    folder = F.coalesce(F.nullif(F.regexp_extract(path, r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    asked = F.regexp_extract(target, r"[?#].*$", 0)
    named = F.regexp_extract(target, r"^[^?#]*", 0)
    dst = (
        F.when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, _without_dots(named), asked))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(named == "", F.concat(site, path, asked))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, named)), asked))
    )
    return found.select(F.col("url").alias("src"), dst.alias("dst")).where("dst is not null")


def blocked_aliases(links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Addresses that reach a blocked url over links while no url among their aliases is explicitly allowed."""
    edges = materialize(links.select(_address(F.col("src")).alias("src"), _address(F.col("dst")).alias("dst")).distinct())
    members = connected_components(edges)
    url = F.concat(F.lit("//://"), F.col("node"))
    action = _action(matching_rule(url_host(url), url_path(url), rules), rules)
    judged = materialize(members.select("node", "component", action.alias("action")))
    discard(edges)
    blocked = judged.groupBy("component").agg(
        F.max(F.col("action") == "block").alias("blocked"), F.max(F.col("action") == "allow").alias("allowed")
    )
    blocked = blocked.where("blocked and not coalesce(allowed, false)").select("component")
    return materialize(judged.join(blocked, "component").select(F.col("node").alias("address")))


def filter_urls(pages: DataFrame, links: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. A page without a rule is blocked if one of its
    aliases is blocked by a rule and none is allowed by one, and allowed otherwise.
    ``links`` are url pairs ``(src, dst)``; by default those that the pages' html declares.
    Null urls and urls without ``://`` have an empty host and path and are allowed.
    Repeated rows are judged alike and all kept; further columns of ``pages`` are ignored.
    """
    blocked = blocked_aliases(page_links(pages) if links is None else links, rules)
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("address"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    inherited = blocked.withColumn("inherited", F.lit("block"))
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(_action(F.col("rule"), rules), "inherited", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every stored page."""
    return filter_urls(read_table(spark, root, "pages"))
