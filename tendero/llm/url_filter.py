"""Allow or block web pages by rules on host and path, carried over to their aliases.

A page that redirects to another, or names another as its canonical address, is
the same page under two addresses. Connected components over those links gather
the addresses; one blocked address blocks the others, unless a rule allows that
address itself. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.graph import connected

CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""")


class Rule(NamedTuple):
    """Allows or blocks a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """What tells addresses apart: host, path and query, without scheme and fragment."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(F.lit("://"), host_of(url), path_of(url), query))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; NULL if none does.

    The rules become one expression, so a list should hold hundreds of rules, not millions.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).when(
        part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.when(path.contains("/."), F.array_join(taken, "/")).otherwise(path)


def without_entities(markup: Column) -> Column:
    """An attribute's text with its character references read: ``&amp;`` and the like, and ASCII numbers."""
    numbers = F.array_distinct(F.regexp_extract_all(markup, F.lit(r"(?i)&#(x0*[0-7]?[0-9a-f]|0*1?[0-9]?[0-9]);"), 1))

    def read(text: Column, number: Column) -> Column:
        hexadecimal = F.lower(number).startswith("x")
        code = F.when(hexadecimal, F.conv(F.substring(number, 2, 10), 16, 10)).otherwise(number).cast("int")
        said = F.when(code == 38, "&amp;").otherwise(F.char(code))
        return F.when(code.between(1, 127), F.replace(text, F.concat(F.lit("&#"), number, F.lit(";")), said)).otherwise(text)

    text = F.aggregate(numbers, markup, read)
    for name, sign in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(sign))
    return text


def full_address(target: Column, page: Column) -> Column:
    """The URL that a link on ``page`` leads to."""
    path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(page), r"(?s)^/(.*/)", 1))
    site = F.concat(F.lit("http://"), host_of(page))
    return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).when(
        target.startswith("//"), F.concat(F.lit("http:"), target)).when(
        target.startswith("#"), page).when(
        path == "", F.concat(site, path_of(page), rest)).when(
        path.startswith("/"), F.concat(site, _without_dots(path), rest)).otherwise(
        F.concat(site, _without_dots(F.concat(folder, path)), rest))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of addresses: a page's own and where its markup redirects or points to.

    Relative links are taken from the page's own address.
    """
    own = F.col("url")
    targets = [F.when(F.col("html").rlike(f"(?i){word}"), F.regexp_extract("html", pattern, 1))
               for word, pattern in (("canonical", CANONICAL), ("http-equiv", REFRESH))]
    links = pages.select("url", F.explode(F.array(*targets)).alias("target")).where("target <> ''")
    full = full_address(without_entities(F.col("target")), own)
    return links.select(address(own).alias("a"), address(full).alias("b")).where("a <> b")


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict.

    A fitting rule decides. Without one, a page is blocked if any alias of its address is, by a
    rule; else allowed. ``links`` are pairs of alias addresses, read from the markup by default.
    NULL urls fit no rule and have no aliases.
    """
    links = alias_links(pages) if links is None else links
    aliases = connected(links)
    judged = aliases.withColumn("found", fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules))
    blocked = judged.groupBy("component").agg(F.max(F.col("found.verdict") == "block").alias("spread")).where("spread")
    spread = aliases.join(blocked, "component").select(F.col("node").alias("address"), "spread")
    url = F.col("url")
    own = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    own = own.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return own.join(spread, "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("spread"), "block"), F.lit("allow")).alias("verdict"))
