"""URL filters whose decisions reach every alias of a page; DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components

# A link element that names the page's canonical address, and a refresh that sends its reader elsewhere.
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

_LOWER = "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _LOWER.upper(), _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """What aliases are compared by: host, path and query, without scheme and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host(url), F.when(rest == "", "/").otherwise(rest)))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (host, path, verdict) that fits: its host or a subdomain, and a path that starts with its path."""
    fits = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def aliases(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Pairs of addresses of one page: canonical links, refreshes and recorded ``redirects`` (source, target)."""
    site = F.concat(F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1))
    links = []
    for word, pattern in (("canonical", _CANONICAL), ("refresh", _REFRESH)):
        target = F.regexp_extract("html", pattern, 1)
        links.append(pages.where(F.contains(F.lower("html"), F.lit(word))).select("url", target.alias("target"))
                     .where("target <> ''").select(_address(F.col("url")).alias("a"), _address(
                         F.when(F.startswith("target", F.lit("//")), F.concat(F.lit("http:"), "target"))
                         .when(F.startswith("target", F.lit("/")), F.concat(site, "target")).otherwise(F.col("target"))).alias("b")))
    if redirects is not None:
        links.append(redirects.select(_address(F.col("source")).alias("a"), _address(F.col("target")).alias("b")))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found.where("a is not null and b is not null")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Decide on every page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A page's own rule decides.  A page without one takes the decision of its
    aliases, all addresses connected by canonical links and redirects, whether
    or not they are pages themselves: allow if a rule allows one of them, else
    block if a rule blocks one.  All others are allowed.

    A null url, or one without ``://``, has an empty host and path, no rule and no
    alias.  Rows are judged one by one, so repeated rows give repeated results.
    """
    groups = components(aliases(pages, redirects))
    address = F.concat(F.col("node"))
    ruled = groups.withColumn("rule", matching_rule(F.regexp_extract(address, "(?s)^([^/?]*)", 1),
                                                    F.regexp_extract(address, r"(?s)^[^/?]*([^?]*)", 1), rules)["verdict"])
    decided = ruled.where("rule is not null").groupBy("component").agg(F.min("rule").alias("inherited"))  # allow before block
    inherited = groups.join(decided, "component").select(F.col("node").alias("address"), "inherited")
    own = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), _address(F.col("url")).alias("address"))
    own = own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return own.join(inherited, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"))
