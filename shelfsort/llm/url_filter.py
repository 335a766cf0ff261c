"""Allow or block URLs by host and path rules, carried over to their aliases.

Redirects and canonical links say that two URLs lead to the same page.  A page without a rule
of its own takes the decision that its aliases have, and an explicit allow goes first."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class UrlRule:
    """A host (with all its subdomains) and the start of a path, to allow or to block."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z only); empty for a null and for a URL without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a query or a fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Of two rules of one length an allow goes first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def without_query(url: Column) -> Column:
    """A URL up to its query or fragment."""
    return F.regexp_extract(url, r"(?s)^[^?#]*", 0)


def resolved(base: Column, target: Column) -> Column:
    """A link's target as a whole URL, seen from the URL ``base``; an empty target is the base."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(without_query(base), r"(?s)^.*?://[^/]*(/.*/|/)", 1)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.substr(target, F.length(path) + 1)
    parts = F.split(F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path)), "/")
    parts = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    # The first part is the empty one before the leading slash and always stays.
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
            .when(target == "", base)
            .when(path == "", F.concat(without_query(base), rest))
            .otherwise(F.concat(site, F.array_join(kept, "/"), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Aliases that the pages themselves support, as ``src`` and ``dst`` URLs: the canonical link
    and the target of a refresh redirect in the markup, relative ones resolved, and every such
    URL without its query and fragment."""
    stated = F.filter(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)), lambda t: t != "")
    base = resolved(F.col("url"), F.regexp_extract("html", _BASE, 1))
    found = pages.select("url", F.explode_outer(stated).alias("target"), base.alias("base"))
    found = found.select("url", F.when(F.col("target").isNotNull(), resolved(F.col("base"), F.col("target"))).alias("dst"))
    links = F.array(F.struct(F.col("url").alias("src"), F.col("dst")),
                    *(F.struct(F.col(name).alias("src"), without_query(F.col(name)).alias("dst")) for name in ("url", "dst")))
    return found.select(F.explode(links).alias("link")).select("link.*").where("dst like '%://%'")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """A verdict for every page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` holds redirects and canonical links as ``src`` and ``dst`` URLs.  A URL with a
    rule keeps the rule's verdict.  Another one is blocked if some URL of its group of aliases
    is blocked by a rule and none is allowed by one, and allowed otherwise.  A page with a null
    URL has an empty host and path and is allowed.  Repeated pages give repeated rows."""
    def judged(url: str) -> Column:
        return matching_rule(url_host(F.col(url)), url_path(F.col(url)), rules)

    groups = connected_components(links.select("src", "dst"))
    decided = groups.withColumn("own", judged("node")["verdict"]).groupBy("component").agg(
        F.max(F.col("own") == ALLOW).alias("allowed"), F.max(F.col("own") == BLOCK).alias("blocked"))
    blocked = groups.join(decided.where("blocked and not coalesce(allowed, false)"), "component").select(
        F.col("node").alias("url"), F.lit(BLOCK).alias("carried"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    return (pages.select("page_id", "url").join(blocked, "url", "left")
            .withColumn("own", judged("url"))
            .select("page_id", host.alias("host"), path.alias("path"), F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "carried", F.lit(ALLOW)).alias("verdict")))
