"""Allow and block rules for web addresses, carried over to aliases.

An address takes the decision of the longest rule that fits it. An address that
no rule fits takes the decision of its aliases: addresses connected to it by
redirects and canonical links, in either direction and over any distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import stage


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def resolve(base: Column, target: Column) -> Column:
    """The full address that ``target`` means on the page ``base``, with dot segments in relative ones resolved."""
    page = F.regexp_replace(base, r"(?s)[?#].*$", "")
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/]*)", 1)
    folder = F.regexp_replace(path(page), r"[^/]*$", "")
    own, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    full = F.when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    # A last dot segment names a folder.
    parts = F.split(F.regexp_replace(full, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, x: (
        F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(F.concat(done, F.array(x)))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"^([^:/]*:)", 1), target))
            .when(own == "", F.concat(page, rest))
            .otherwise(F.concat(site, F.array_join(kept, "/"), rest)))


def link_edges(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(source, target)`` addresses that pages declare to be the same resource.

    These are ``<link rel="canonical">`` and ``<meta http-equiv="refresh">``
    targets, relative ones resolved against the page's address, plus each address's own form without fragment and with ``https``,
    which servers commonly redirect to.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    links = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)(<link\b[^>]*+>)")),
                     lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    hops = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)(<meta\b[^>]*+>)")),
                    lambda t: t.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    named = F.concat(F.transform(links, lambda t: F.regexp_extract(t, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
                     F.transform(hops, lambda t: F.regexp_extract(t, r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)))
    named = F.transform(F.filter(named, lambda t: t != ""), lambda t: resolve(F.col(url_column), t))
    plain = F.regexp_replace(F.regexp_replace(F.col(url_column), r"(?s)#.*$", ""), "^http://", "https://")
    targets = F.filter(F.concat(named, F.array(plain)), lambda t: t.contains("://"))
    return (pages.where(F.col(url_column).isNotNull())
            .select(F.col(url_column).alias("source"), F.explode(targets).alias("target"))
            .where("source <> target"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for each distinct ``url`` that a rule fits.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the
    address's path starts with the rule's. The longest wins; block wins a tie.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = urls.select("url").distinct().select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    fits = (parts.select("url", "path", F.explode(suffixes).alias("rule_host")).join(rule, "rule_host")
            .where(F.startswith("path", "rule_path")))
    name = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(name), F.col("verdict"), name.alias("rule")))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(urls: DataFrame, rules: DataFrame, edges: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for every distinct address of ``urls``.

    ``verdict`` is the fitting rule's. Without one it is ``allow`` if any alias
    is explicitly allowed, else ``block`` if any is blocked, else ``allow``.
    Aliases that occur only in ``edges`` are judged too. A null address matches
    no rule and has no alias.
    """
    spark = urls.sparkSession
    groups = stage(spark, connected_components(edges, "source", "target"), "aliases")
    known = urls.select("url").distinct()
    everything = known.union(groups.select(F.col("node").alias("url"))).where("url is not null")
    ruled = stage(spark, matching_rules(everything, rules), "ruled")
    decided = (groups.join(ruled, groups["node"] == ruled["url"]).groupBy("component")
               .agg(F.min("verdict").alias("alias_verdict")))
    inherited = groups.join(decided, "component").select(F.col("node").alias("url"), "alias_verdict")
    return (known.join(ruled, "url", "left").join(inherited, "url", "left")
            .select("url", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict")))
