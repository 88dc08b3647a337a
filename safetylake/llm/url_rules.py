"""Allow and block rules for URLs, carried over to their redirect and canonical aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safetylake.llm.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Query parameters that only say where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|ref|gclid|fbclid)=[^&#]*&?"
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def normal_form(url: Column) -> Column:
    """The address that a site's usual redirects lead to.

    https, host without ``www.`` or ``m.``, no fragment, tracking parameters, ``.html`` or
    trailing slash. Null where there is no host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path, query))


def link_targets(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(url, target): canonical links and immediate refreshes that pages declare."""
    raw = F.col("html")
    canonical = F.regexp_extract(F.regexp_extract(raw, CANONICAL_TAG, 0),
                                 r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(raw, REFRESH_TAG, 0),
                               r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    root = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^/?#]*(?=/))*)", 1)
    target = (F.when(F.col("to").contains("://"), F.col("to"))
              .when(F.col("to").startswith("//"), F.concat(F.lit("https:"), "to"))
              .when(F.col("to").startswith("/"), F.concat(root, "to"))
              .otherwise(F.concat(folder, F.lit("/"), "to")))
    return (pages.select(F.col(url).alias("url"), F.col(html).alias("html"))
            .where(F.col("url").isNotNull() & raw.rlike(r"(?i)rel\s*=\s*[\"']?canonical|http-equiv"))
            .select("url", F.explode(F.array(canonical, refresh)).alias("to"))
            .withColumn("to", F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&"))
            .where("to != ''").select("url", target.alias("target")))


def matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, host, path, rule, action) for distinct ``urls``; rule and action null where none fits.

    A rule fits its host and all hosts below it when the path starts with the rule's path; of
    several the longest wins, and allow before block among equals. Each host is looked up once
    for each of its suffixes, so a long rule list is joined by key and never compared with
    every url.
    """
    urls = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("action").alias("_action"), F.col("host").alias("_host"),
                         F.col("path").alias("_path"))
    rule = F.concat("_host", "_path")
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("_action") == "allow").alias("allow"),
                          rule.alias("rule"), F.col("_action").alias("action")))
    found = (urls.select("url", "path", F.explode(suffixes).alias("_host")).join(rules, "_host")
             .where(F.col("path").startswith(F.col("_path"))).groupBy("url").agg(best.alias("best")))
    return urls.join(found, "url", "left").select("url", "host", "path", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, *,
               usual_redirects: bool = True, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    A page whose url fits a rule gets that rule's action. Others follow their aliases: urls are
    linked with the canonical and redirect targets that their pages declare, with ``links``
    (from, to: for example a crawler's redirect log) and, with ``usual_redirects``, all of these with
    the form that a site's usual redirects lead to (see ``normal_form``). If any url of such a group is explicitly allowed the rest are allowed, else if any
    is blocked they are blocked, else allowed.

    A null url, or one without ``://``, has empty host and path, no rule, and is allowed.
    Repeated pages give repeated rows; an empty table gives an empty result. ``rules`` has
    action (allow or block), host and path.
    """
    known = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    edges = link_targets(pages, url, html)
    if links is not None:
        edges = edges.union(links.select(*links.columns[:2]))
    if usual_redirects:
        ends = edges.select(F.explode(F.array("url", "target")).alias("url")).where("url is not null")
        edges = edges.union(known.union(ends).distinct().select("url", normal_form(F.col("url"))))
    targets = edges.select(F.explode(F.array("url", "target")).alias("url")).where("url is not null")
    judged = matching_rule(known.union(targets).distinct(), rules)
    groups = connected_components(edges)
    member = judged.join(groups, F.col("url") == F.col("node"), "left")
    verdicts = (member.where("action is not null and component is not null").groupBy("component")
                .agg(F.max(F.col("action") == "allow").alias("allowed")))
    alias = F.when(F.col("allowed") | F.col("allowed").isNull(), "allow").otherwise("block")
    by_url = (member.join(verdicts, "component", "left")
              .select("url", "rule", F.coalesce("action", alias).alias("verdict")))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    return (rows.join(by_url, "url", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
