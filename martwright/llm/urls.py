"""Allow and block decisions for URLs that follow redirects and canonical links.

Explicit rules name a host and the start of a path. A URL that no rule fits takes the decision
of its aliases: pages that redirect to each other or name each other as canonical form one
component of the link graph. An explicit allow anywhere in it wins over a block, and a component
without either is allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import keep
from martwright.llm.components import connected

ALLOW, BLOCK = "allow", "block"

_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_URL = r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)"""
_SITE = "^[^:/?#]+://[^/?#]*"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for texts without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _page(url: Column) -> Column:
    """The page that a URL leads to: without its fragment, A-Z in scheme and host in lower case."""
    page = F.substring_index(url, "#", 1)
    site = F.regexp_extract(page, _SITE, 0)
    lower = F.translate(site, string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(lower, F.substr(page, F.length(site) + 1))


def _without_dots(target: Column) -> Column:
    """A path from the root, and what follows it, with its ``.`` and ``..`` steps taken."""
    whole = F.regexp_extract(target, "^[^?#]*", 0)
    steps = F.split(F.substr(whole, F.lit(2)), "/")
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    # A last step of dots leads to a folder.
    folder = F.when(F.element_at(steps, -1).isin(".", ".."), F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>")
    )
    return F.concat(F.lit("/"), F.array_join(F.concat(taken, folder), "/"), F.substr(target, F.length(whole) + 1))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) of the canonical link and the refresh redirect in each page's HTML.

    Relative targets start from the page's folder. Targets such as ``mailto:`` that are no pages are left out.
    """
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _REFRESH_URL, 1),
    )
    found = pages.select("url", F.explode(targets).alias("to")).where("url is not null and `to` != ''")
    target = F.regexp_replace("to", "&amp;", "&")
    scheme = F.substring_index("url", "://", 1)
    site = F.concat(scheme, F.lit("://"), host(F.col("url")))
    own = path(F.col("url"))
    folder = F.concat(F.lit("/"), F.regexp_extract(own, "^/(.*/)?", 1))
    absolute = (
        F.when(target.rlike(_SITE), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | ~F.col("url").rlike(_SITE), None)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, _without_dots(target)))
        .when(target.startswith("?"), F.concat(site, own, target))
        .when(target.startswith("#"), F.col("url"))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, target))))
    )
    return found.select(F.col("url").alias("source"), absolute.alias("target")).where("target is not null")


def _explicit(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, rule_verdict) of the longest rule that fits each URL; URLs without one are left out."""
    labels = F.size(F.split("host", r"\."))
    domains = F.transform(
        F.sequence(F.lit(1), labels),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    fitting = (
        urls.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
        .withColumn("domain", F.explode(domains))
        .join(
            rules.select(
                F.col("host").alias("domain"), F.col("path").alias("start"), F.col("verdict").alias("own")
            ),
            "domain",
        )
        .where(F.col("path").startswith(F.col("start")))
        .withColumn("rule", F.concat("domain", "start"))
    )
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "own"))
    return fitting.groupBy("url").agg(longest.alias("r")).select(
        "url", F.col("r.rule").alias("rule"), F.col("r.own").alias("rule_verdict")
    )


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``pages`` with host, path, rule and verdict for each row's url.

    ``rules`` has host, path and verdict; a rule fits its host and all subdomains and every path that
    starts with its own, and the longest wins. If one rule is given twice, allow and block, it blocks.
    ``links`` has source and target URLs. ``rule`` is null where none fits. Null URLs and texts
    without ``://`` have an empty host and path and are allowed.
    """
    edges = keep(
        links.select(_page(F.col("source")).alias("source"), _page(F.col("target")).alias("target")), "url_links"
    )
    component = connected(edges, "source", "target")
    urls = (
        pages.select("url")
        .union(edges.select("source"))
        .union(edges.select("target"))
        .where("url is not null")
        .distinct()
    )
    explicit = keep(_explicit(urls, rules), "url_rules")
    inherited = (
        explicit.select(_page(F.col("url")).alias("node"), "rule_verdict")
        .join(component, "node")
        .groupBy("component")
        .agg(F.min("rule_verdict").alias("inherited"))  # "allow" sorts before "block"
        .join(component, "component")
        .select("node", "inherited")
    )
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (
        pages.select(*own)
        .join(explicit, "url", "left")
        .withColumn("node", _page(F.col("url")))
        .join(inherited, "node", "left")
        .select(
            *own,
            host(F.col("url")).alias("host"),
            path(F.col("url")).alias("path"),
            "rule",
            F.coalesce("rule_verdict", "inherited", F.lit(ALLOW)).alias("verdict"),
        )
    )
