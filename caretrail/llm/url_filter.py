"""Allowing and blocking pages by URL rules, with blocks passed on to a page's aliases.

Redirects and canonical links join addresses into connected components, each of which is one resource under
several names. Everything is a built-in expression, aggregate or join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.components import connected_components
from caretrail.llm.tables import ScratchDir, materialize
from caretrail.llm.urls import (
    extract_alias_links,
    strip_redirect_variants,
    normalize_url,
    url_host,
    url_path,
)
from caretrail.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, action string"


def _find_matching_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Each `host` and `path` with the `domain`, `prefix` and `action` of every rule that fits it.

    A path is cut to each length that its domain's rules have, and looked up by equality. So a site with many
    pages and many rules never pairs the ones with the others.
    """
    deepest = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *[F.substring_index("host", ".", -depth) for depth in range(1, deepest + 1)]
        )
    )
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    ruled = skew_join(
        places.withColumn("domain", F.explode(domains)), lengths, "domain", "inner"
    )
    cut = ruled.selectExpr("host", "path", "domain", "explode(lengths) AS length")
    prefixes = cut.selectExpr("host", "path", "domain", "left(path, length) AS prefix")
    actions = rules.groupBy("domain", "prefix").agg(F.min("action").alias("action"))
    return skew_join(prefixes, actions, ["domain", "prefix"], "inner")


def _with_longest_matching_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest `rule` that fits each row's `host` and `path`, and its `action`; null if none fits."""
    usable = rules.where(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        url_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
        "action",
    )
    fitting = _find_matching_rules(rows.select("host", "path"), usable)
    rule = F.concat("domain", "prefix")
    winner = F.min(F.struct(-F.length(rule), "action", rule.alias("rule"))).alias(
        "winner"
    )
    winners = (
        fitting.groupBy("host", "path")
        .agg(winner)
        .select("host", "path", "winner.rule", "winner.action")
    )
    return skew_join(rows, winners, ["host", "path"])


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "node": normalize_url(url)}
    ).drop("url")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    common_redirects: bool = True,
) -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, `rule`, `verdict`, `alias_group` and `alias_rule`.

    `pages` has `page_id`, `url` and `html`, and `rules` has `host`, `path` and an `action`, which is `allow`
    or `block`. A rule fits its host and all subdomains if the URL's path starts with its own. The longest
    rule wins, and `allow` wins a tie. A page that has a rule gets its action as the verdict.

    Any other page is blocked if an alias of it is blocked by a rule and none is allowed by one; `alias_rule`
    is the rule that decided. Aliases come from the pages' canonical links and meta refreshes, from the
    crawler's `redirects` (`url`, `target`), and with `common_redirects` from `plain_address`. They need
    not be pages themselves. `alias_group` is the smallest address among them.

    A URL that is null or has no `://` has an empty host and path, no rule and no alias, and is allowed.
    Null HTML declares nothing. Rules without a host or with another action are ignored, and a null path is
    empty. Page ids are only handed on, null or repeated as they may be. No pages give no rows.
    """
    links = extract_alias_links(pages)
    links = (
        links
        if redirects is None
        else links.unionByName(redirects.select("url", "target"))
    )
    with ScratchDir(pages.sparkSession) as scratch:
        links = scratch.table(links)
        linked = links.select(F.explode(F.array("url", "target")).alias("url"))
        crawled = pages.select("page_id", "url", F.lit(True).alias("is_page"))
        urls = scratch.table(
            _with_longest_matching_rule(
                _with_url_parts(crawled.unionByName(linked, allowMissingColumns=True)),
                rules,
            )
        )

        edges = links.select(
            normalize_url(F.col("url")), normalize_url(F.col("target"))
        )
        if common_redirects:
            edges = edges.union(
                urls.select("node", strip_redirect_variants(F.col("node")))
            )
        grouped = skew_join(urls, connected_components(edges, scratch), "node")
        grouped = grouped.withColumn("alias_group", F.coalesce("component", "node"))
        # `allow` sorts before `block`, which gives it precedence.
        strongest = F.min(F.struct("action", "rule")).alias("inherited")
        groups = grouped.where("rule IS NOT NULL").groupBy("alias_group").agg(strongest)
        judged = skew_join(grouped.where("is_page"), groups, "alias_group").select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("action", "inherited.action", F.lit(ALLOW)).alias("verdict"),
            "alias_group",
            F.when(F.isnull("rule"), F.col("inherited.rule")).alias("alias_rule"),
        )
        return materialize(judged)
