"""URL allowlist and blocklist filtering, with blocks propagated to a page's aliases.

A blocklist is easy to bypass with a mirror or a link shortener. URLs linked by redirects or
canonical links are therefore grouped into connected components, and a block on one URL applies to
its whole component. Only DataFrame operations are used; no Python runs on the executors.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedaudit.frames import prepare_lookup, materialize
from feedaudit.llm.components import connected_components
from feedaudit.llm.urls import (
    address_of,
    extract_alias_targets,
    extract_host,
    lower_ascii,
    extract_path,
)

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """``action``, ``host`` and ``path`` from a few pairs such as ``("block", "example.com/en/")``.

    Read a long list from a table with those columns instead.
    """
    rows = []
    for action, rule in rules:
        if action not in (ALLOW, BLOCK):
            raise ValueError(
                f"The action of {rule} is {action!r}, not {ALLOW!r} or {BLOCK!r}"
            )
        host, slash, path = rule.partition("/")
        rows.append(F.struct(F.lit(action), F.lit(host), F.lit(slash + path)))
    rule_array = F.array(*rows).cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``action`` for each distinct matched ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties going to allow. A null rule path matches every path;
    rules with no host or an unknown action are ignored.
    """
    valid_rules = prepare_lookup(
        rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")).select(
            lower_ascii(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            "action",
        )
    )
    max_depth = valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = [
        F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    rule = F.concat("domain", "prefix").alias("rule")
    precedence = F.struct(F.length(rule), F.col("action") == ALLOW, rule, "action")
    url = F.col("url")
    return (
        urls.select(
            url, extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
        .join(valid_rules, "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(precedence).alias("winner"))
        .select("url", "winner.rule", "winner.action")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_by`` and ``url``.

    A direct rule match takes precedence, so an explicit allow overrides any block on the page's
    aliases. An unmatched page is blocked if a rule blocks any URL in its component, crawled or
    not, and ``blocked_by`` holds that rule; otherwise it is allowed. Allows do not propagate, as a
    mirror could then evade a block by declaring an allowed page as its canonical URL.

    Connected components are built from the pages' canonical links and meta refreshes, and from
    ``redirects``, a crawler log with the columns ``url`` and ``target``.

    A URL that is null or has no ``://`` has an empty host and path, has no aliases and is
    allowed. Null HTML yields no links. Rows with null or duplicate ids are classified normally.
    Other columns are ignored.
    """
    crawled = materialize(
        pages.select(
            F.col(id_column).alias("id"), *_url_and_targets(url_column, html_column)
        )
    )
    verdicts = _compute_verdicts(crawled, rules, redirects)
    return crawled.join(prepare_lookup(verdicts), "url", "left").select(
        F.col("id").alias(id_column),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "blocked_by",
        "url",
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Filter out rows that ``classify_urls`` would block, leaving the input columns unchanged."""
    verdicts = _compute_verdicts(
        materialize(pages.select(*_url_and_targets(url_column, html_column))),
        rules,
        redirects,
    )
    blocked = prepare_lookup(verdicts.filter(F.col("verdict") == BLOCK).select("url"))
    return pages.join(blocked, pages[url_column] == blocked["url"], "left_anti")


def _url_and_targets(url_column: str, html_column: str) -> list[Column]:
    url = F.col(url_column).cast("string")
    return [
        url.alias("url"),
        extract_alias_targets(url, F.col(html_column).cast("string")).alias("targets"),
    ]


def _compute_verdicts(
    crawled: DataFrame, rules: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Return ``rule``, ``verdict`` and ``blocked_by`` per ``url`` with a direct or inherited rule."""
    links = crawled.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    edge_columns = [
        address_of(F.col("url")).alias("left"),
        address_of(F.col("target")).alias("right"),
    ]
    components = prepare_lookup(connected_components(links.select(*edge_columns)))

    linked_urls = links.select(F.explode(F.array("url", "target")).alias("url"))
    urls = materialize(crawled.select("url").unionByName(linked_urls).distinct())
    url_rules = materialize(
        urls.join(matching_rules(urls, rules), "url", "left")
        .withColumn("node", address_of(F.col("url")))
        .join(components, "node", "left")
        .select(
            "url", "rule", "action", F.coalesce("component", "node").alias("component")
        )
    )
    blocked_components = (
        url_rules.filter(F.col("action") == BLOCK)
        .groupBy("component")
        .agg(F.min("rule").alias("block"))
    )
    inherited_block = F.when(F.col("rule").isNull(), F.col("block"))
    return (
        url_rules.join(prepare_lookup(blocked_components), "component", "left")
        .filter(F.coalesce("rule", "block").isNotNull())
        .select(
            "url",
            "rule",
            F.coalesce("action", F.lit(BLOCK)).alias("verdict"),
            inherited_block.alias("blocked_by"),
        )
    )
