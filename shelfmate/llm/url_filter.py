"""URL allowlist and blocklist filtering, with blocks propagated to aliases.

A blocked site must not bypass the filter under another URL. URLs connected by redirects or
canonical links, in either direction and over any number of hops, identify the same resource. If a
rule blocks one of them, all are blocked except those that a rule explicitly allows.
"""

import re
import string
from collections.abc import Iterable
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from shelfmate.llm.components import components
from shelfmate.sources.scratch import Sized, materialize

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip them; the group captures a link or meta tag.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a rules DataFrame from pairs such as ``("block", "example.com/ads/")``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        host, slash, path = rule.partition("/")
        rows.append({"host": host, "path": slash + path, "verdict": verdict})
    schema = pa.schema((name, pa.string()) for name in ("host", "path", "verdict"))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``
    for each input row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains by path prefix. The longest matching rule applies, and allow takes precedence in a
    tie. A page with no matching rule is blocked if any alias is, and ``blocked_alias`` then holds
    the lexicographically smallest blocked alias. Otherwise the page is allowed.

    Aliases come from the canonical links and meta refresh redirects in each page's ``html``, and
    from ``redirects``, a crawler log with the columns ``url`` and ``target``. They need not appear
    in ``pages``. URL comparison ignores the scheme, fragment and host case. A URL that is null or
    lacks ``://`` has an empty host and path and no aliases. Rules containing a null are ignored.
    """
    valid_rules = rules.select(
        _ascii_lower(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    rules = materialize(valid_rules)
    tags = F.filter(
        regexp_extract_all("html", lit(_HEAD_TAGS_PATTERN), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    page_tags = materialize(pages.select("page_id", "url", tags.alias("tags"))).frame
    links = page_tags.select("url", explode("tags").alias("tag"))
    links = links.select(
        "url", arrow_udf(_resolve_targets, "string")("url", "tag").alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))

    blocked_aliases = _find_blocked_aliases(links, rules).as_lookup()
    classified = _apply_rules(page_tags.drop("tags"), rules)
    inherited_block = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "verdict", when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
    )
    return classified.join(
        blocked_aliases, _normalize_url("url") == col("node"), "left"
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )


def _find_blocked_aliases(links: DataFrame, rules: Sized) -> Sized:
    """Map each ``node`` in a connected component with blocked URLs to the smallest such URL."""
    nodes = components(
        links.select(_normalize_url("url"), _normalize_url("target"))
    ).frame
    classified = _apply_rules(
        nodes.withColumn("url", concat(lit("://"), "node")), rules
    )
    blocked = classified.filter(col("verdict") == BLOCK)
    blocked = materialize(
        blocked.groupBy("root").agg(F.min("node").alias("blocked_alias"))
    )
    return materialize(nodes.join(blocked.as_lookup(), "root").drop("root"))


def _apply_rules(urls: DataFrame, rules: Sized) -> DataFrame:
    """Add ``host``, ``path``, and the best matching ``rule`` and ``verdict`` (null if unmatched).

    Rules are looked up once per distinct host rather than once per URL.
    """
    urls = urls.withColumns(
        {
            "host": _ascii_lower(_extract_url_part("url", 1)),
            "path": _extract_url_part("url", 2),
        }
    )
    label_counts = sequence(lit(1), size(split("host", r"\.")))
    domains = urls.select("host").distinct().withColumn("labels", explode(label_counts))
    domains = domains.selectExpr(
        "host", "substring_index(host, '.', -labels) AS domain"
    )
    rule = concat("domain", "path").alias("rule")
    ranked_rule = struct((-length(rule)).alias("rank"), "verdict", rule, "path")
    host_rules = materialize(
        domains.join(rules.as_lookup(), "domain")
        .groupBy("host")
        .agg(sort_array(collect_set(ranked_rule)).alias("rules"))
    )
    best_match = get(
        F.filter("rules", lambda item: col("path").startswith(item["path"])), 0
    )
    classified = urls.join(host_rules.as_lookup(), "host", "left").withColumn(
        "best", best_match
    )
    return classified.select(*urls.columns, "best.rule", "best.verdict")


def _extract_url_part(url: str, group_idx: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_idx), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: str) -> Column:
    host = _ascii_lower(_extract_url_part(url, 1))
    path = _extract_url_part(url, 2)
    query = _extract_url_part(url, 3)
    return when(host != "", concat(host, when(path == "", "/").otherwise(path), query))


def _resolve_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_target, urls.to_pylist(), tags.to_pylist()), pa.string()
    )


def _resolve_target(url: str | None, tag: str) -> str | None:
    """Resolve the target of a canonical link or meta refresh tag against the page's ``url``."""
    attributes = {}
    parser = HTMLParser()
    parser.handle_starttag = lambda _, attrs: attributes.update(
        attr for attr in attrs if attr[1]
    )
    parser.feed(f"<{tag}>")
    target = None
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        match = _REFRESH_TARGET_PATTERN.match(attributes.get("content", ""))
        target = match and match[1]
    try:
        return urljoin(url, target.strip()) if url and target else None
    except ValueError:
        return None
