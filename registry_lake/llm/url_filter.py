"""Allow or block pages by URL, propagating blocks to each page's aliases.

URLs linked by redirects or canonical links are aliases of the same page. Alias groups are the
connected components of that link graph.
"""

from __future__ import annotations

import html as markup
from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import let
from registry_lake.llm.frames import (
    Columns,
    unique_column_name,
    sanitize_text,
    with_arrow_columns,
)
from registry_lake.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    RuleIndex,
    host_and_path,
    normalised,
)
from registry_lake.operators.graph import connected_components
from registry_lake.operators.skew import salted_lookup_join
from registry_lake.scratch import Workspace, checkpoint

_RULE_MATCH_SCHEMA = "struct<verdict: string, name: string>"

_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link(?=[^<>]*?\srel\s*=\s*["']?\s*canonical\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
)
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*?\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s<>]+)"""
)


def extract_aliases(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``(url, target)`` for each page's canonical link and meta refresh, as absolute URLs.

    Tags inside comments and scripts are ignored. Pages with a null URL or null HTML yield no rows.
    """

    def extract_targets(page_html: Column) -> Column:
        return F.array(
            *(
                F.regexp_extract(page_html, pattern, 1)
                for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
            )
        )

    def resolve_targets(bases: pa.Array, references: pa.Array) -> Columns:
        return {
            "target": list(map(_resolve_url, bases.to_pylist(), references.to_pylist()))
        }

    targets = F.array_remove(
        let(
            F.regexp_replace(sanitize_text(html), _COMMENT_OR_SCRIPT_PATTERN, ""),
            extract_targets,
        ),
        "",
    )
    links = pages.filter(F.col(url).isNotNull()).select(
        sanitize_text(url).alias("url"), F.explode(targets).alias("target")
    )
    return with_arrow_columns(
        links, resolve_targets, [F.col("url"), F.col("target")], "target string"
    )


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], aliases: DataFrame, *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` columns.

    ``aliases`` has ``url`` and ``target`` columns, from crawl redirects, ``extract_aliases``, or
    both. The longest ``rule`` matching the raw URL sets the verdict, falling back to the longest
    match for the normalized URL. If neither matches, the page is blocked when a rule blocks one of
    its aliases and no rule allows any; aliases need not have been crawled. ``alias_rule`` names the
    fallback rule applied when ``rule`` is null. All other pages are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Aliases with
    such a URL are ignored. Duplicate rows get the same verdict.
    """
    rule_index = RuleIndex(rules)
    url_key_col = unique_column_name(pages, "_address")
    group_rule_col = unique_column_name(pages, "_inherited")

    def match_batch(urls: pa.Array) -> Columns:
        raw_urls = urls.to_pylist()
        hosts, paths = map(list, zip(*map(host_and_path, raw_urls)))
        normalized_urls = list(map(normalised, raw_urls))
        return {
            "host": hosts,
            "path": paths,
            "rule": _match_rules(rule_index, raw_urls),
            "alias_rule": _match_rules(rule_index, normalized_urls),
            url_key_col: normalized_urls,
        }

    schema = f"host string, path string, rule {_RULE_MATCH_SCHEMA}, alias_rule {_RULE_MATCH_SCHEMA}, {url_key_col} string"
    pages_with_rules = with_arrow_columns(
        pages, match_batch, [sanitize_text(url)], schema
    )
    group_rules = _match_alias_groups(aliases, rule_index).toDF(
        url_key_col, group_rule_col
    )
    direct_rule = F.col("rule")
    alias_rule = F.coalesce("alias_rule", group_rule_col)
    output_cols = {
        "rule": direct_rule["name"],
        "alias_rule": F.when(direct_rule.isNull(), alias_rule["name"]),
        "verdict": F.coalesce(
            direct_rule["verdict"], alias_rule["verdict"], F.lit(ALLOW)
        ),
    }
    return (
        salted_lookup_join(pages_with_rules, group_rules, [url_key_col])
        .withColumns(output_cols)
        .drop(url_key_col, group_rule_col)
    )


def _match_alias_groups(aliases: DataFrame, rule_index: RuleIndex) -> DataFrame:
    """Return ``(node, ruling)`` for each normalized URL whose alias group has a rule match."""

    def normalize_edges(urls: pa.Array, targets: pa.Array) -> Columns:
        return {
            "node": list(map(normalised, urls.to_pylist())),
            "other": list(map(normalised, targets.to_pylist())),
        }

    def match_nodes(nodes: pa.Array) -> Columns:
        return {"ruling": _match_rules(rule_index, nodes.to_pylist())}

    input_cols = [sanitize_text("url"), sanitize_text("target")]
    with Workspace(aliases.sparkSession, "aliases") as workspace:
        edges = with_arrow_columns(
            aliases, normalize_edges, input_cols, "node string, other string"
        )
        components = connected_components(
            workspace.stage(edges.select("node", "other"))
        )
        members = components.union(
            components.select("component", "component").distinct()
        )
        members = workspace.stage(
            with_arrow_columns(
                members, match_nodes, [F.col("node")], f"ruling {_RULE_MATCH_SCHEMA}"
            )
        )
        allow_rule, block_rule = (
            F.min(F.when(F.col("ruling.verdict") == verdict, F.col("ruling")))
            for verdict in (ALLOW, BLOCK)
        )
        component_rules = workspace.stage(
            members.filter(F.col("ruling").isNotNull())
            .groupBy("component")
            .agg(F.coalesce(allow_rule, block_rule).alias("ruling"))
        )
        propagated_rules = salted_lookup_join(
            members.drop("ruling"), component_rules, ["component"], "inner"
        )
        return checkpoint(propagated_rules.select("node", "ruling"))


def _match_rules(
    rule_index: RuleIndex, urls: Iterable[str | None]
) -> list[tuple[str, str] | None]:
    rules = (rule_index.fitting(*host_and_path(url)) for url in urls)
    return [(rule.verdict, rule.name) if rule else None for rule in rules]


def _resolve_url(base: str, reference: str) -> str | None:
    try:
        return urljoin(base, markup.unescape(reference))
    except ValueError:
        return None
