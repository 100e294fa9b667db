"""Allow or block pages based on their URL and on the aliases found through redirects and canonical links."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from voxelmill.cluster import materialize, salted_join
from voxelmill.functions.kernels import create_local_df
from voxelmill.llm import frames
from voxelmill.llm.frames import add_columns, skew_aware_join
from voxelmill.operators.graphs import find_connected_components

MAX_EDGES_PER_TASK = 100_000

# Captures link and meta tags. Comments and scripts are also matched so that any tags inside them are skipped.
_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build rules (`host`, `path`, `verdict`) from strings like `example.com/news/`. A bare host matches all paths."""
    rules = [(*rule.partition("/"), "allow") for rule in allow] + [
        (*rule.partition("/"), "block") for rule in block
    ]
    rows = [(host, slash + path, verdict) for host, slash, path, verdict in rules]
    return create_local_df(spark, rows, "host string, path string, verdict string")


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page (`page_id`, `url`, `html`) a `verdict` of allow or block.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest matching
    `rule` wins, and allow wins ties. Pages with no matching rule inherit a verdict from their aliases: the URLs
    connected to theirs, in either direction, by canonical links, meta refresh tags and the crawler's `redirects`
    (`source`, `target`). Such a page is allowed if a rule allows any alias, otherwise blocked if a rule blocks any
    alias, and otherwise allowed. `alias_rule` holds the inherited rule. Aliases do not have to appear in `pages`,
    and are compared after applying `normalize_url`.

    A URL that is null or lacks `://` has an empty `host` and `path`, has no aliases, and is allowed. Null HTML
    yields no links. Rules and redirects containing nulls are ignored. Each input row produces one output row,
    including duplicates and rows with a null ID. Other columns are dropped. Empty input produces empty output.
    """
    rules = materialize(
        rules.select(_ascii_lower("host").alias("host"), "path", "verdict")
        .dropna()
        .distinct(),
        "rules",
    )
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    edges = (
        links.select(
            normalize_url("source").alias("a"), normalize_url("target").alias("b")
        )
        .filter("a != b")
        .distinct()
    )
    components = find_connected_components(
        edges.withColumn("graph", lit(0)), ["graph"], MAX_EDGES_PER_TASK
    ).drop("graph")

    matched = _with_longest_matching_rule(
        pages.groupBy("page_id", "url", normalize_url("url").alias("node")).count(),
        "url",
        rules,
    )
    aliases = materialize(_resolve_alias_verdicts(components, rules), "aliases")
    joined = _adaptive_left_join(
        matched, aliases, ["node"], _size("node", "alias.rule")
    )
    return joined.select("*", explode(sequence(lit(1), "count"))).select(
        "page_id",
        *_split_host_and_path("url"),
        "rule",
        coalesce("verdict", "alias.verdict", lit("allow")).alias("verdict"),
        when(isnull("rule"), col("alias.rule")).alias("alias_rule"),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the `source` and `target` of each canonical link and meta refresh tag, resolving relative targets."""

    def get_attribute(name: str) -> Column:
        value = regexp_extract(
            "tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
        )
        return btrim(value, lit("\"' \t\r\n"))

    def resolve_targets(sources: pa.Array, targets: pa.Array) -> tuple:
        return (
            [
                _resolve_url(*pair)
                for pair in zip(sources.to_pylist(), targets.to_pylist())
            ],
        )

    exploded_tags = explode(regexp_extract_all("html", lit(_TAGS)))
    tags = pages.select(col("url").alias("source"), exploded_tags.alias("tag"))
    canonical_url = when(
        get_attribute("rel").rlike(r"(?i)(^|\s)canonical($|\s)"), get_attribute("href")
    )
    refresh_url = regexp_extract(
        get_attribute("content"), r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?(.*)""", 1
    )
    target = canonical_url.when(
        lower(get_attribute("http-equiv")) == "refresh", refresh_url
    )
    links = tags.select("source", target.alias("target")).filter(
        "source IS NOT NULL AND target != ''"
    )
    return add_columns(links, resolve_targets, "target string", "source", "target")


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL to `://` followed by its host, path and query.

    The scheme, its default port and the fragment are dropped, and an empty path becomes `/`.
    """
    default_port = (
        r"(?i)^(?:(http://[^/?#]*):(?:80)?|(https://[^/?#]*):(?:443)?)(?=[/?#]|\z)"
    )
    host, path = _split_host_and_path(regexp_replace(url, default_port, "$1$2"))
    suffix = concat(
        coalesce(nullif(path, lit("")), lit("/")),
        regexp_extract(url, r"://[^?#]*([^#]*)", 1),
    )
    return when(contains(url, lit("://")), concat(lit("://"), host, suffix))


def _split_host_and_path(url: Column | str) -> tuple[Column, Column]:
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _size(*col_names: str) -> Column:
    return octet_length(concat_ws("", *col_names))


def _resolve_url(source: str, target: str) -> str | None:
    with suppress(ValueError):
        return urljoin(source, unescape(target))


def _adaptive_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], extra_bytes: Column
) -> DataFrame:
    """Left join `lookup_df`, using a broadcast join if its measured size is small and a salted join otherwise."""
    if (
        lookup_df.select(F.sum(extra_bytes + 32)).first()[0] or 0
    ) <= frames.MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), join_keys, "left")
    return salted_join(df, lookup_df.hint("merge"), join_keys, df.columns, "left")


def _resolve_alias_verdicts(components: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `node` with its component's winning verdict and rule, if any, as `alias`. Allow overrides block."""
    winning_rule = F.min(when(col("rule").isNotNull(), struct("verdict", "rule")))
    matched = _with_longest_matching_rule(components, "node", rules)
    verdicts = matched.groupBy("root").agg(
        winning_rule.alias("alias"), count("*").alias("uses")
    )
    verdicts = materialize(verdicts.filter("alias IS NOT NULL"), "alias_classes")
    return skew_aware_join(
        components, verdicts, "root", col("node"), "inner", _size("root", "alias.rule")
    ).drop("root")


def _with_longest_matching_rule(
    df: DataFrame, url_col: str, rules: DataFrame
) -> DataFrame:
    """Add the longest `rule` that matches `url_col`, and its `verdict`. Input rows must be distinct.

    Each URL is expanded to its host and parent domains, and its path is truncated to each rule path length for that
    domain. Matching is then an equi-join, so a page needs only a few lookups even if its site has a million rules.
    """
    max_depth = rules.select(F.max(size(split("host", r"\.")))).first()[0] or 1
    rules = rules.select(
        col("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    host, path = _split_host_and_path(url_col)
    domains = array(
        *(substring_index(host, ".", -depth) for depth in range(1, max_depth + 1))
    )
    candidates = df.select("*", path, explode(array_distinct(domains)).alias("domain"))
    candidates = _adaptive_left_join(
        candidates, prefix_lengths, ["domain"], _size("domain")
    )
    candidates = candidates.withColumn("prefix", left("path", "length"))
    candidates = _adaptive_left_join(
        candidates, rules, ["domain", "prefix"], _size("domain", "prefix")
    )

    rule = concat("domain", "prefix").alias("rule")
    sort_key = when(isnotnull("verdict"), struct(-length(rule), "verdict", rule))
    best_matches = candidates.groupBy(*df.columns).agg(F.min(sort_key).alias("best"))
    return best_matches.select(*df.columns, "best.rule", "best.verdict")
