"""URL filtering that follows redirects and canonical links.

A blocked page is often reachable under other URLs, such as a mirror, a short link or a moved site. Redirects and
canonical links identify these aliases. Connected components of the alias graph are computed over the whole crawl, and
a block on any URL propagates to its entire component, except for URLs that a rule explicitly allows.
"""

import html
import re
import string
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from revtrail.llm.execution import Columns, map_batches, materialize
from revtrail.llm.stars import star_components, with_component
from revtrail.operators.combine import join_group_aggregate

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(utm_\w*|fbclid|gclid)="
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_TAG = r"""(?i)<(?:link|meta|base)\s(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+"""
_LINK_HINT_PATTERN = r"(?i)canonical|refresh"

_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Require the semicolon: without one, "&name" in a URL is a query parameter and must not be unescaped.
_CHARACTER_REFERENCE = re.compile(r"&#?\w+;")
_REFRESH = re.compile(
    r"""(?is)\s*[\d.]++(?:\s*+[;,]|\s)\s*+(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(.*))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def build_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame expected by ``classify_pages``."""
    rows = [rule._asdict() for rule in rules]
    if any(row["verdict"] not in (ALLOW, BLOCK) for row in rows):
        raise ValueError(f"The verdict of a rule must be {ALLOW} or {BLOCK}.")
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(UrlRule._fields, pa.string()))
        )
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    The longest matching rule wins. Ties prefer allow rules, then the longer host. A page with no matching rule is
    blocked if a rule blocks any of its aliases, crawled or not, and is allowed otherwise. Allow rules do not propagate
    to aliases, so a page cannot bypass a block by declaring an allowed page as its canonical URL.

    A ``url`` that is null or lacks ``://`` gets an empty host and path, no rule and no alias. All input rows are
    preserved, including duplicates. Rules and links containing nulls are ignored, as are extra columns. Empty input
    returns an empty result.

    Args:
        pages: ``page_id``, ``url`` and ``html``. The HTML is scanned for canonical links and meta refresh redirects.
        rules: ``verdict``, ``host`` and ``path``. The table can be of any size.
        redirects: Additional links as ``url`` and ``target``, such as a crawler's HTTP redirects.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_by`` (the blocking alias).
    """
    links = extract_declared_links(pages)
    links = materialize(
        links if redirects is None else links.union(redirects.select("url", "target"))
    )
    urls = pages.select("url").union(links.select(explode(array("url", "target"))))
    matches = materialize(_match_longest_rules(urls, rules))

    aliases = star_components(
        links.select(normalize_url(col("url")), normalize_url(col("target")))
    )

    def with_alias_class(df: DataFrame) -> DataFrame:
        return with_component(
            df.withColumn("class", normalize_url(col("url"))), aliases, "class", "class"
        )

    blocked = (
        with_alias_class(matches.where(col("verdict") == BLOCK))
        .groupBy("class")
        .agg(F.min("url").alias("blocked_by"))
    )
    joined = join_group_aggregate(
        with_alias_class(pages.select("page_id", "url").join(matches, "url", "left")),
        blocked,
        ["class"],
    )
    inherited_verdict = when(col("blocked_by").isNotNull(), BLOCK).otherwise(ALLOW)
    return joined.select(
        "page_id",
        host(col("url")).alias("host"),
        path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", inherited_verdict).alias("verdict"),
        when(col("rule").isNull(), col("blocked_by")).alias("blocked_by"),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as ``url`` and absolute ``target`` pairs.

    Comments and scripts are skipped, and targets are resolved against the page's ``<base>`` if present. The HTML stays
    in the JVM; only the few relevant tags are parsed in Python.
    """
    tags = regexp_extract_all(regexp_replace("html", _INERT_MARKUP, ""), lit(_TAG), 0)
    candidates = pages.where(
        col("url").isNotNull() & col("html").rlike(_LINK_HINT_PATTERN)
    )
    page_tags = candidates.select(
        "url",
        F.filter(tags, lambda tag: tag.rlike(f"{_LINK_HINT_PATTERN}|^<base")).alias(
            "tags"
        ),
    )
    return map_batches(page_tags, _parse_links, "url string, target string")


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that variants servers commonly redirect between are equal. Return null if it has no host.

    Strips the scheme, a leading ``www.`` or ``m.``, default port, trailing slash, tracking parameters and fragment.
    """
    site = regexp_replace(host(url), r"^(www|m)\.(?=.*\.)|:(80|443)$", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    normalized = concat(
        site,
        regexp_replace(path(url), "/$", ""),
        lit("?"),
        array_join(query_params, "&"),
    )
    return when(_extract_url_part(url, 1) != "", normalized)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each distinct ``url`` that has a match.

    A single host can account for a large share of both URLs and rules. To avoid joining each URL to every rule of its
    host, the path is truncated to each distinct rule prefix length and the resulting prefixes are used as join keys.
    """
    rule_host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.select(
        rule_host.alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    parsed_urls = urls.select(
        "url", host(col("url")).alias("host"), path(col("url")).alias("path")
    )
    domains = array_distinct(
        array([substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    candidates = parsed_urls.where(col("host") != "").select(
        "url", "path", explode(domains).alias("domain")
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    prefix = explode(
        array_distinct(transform("lengths", lambda length: left("path", length)))
    )
    url_prefixes = join_group_aggregate(
        candidates, lengths, ["domain"], "inner"
    ).select("url", "domain", prefix.alias("prefix"))
    matches = join_group_aggregate(
        url_prefixes, rules.distinct(), ["domain", "prefix"], "inner"
    )
    rule = concat("domain", "prefix")
    precedence = struct(F.length(rule), col("verdict") == ALLOW, F.length("domain"))
    best_matches = matches.groupBy("url").agg(
        max_by(struct(rule.alias("rule"), "verdict"), precedence).alias("best")
    )
    return best_matches.select("url", "best.*")


def _parse_links(urls: pa.Array, tags: pa.Array) -> Columns:
    links = [
        (url, target)
        for url, page_tags in zip(urls.to_pylist(), tags.to_pylist())
        for target in _extract_targets(url, page_tags)
    ]
    return {"url": [url for url, _ in links], "target": [target for _, target in links]}


def _extract_targets(url: str, tags: list[str]) -> list[str | None]:
    base_hrefs, raw_targets = [], []
    for name, attributes in map(_parse_tag, tags):
        if name == "base" and "href" in attributes:
            base_hrefs.append(attributes["href"])
        elif (
            name == "link" and "canonical" in attributes.get("rel", "").lower().split()
        ):
            raw_targets.append(attributes.get("href", ""))
        elif (
            name == "meta"
            and attributes.get("http-equiv", "").strip().lower() == "refresh"
        ):
            refresh_match = _REFRESH.match(attributes.get("content", ""))
            raw_targets.append(
                "".join(refresh_match.groups("")) if refresh_match else ""
            )
    base_url = (_resolve_url(url, base_hrefs[0]) if base_hrefs else None) or url
    return [_resolve_url(base_url, target) for target in raw_targets if target.strip()]


def _parse_tag(tag: str) -> tuple[str, dict[str, str]]:
    """Parse a tag into its name and attributes, lowercasing all names. Duplicate attributes keep the first value."""
    name, *attributes = _ATTRIBUTE.findall(tag, 1)
    unescape = partial(_CHARACTER_REFERENCE.sub, lambda match: html.unescape(match[0]))
    return name[0].lower(), {
        key.lower(): unescape("".join(value)) for key, *value in reversed(attributes)
    }


def _resolve_url(base_url: str, target: str) -> str | None:
    try:
        return urljoin(base_url, target.strip())
    except ValueError:
        return None
