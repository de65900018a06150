"""Allow or block pages by URL, applying a few site rules first and then a block list of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from wordprior.llm.bloom import BITS_PER_KEY, look_up
from wordprior.llm.columns import ascii_lower, text_or_empty

# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|\z)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, index file
    name, and repeated or trailing slashes. Lowercases the host and sorts the query parameters.
    """
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(
        regexp_replace(_extract_url_part(url, 2), "/+", "/"), r"/(index\.html?)?\z", ""
    )
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add ``host``, ``path``, ``listed``, ``rule`` and ``verdict`` based on each row's ``url``.

    The longest matching rule takes precedence, with block rules winning ties. If no rule matches, a
    page is blocked when `canonicalize_url` gives the same value for it and a ``url`` in
    ``block_list``. A blocked Bloom filter rules out most pages without a shuffle. Possible matches
    are verified with an exact hash join, so false positives never block a page.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Such entries in
    the block list are ignored, as are duplicate entries. Duplicate pages are preserved.
    """
    url = text_or_empty("url")
    blocked_keys = block_list.select(canonicalize_url(url).alias("key")).distinct()
    entries = blocked_keys.withColumn("value", lit(True))
    flagged = look_up(pages, canonicalize_url(url), entries, "listed", bits_per_key)
    parsed = flagged.withColumns(
        {
            "host": _extract_host(url),
            "path": _extract_url_part(url, 2),
            "listed": col("listed").isNotNull(),
        }
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    block_list_verdict = when(col("listed"), "block").otherwise("allow")
    return parsed.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], block_list_verdict)}
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(_extract_url_part(url, 1))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, group_index)
