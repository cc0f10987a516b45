"""URL allowlists and blocklists, matched exactly using Bloom filter cascades instead of joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    left,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from offerlens.llm.addresses import extract_host, extract_path
from offerlens.llm.bloom import BloomCascade
from offerlens.llm.text_statistics import ascii_lower

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, unlisted: str = ALLOW
) -> DataFrame:
    """Return page_id, host, path, the matching rule and the verdict for each row of `pages` (page_id, url).

    A row of `rules` (host, path, verdict) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest match, measured on host and path concatenated, takes precedence, and ties go to the
    longer host. A URL with no match gets a null rule and the verdict given by `unlisted`.

    Each URL is expanded into the rule keys that could match it. The candidate keys of all pages form the universe
    for one cascade, which tests whether a key is listed. A second cascade separates block rules from allow rules.
    The cascades are exact only for this universe, so `pages` must not change until the result has been read.

    A URL that is null or lacks `://` has an empty host and path and matches nothing. Duplicate pages are
    preserved. A rule with a null path matches all paths, conflicting allow and block rules resolve to block,
    and rules without a host or a valid verdict are ignored. Either input may be empty.
    """
    if unlisted not in (ALLOW, BLOCK):
        raise ValueError(f"unlisted must be {ALLOW!r} or {BLOCK!r}, not {unlisted!r}")
    rules = _prepare_rules(rules)
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    candidate_keys = _candidate_rule_keys(sorted(host_depths), sorted(path_lengths))
    parsed_urls = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )

    rule_cascade = BloomCascade.of(
        rules.select("key"), parsed_urls.select(explode(candidate_keys))
    )
    block_cascade = BloomCascade.of(
        rules.filter(col("verdict") == BLOCK).select("key"), rules.select("key")
    )

    matching_keys = F.filter(candidate_keys, lambda key: rule_cascade.contains(key))
    longest_match = array_max(
        transform(
            matching_keys,
            lambda key, index: struct(F.length(key), index, key.alias("key")),
        )
    )
    verdict = (
        when(isnull("rule"), unlisted)
        .when(block_cascade.contains(col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_urls.withColumn("rule", longest_match["key"]).withColumn(
        "verdict", verdict
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalise the rules, drop invalid ones and add the `key` used for cascade lookups."""
    normalised = rules.select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    return normalised.filter(
        is_well_formed & col("verdict").isin(ALLOW, BLOCK)
    ).withColumn("key", concat("host", "path"))


def _candidate_rule_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Combine each `host` suffix with each `path` prefix at the given depths and lengths, shorter hosts first."""

    def keys_at_depth(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        prefix_lengths = F.filter(
            lit(path_lengths).cast("array<int>"),
            lambda length: length <= F.length("path"),
        )
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    return flatten(transform(lit(host_depths).cast("array<int>"), keys_at_depth))
