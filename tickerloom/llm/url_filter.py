"""URL filtering by allow/block rules with a fallback to host reputation, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    size,
    split,
    struct,
    when,
)

from tickerloom.llm.frames import unnest_row, nest_row, stage
from tickerloom.llm.reputation import Reputation
from tickerloom.llm.urls import host_and_parents, extract_host, extract_path
from tickerloom.operators.columns import require_columns
from tickerloom.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"

# A verdict depends only on the host and the path truncated to the longest rule path ("stem").
_URL_KEY = ["host", "stem"]


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a small mapping such as ``{"example.com/ads/": "block"}``."""
    entries = array(
        *[struct(lit(rule), lit(verdict)) for rule, verdict in rules.items()]
    )
    return spark.range(1).select(
        inline(entries.cast("array<struct<rule: string, verdict: string>>"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: Reputation,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_low``.

    ``rules`` can be any size and has the columns ``rule`` (a host followed by a path prefix) and
    ``verdict``. A rule matches URLs on its host or any subdomain whose path starts with that prefix.
    The longest rule takes precedence, then the longest host, then ``block``. If no rule matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``.

    Rules are matched with skew joins on host and path, so one host can account for any fraction of the
    rules or pages. A URL that is null or has no ``://`` gets an empty host and path. Rules with an
    unknown verdict or no host are ignored. Rows are classified independently, and empty input gives an
    empty result. No id column is required. Input columns with the same names as the output columns are
    replaced, and all others pass through.
    """
    require_columns(pages, "url")
    require_columns(rules, "rule", "verdict")
    valid_rules = stage(_normalize_rules(rules))
    max_labels, max_prefix_length = valid_rules.agg(
        F.max(size(split("scope", r"\."))), F.max(length("prefix"))
    ).first()
    parsed_pages = nest_row(
        pages, host=extract_host(col("url")), path=extract_path(col("url"))
    )
    parsed_pages = parsed_pages.withColumn(
        "stem", left("path", lit(max_prefix_length or 0))
    )
    key_counts = stage(parsed_pages.groupBy(*_URL_KEY).agg(count("*").alias("n_rows")))
    host_scores = stage(
        reputation.of_hosts(stage(key_counts.select("host").distinct()), confidence)
    )
    scored_keys = skew_join(
        key_counts.select(*_URL_KEY), host_scores, ["host"], ["stem"]
    )
    url_lookup = stage(
        scored_keys.join(
            _find_best_matching_rules(key_counts, valid_rules, max_labels or 1),
            _URL_KEY,
            "left",
        )
    )

    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return unnest_row(
        skew_join(parsed_pages, url_lookup, _URL_KEY, ["row.url"], sizes=key_counts),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", reputation_verdict),
        bad_rate=col("bad_rate"),
        bad_rate_low=col("bad_rate_low"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by ``scope`` (host) and ``prefix`` (path), preferring ``block`` on conflict."""
    as_url = concat(lit("://"), "rule")
    parsed = rules.select(
        extract_host(as_url).alias("scope"),
        extract_path(as_url).alias("prefix"),
        "verdict",
    )
    valid_rules = parsed.filter(
        (col("scope") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    strictest_verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return valid_rules.groupBy("scope", "prefix").agg(
        strictest_verdict.alias("verdict")
    )


def _find_best_matching_rules(
    url_keys: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return the highest-precedence rule, as ``winner``, for each URL key that matches a rule.

    For the host and each parent domain, one candidate join key is generated per distinct rule prefix
    length. The cost therefore scales with the number of distinct lengths, not the number of rules.
    """
    prefix_lengths = rules.select("scope", length("prefix").alias("length")).distinct()
    scopes = url_keys.select(
        *_URL_KEY, explode(host_and_parents(col("host"), max_labels)).alias("scope")
    )
    candidates = (
        skew_join(scopes, prefix_lengths, ["scope"], _URL_KEY)
        .filter(col("length") <= length("stem"))
        .withColumn("prefix", left("stem", "length"))
    )
    matches = skew_join(candidates, rules, ["scope", "prefix"], _URL_KEY).withColumn(
        "rule", concat("scope", "prefix")
    )
    precedence_key = struct(length("rule"), length("scope"), "rule", "verdict")
    return matches.groupBy(*_URL_KEY).agg(F.max(precedence_key).alias("winner"))
