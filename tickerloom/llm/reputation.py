"""Empirical-Bayes reputation of hosts, from pages labelled good or bad. It runs on built-in functions only.

The rate of bad pages of a host is taken to be drawn from a beta distribution around that of its
registered domain, a domain's around its suffix's, and a suffix's around the overall rate. How
closely, the strength of each level's prior, is estimated from the labels. So three bad pages do not
condemn a host, while a new host of a domain full of spam is suspect before any of its pages is seen.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt, when

from tickerloom.llm.frames import stage
from tickerloom.llm.urls import extract_host, parse_host_hierarchy
from tickerloom.operators.columns import require_columns
from tickerloom.operators.joins import skew_join

_LEVELS = ("suffix", "domain", "name")
_WEAKEST = 1.0
_UNINFORMED = 10.0
_STRONGEST = 1000.0


@dataclass(frozen=True)
class ReputationLevel:
    """The pages ``n`` and ``bad`` that speak for each value of ``key``, and how many pages its prior is worth."""

    key: str
    evidence: DataFrame
    strength: float


@dataclass(frozen=True)
class Reputation:
    """The evidence on suffixes, domains and host names, and on all pages together."""

    levels: Sequence[ReputationLevel]
    n: float
    bad: float
    public_suffixes: Collection[str]

    def of_hosts(self, hosts: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Each ``host`` with its posterior mean ``bad_rate``, and the lower bound ``bad_rate_low`` at a confidence.

        Each level's prior leaves out what the branch itself has passed up, so that no page counts
        twice. A host without labelled pages inherits from the nearest level that has some.
        """
        rated = hosts.select("host").withColumns(
            parse_host_hierarchy(col("host"), self.public_suffixes)
        )
        rated = rated.withColumns(
            {"alpha": lit(self.bad + 0.5), "total": lit(self.n + 1.0)}
        )
        n, bad = col("n"), col("bad")
        for level in self.levels:
            rated = skew_join(
                rated, level.evidence, [level.key], ["host"], "left"
            ).fillna(0.0, ["n", "bad"])
            passed_up = _page_discount_factor(level.strength)
            prior = (col("alpha") - bad * passed_up) / (col("total") - n * passed_up)
            posterior = {
                "alpha": level.strength * prior + bad,
                "total": level.strength + n,
            }
            rated = rated.withColumns(posterior).drop("n", "bad")
        low = beta_lower_bound(col("alpha"), col("total") - col("alpha"), confidence)
        return rated.select(
            "host",
            (col("alpha") / col("total")).alias("bad_rate"),
            low.alias("bad_rate_low"),
        )


def fit_reputation(
    outcomes: DataFrame, public_suffixes: Collection[str] = ()
) -> Reputation:
    """Gather the evidence in all rows of ``url`` and ``bad``, a boolean or 0 and 1.

    Each row is one labelled page, also a repeated one. Rows with a null outcome are ignored, and
    those without a host count for the empty host. With no rows every host is as likely good as bad.
    """
    require_columns(outcomes, "url", "bad")
    labelled = outcomes.select(
        extract_host(col("url")).alias("host"), col("bad").cast("double").alias("bad")
    ).dropna()
    hosts = labelled.groupBy("host").agg(
        count("*").cast("double").alias("n"), F.sum("bad").alias("bad")
    )
    below = hosts.withColumns(parse_host_hierarchy(col("host"), public_suffixes))
    levels = []
    for depth in range(len(_LEVELS), 0, -1):
        *parents, key = _LEVELS[:depth]
        nodes = stage(
            below.groupBy(*parents, key).agg(
                F.sum("n").alias("n"), F.sum("bad").alias("bad")
            )
        )
        strength = _estimate_prior_strength(nodes, parents)
        levels.insert(0, ReputationLevel(key, nodes.select(key, "n", "bad"), strength))
        below = nodes.withColumns(
            {name: col(name) * _page_discount_factor(strength) for name in ("n", "bad")}
        )
    n, bad = below.agg(F.sum("n"), F.sum("bad")).first()
    return Reputation(levels, n or 0.0, bad or 0.0, public_suffixes)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with the given chance, by Paulson's cube-root approximation (1942).

    The approximation fails for a very small second shape, which is raised; that only lowers the bound.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    spread_a = 1 / (9 * greatest(alpha, lit(1e-9)))
    spread_b = 1 / (9 * beta)
    mean_a, mean_b = 1 - spread_a, 1 - spread_b
    margin = mean_a**2 - z**2 * spread_a
    cube_root = margin / (
        mean_a * mean_b + z * sqrt(margin * spread_b + mean_b**2 * spread_a)
    )
    odds = alpha / beta * cube_root**3
    return when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _page_discount_factor(strength: float) -> Column:
    """What each of a node's pages is worth to its parent. They share one rate, so a huge host is still one witness."""
    return (strength + 1) / (strength + col("n"))


def _estimate_prior_strength(nodes: DataFrame, parents: Sequence[str]) -> float:
    """Estimate a prior's strength by moments: the more siblings differ beyond chance, the weaker it is."""
    families = nodes.groupBy(*parents).agg(
        (count("*") - 1).alias("others"),
        F.sum("n").alias("pages"),
        F.sum("bad").alias("bad_pages"),
        F.sum(col("n") ** 2).alias("squares"),
        F.sum(col("bad") ** 2 / col("n")).alias("moment"),
    )
    pages = col("pages")
    others = col("others")
    rate = col("bad_pages") / col("pages")
    variance = rate * (1 - rate)
    excess = col("moment") - pages * rate**2 - others * variance
    most = variance * (pages - col("squares") / pages - others)
    observed, possible = families.agg(F.sum(excess), F.sum(most)).first()
    if not possible or possible < 1e-6:
        return _UNINFORMED
    return max(_WEAKEST, possible / max(observed, possible / (_STRONGEST + 1)) - 1)
