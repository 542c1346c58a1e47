"""Tests for URL filtering rules and host reputation. All hosts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, collect_sorted_rows
from tests.llm.builders import (
    collect_by_id,
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
)
from tickerloom.llm.reputation import beta_lower_bound, fit_reputation
from tickerloom.llm.url_filter import classify_urls, build_rule_table
from tickerloom.llm.urls import parse_host_hierarchy


def make_url_labels_df(spark, counts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for i in range(n_pages)
    ]
    return make_df(
        spark, "url string, bad boolean", [*rows, ("http://unlabelled.test/", None)]
    )


def pages(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_takes_precedence(spark, as_if_large):
    rules = {"test/": "allow", "a.test/en/": "block", "WWW.a.test/en/": "allow"}
    rules |= {"test/x/y": "allow", "b.test/x": "block", "c." * 200 + "test/": "block"}
    long_host = "a." * 50_000 + "test"
    expected = {
        "https://M.A.test/en/1?q=/#x": ("m.a.test", "/en/1", "a.test/en/", "block"),
        "https://www.a.test/en/": ("www.a.test", "/en/", "www.a.test/en/", "allow"),
        "https://nota.test/en/": ("nota.test", "/en/", "test/", "allow"),
        "https://a.test/EN/": ("a.test", "/EN/", "test/", "allow"),
        "https://b.test/x/y": ("b.test", "/x/y", "b.test/x", "block"),
        "https://É.test?to=http://a.test/en/": ("É.test", "", None, "allow"),
        f"http://{long_host}/en/": (long_host, "/en/", "a.test/en/", "block"),
        f"http://{'c.' * 300}test/": (
            "c." * 300 + "test",
            "/",
            "c." * 200 + "test/",
            "block",
        ),
        "a.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, expected),
        build_rule_table(spark, rules),
        fit_reputation(make_url_labels_df(spark, {})),
    )
    assert collect_by_id(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == expected and not uses_python_udf(classified_df)


def test_rules_skewed_to_one_host_match_brute_force(spark, as_if_large):
    def random_host_and_path(max_path_length):
        host = rng.choices(
            ["big.test", "www.big.test", "test", "small.test"], [30, 2, 1, 1]
        )[0]
        return host, "/" + "".join(
            rng.choices(["a", "b", "é", "😀", "/"], k=rng.randint(2, max_path_length))
        )

    def find_best_rule(host, path):
        matches = [
            (
                len(scope + prefix),
                len(scope),
                verdict == "block",
                scope + prefix,
                verdict,
            )
            for scope, prefix, verdict in rules
            if path.startswith(prefix) and f".{host}".endswith(f".{scope}")
        ]
        return max(matches)[-2:] if matches else (None, "allow")

    rng = random.Random(1)
    rules = [
        (*random_host_and_path(9), rng.choice(["allow", "block"]))
        for _ in range(20_000)
    ]
    cases = [
        *(random_host_and_path(12) for _ in range(300)),
        ("big.test", "/"),
        ("big.test", ""),
    ]
    expected = {
        f"http://{host}{path}": find_best_rule(host, path) for host, path in cases
    }
    invalid_rules = [
        (None, "block"),
        ("/", "block"),
        ("big.test/", None),
        ("big.test/", "ask"),
    ]
    rules_df = make_df(
        spark,
        "rule string, verdict string",
        [*((host + path, v) for host, path, v in rules), *invalid_rules],
    )
    classified_df = classify_urls(
        pages(spark, expected), rules_df, fit_reputation(make_url_labels_df(spark, {}))
    )
    assert collect_by_id(classified_df, "url", "rule", "verdict") == expected


@pytest.mark.parametrize(
    ("more_counts", "expected"),
    [
        (
            {"unlucky.site0.test": (2, 2)},
            {"unlucky.site0": "allow", "new.spam": "block", "new": "allow"},
        ),
        (
            {"hacked.site1.test": (290, 300)},
            {"hacked.site1": "block", "new.site1": "allow", "h0.spam": "block"},
        ),
    ],
)
def test_domain_prior_dominates_until_host_has_enough_labels(
    spark, more_counts, expected
):
    counts = {
        f"h{host}.site{site}.test": (host % 3, 20)
        for site in range(8)
        for host in range(4)
    }
    counts |= {f"h{host}.spam.test": (19, 20) for host in range(6)} | more_counts
    urls_df = with_conflicting_columns(
        pages(spark, [f"http://{host}.test/" for host in expected] * 2)
    )
    rows = classify_urls(
        urls_df,
        build_rule_table(spark, {}),
        fit_reputation(make_url_labels_df(spark, counts)),
    ).collect()
    assert {row.host.removesuffix(".test"): row.verdict for row in rows} == expected
    assert len(rows) == 2 * len(expected) and preserves_conflicting_columns(rows)


def test_posteriors_match_recursive_reference_implementation(spark):
    def evidence(node):
        if len(node) == 3:
            return np.array(counts.get(".".join(reversed(node)), (0, 0)), float)
        children = {
            path[: len(node) + 1] for path in paths if path[: len(node)] == node
        }
        return sum(map(upward_message, children), np.zeros(2))

    def upward_message(node):
        strength = strengths[len(node) - 1]
        return evidence(node) * (strength + 1) / (strength + evidence(node)[1])

    def posterior(node):
        if not node:
            return evidence(node) + [0.5, 1]
        n_bad, n_pages = posterior(node[:-1]) - upward_message(node)
        return strengths[len(node) - 1] * np.array([n_bad / n_pages, 1]) + evidence(
            node
        )

    paths = [(f"s{i % 2}", f"d{i % 6}", f"h{i}") for i in range(20)]
    counts = {
        ".".join(reversed(path)): (i % 6 + i % 5, 10 + i)
        for i, path in enumerate(paths)
    }
    reputation = fit_reputation(make_url_labels_df(spark, counts))
    strengths = [level.strength for level in reputation.levels]
    paths_by_host = {
        ".".join(reversed(path)): path
        for path in [*paths, ("s0", "d0", "new"), ("s1", "new", "new")]
    }
    scored_df = reputation.of_hosts(
        make_df(spark, "host string", [(host,) for host in paths_by_host])
    )
    expected = {
        host: np.divide(*posterior(path)) for host, path in paths_by_host.items()
    }
    assert dict(collect_sorted_rows(scored_df, "host", "bad_rate")) == pytest.approx(
        expected
    )


def test_fit_recovers_host_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(0.25 * 20, 0.75 * 20, 600)).tolist()
    reputation = fit_reputation(
        make_url_labels_df(
            spark,
            {f"h{i}.d{i % 9}.test": (count, 30) for i, count in enumerate(bad_counts)},
        )
    )
    assert reputation.levels[-1].strength == pytest.approx(20, rel=0.25)


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [
        (0.01, 9.0),
        (0.5, 0.5),
        (1.0, 9.0),
        (3.0, 2.0),
        (20.0, 1.0),
        (300.0, 700.0),
    ]
    bounds_df = make_df(spark, "a double, b double", shapes).select(
        "a", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    sampled_quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    assert [bound for _, bound in collect_sorted_rows(bounds_df)] == pytest.approx(
        sampled_quantiles, abs=0.01
    )


def test_parses_registered_domains(spark):
    expected = {
        "user:word@www.shop.test.:8080": ("test", "shop.test", "www.shop.test"),
        "a.loja.com.br": ("com.br", "loja.com.br", "a.loja.com.br"),
        "a.mine.pages.test": ("pages.test", "mine.pages.test", "a.mine.pages.test"),
        "192.0.2.1:80": ("", "192.0.2.1", "192.0.2.1"),
        "": ("", "", ""),
    }
    hosts_df = make_df(spark, "host string", [(host,) for host in expected])
    assert (
        collect_by_id(
            hosts_df.withColumns(parse_host_hierarchy(col("host"), ["pages.test"]))
        )
        == expected
    )


def test_classify_urls_handles_empty_input(spark):
    assert classify_urls(
        pages(spark, []),
        build_rule_table(spark, {}),
        fit_reputation(make_url_labels_df(spark, {})),
    ).isEmpty()
