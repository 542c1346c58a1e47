"""Test source divergence against a dense reference implementation using Python integers. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.builders import with_conflicting_columns
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.source_divergence import TermProfiles, profile_terms
from tickerloom.llm.sparse_merge import intersect
from tickerloom.llm.words import counts_to_offsets

SCHEMA = "lang string, source string, text string"


def shares(counts, vocabulary):
    smoothed_total = sum(counts[term] + 1 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 1) // smoothed_total for term in vocabulary
    }


def rank_items(group, values):
    sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
    return [
        (*group, item, values[item], rank)
        for rank, item in enumerate(sorted_items, start=1)
    ]


def dense_divergence_report(groups, vocabularies, top_k):
    pairs, terms = [], []
    for (lang, source), counts in groups.items():
        counts_by_source = {
            other: other_counts
            for (other_lang, other), other_counts in groups.items()
            if other_lang == lang
        }
        p, baseline = shares(counts, vocabularies[lang]), shares(
            sum(counts_by_source.values(), Counter()), vocabularies[lang]
        )
        other_shares = {
            other: shares(other_counts, vocabularies[lang])
            for other, other_counts in counts_by_source.items()
            if other != source
        }
        divergences = {
            other: sum((p[term] - q[term]) ** 2 // q[term] for term in p)
            for other, q in other_shares.items()
        }
        overrepresented = [
            term for term in p if counts[term] and p[term] > baseline[term]
        ]
        pairs += rank_items((lang, source), divergences)
        terms += rank_items(
            (lang, source),
            {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            },
        )[:top_k]
    return sorted(pairs), sorted(terms)


def reference_divergence_report(rows, top_k):
    groups = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        groups[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return dense_divergence_report(
        groups,
        {
            lang: [term for term in freqs if freqs[term] >= 3]
            for lang, freqs in doc_freqs.items()
        },
        top_k,
    )


def audit(profiles, top_k, **tiling_options):
    reports = profiles.between_sources(**tiling_options), profiles.overused_terms(top_k)
    return tuple(sorted(map(tuple, df.collect())) for df in reports)


@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(0, 300)), max_size=5),
    st.randoms(use_true_random=True),
)
def test_galloping_search_matches_set_intersection(sizes, rng):
    pairs = [[sorted(rng.sample(range(320), size)) for size in pair] for pair in sizes]
    probes, targets = (
        np.array([value for pair in pairs for value in pair[side]], np.int64)
        for side in (0, 1)
    )
    probe_offsets, target_offsets = (
        counts_to_offsets([pair[side] for pair in sizes]) for side in (0, 1)
    )
    assert list(zip(*intersect(probes, probe_offsets, targets, target_offsets))) == [
        (probe_offsets[i] + left.index(value), target_offsets[i] + right.index(value))
        for i, (left, right) in enumerate(pairs)
        for value in sorted({*left} & {*right})
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abcAÉé～\U0001f600", k=rng.randint(1, 3)))
        for _ in range(120)
    ]
    sources = ["hot"] * 8 + ["a", "b", "c", "é", "～", "\U0001f600", "", None]
    rows = [
        (
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            rng.choice(" 1_").join(rng.sample(words, 9)),
        )
        for _ in range(150)
    ]
    rows_without_vocab_terms = [
        ("en", "blank", None),
        ("en", "digits", "12 34"),
        ("rare", "a", "once"),
        ("rare", "b", ""),
    ]
    return [
        *rows,
        *rows_without_vocab_terms,
        *[("alone", "a", "same row")] * 3,
        ("de", "long", "abc a " * 200_000),
    ]


def test_edge_case_rows_match_dense_reference(spark, corpus):
    assert audit(
        profile_terms(with_conflicting_columns(make_df(spark, SCHEMA, corpus))), 7
    ) == reference_divergence_report(corpus, 7)


def test_result_is_independent_of_block_and_band_sizes(spark, corpus, as_if_large):
    profiles = profile_terms(make_df(spark, SCHEMA, corpus).repartition(5))
    assert audit(
        profiles, 200, block_terms=7, band_sources=3
    ) == reference_divergence_report(corpus, 200)


def test_result_is_exact_for_counts_in_the_trillions(spark):
    counts_by_source = {
        "big": Counter(x=9 * 10**12 + 1, y=7 * 10**11 + 3),
        "small": Counter(y=1, z=5),
    }
    lang_counts = sum(counts_by_source.values(), Counter())
    term_rows = [
        ("en", source, term, ord(term) - 120, n, lang_counts[term])
        for source in counts_by_source
        for term, n in counts_by_source[source].items()
    ]
    group_rows = [
        ("en", source, counts.total(), lang_counts.total(), 2, 3)
        for source, counts in counts_by_source.items()
    ]
    profiles = TermProfiles(
        make_df(
            spark,
            "lang string, source string, term string, term_id long, n long, lang_n long",
            term_rows,
        ),
        make_df(
            spark,
            "lang string, source string, total long, lang_total long, n_sources long, n_terms long",
            group_rows,
        ),
    )
    assert audit(profiles, 3) == dense_divergence_report(
        {("en", source): counts for source, counts in counts_by_source.items()},
        {"en": "xyz"},
        3,
    )


@pytest.mark.parametrize("rows", [[], [("en", "a", None), ("en", "b", "")]])
def test_handles_no_documents_or_no_terms(spark, rows):
    assert audit(
        profile_terms(make_df(spark, SCHEMA, rows)), 200
    ) == reference_divergence_report(rows, 200)


def test_report_matches_sql_on_sample_table(spark, data_dir):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    expected = connection.sql(queries_sql.SOURCE_DIVERGENCE).to_arrow_table()
    assert_same_rows(queries.source_divergence(spark, data_dir).toArrow(), expected)
