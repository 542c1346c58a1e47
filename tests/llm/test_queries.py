"""Test report queries on the full sample tables against naive reference implementations."""

import html
import itertools
import re
import zlib
from collections import Counter, defaultdict
from operator import itemgetter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.builders import collect_by_id
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.folding import normalize_words


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_and_check_against_sql(spark, data_dir, query):
    """Assert that the query matches its SQL equivalent and return its rows keyed by doc_id."""
    connection = duckdb.connect()
    actual = query(spark, data_dir).toArrow()
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    assert_same_rows(
        actual,
        connection.sql(getattr(queries_sql, query.__name__.upper())).to_arrow_table(),
    )
    return {row.pop("doc_id"): tuple(row.values()) for row in actual.to_pylist()}


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}


def test_source_mix(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(plain.words(text)) for doc_id, text in texts.items()
    }
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.mix_targets(
        sizes, dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    )
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        for row in rows
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


def test_toxicity_scores_on_held_out_labels(spark, data_dir, texts):
    scores = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert scores.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    held_out = [
        row
        for row in table(data_dir, "labels")
        if scores[row["doc_id"]][0] and row["toxic"] is not None
    ]
    assert sum(
        scores[row["doc_id"]][2] == row["toxic"] for row in held_out
    ) >= 0.95 * len(held_out)
    toxic_doc_predictions = [
        scores[row["doc_id"]][2] for row in held_out if row["toxic"]
    ]
    assert 3 * sum(toxic_doc_predictions) >= 2 * len(toxic_doc_predictions) > 0

    lexicon = queries.train_toxicity_lexicon(spark, data_dir)
    expected = {
        key: plain.toxicity(normalize_words(text), lexicon.weights, lexicon.bias)
        for key, text in texts.items()
    }
    assert {doc_id: score for doc_id, (_, score, _) in scores.items()} == pytest.approx(
        expected
    )


def test_chat_digests(spark, data_dir):
    conversations = defaultdict(list)
    for row in table(data_dir, "conversations"):
        conversations[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )
    expected = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected[conv_id] = (
            len(turns),
            plain.sha256(transcript),
            len(assistant_text),
            plain.sha256(assistant_text),
        )
    digests = queries.chat_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )
    assert collect_by_id(digests.drop("formatted_chars", "n_windows")) == expected


def test_near_duplicates(spark, data_dir, texts):
    assert collect_and_check_against_sql(
        spark, data_dir, queries.near_duplicates
    ) == plain.near_duplicates(texts, "0.85")


def test_personal_data(spark, data_dir, texts):
    expected = {}
    for doc_id, text in texts.items():
        pii_spans = plain.find_pii_spans(text)
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer('token = "([0-9a-f]{40})"', text or "")
        ]
        all_spans = sorted(pii_spans + secret_spans, key=itemgetter(1))
        formatted_pii, formatted_all = (
            ["%s:%d:%d" % span for span in spans] for spans in (pii_spans, all_spans)
        )
        counts = [
            sum(span[0] == kind for span in pii_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected[doc_id] = (
            *counts,
            plain.sha256(",".join(formatted_pii)),
            ",".join(formatted_all),
            len(formatted_all),
        )
    assert any("secret" in row[-2] for row in expected.values())
    assert collect_by_id(queries.personal_data(spark, data_dir)) == expected


def test_benchmark_contamination(spark, data_dir, texts):
    items = [(row["item_id"], row["text"]) for row in table(data_dir, "benchmark")]
    expected = {
        doc_id: (n_words, n_hit, len(ids), plain.sha256(",".join(ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, ids) in plain.contamination(
            texts, items, 10
        ).items()
    }
    assert (
        collect_and_check_against_sql(spark, data_dir, queries.benchmark_contamination)
        == expected
    )


def test_page_texts(spark, data_dir):
    expected = {}
    for page in table(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = [
            re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert collect_by_id(queries.page_texts(spark, data_dir)) == expected


def test_repeated_passages(spark, data_dir, texts):
    expected = {
        doc_id: (n_words, n_removed, plain.sha256(" ".join(remaining_words)))
        for doc_id, (n_words, n_removed, remaining_words) in plain.repeated_passages(
            texts, 50
        ).items()
    }
    assert (
        collect_and_check_against_sql(spark, data_dir, queries.repeated_passages)
        == expected
    )


def test_exact_duplicates(spark, data_dir, texts):
    assert collect_and_check_against_sql(
        spark, data_dir, queries.exact_duplicates
    ) == plain.exact_duplicates(texts)


def test_classify_page_urls(spark, data_dir):
    verdicts = collect_by_id(queries.classify_page_urls(spark, data_dir))
    for page in table(data_dir, "pages"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        host_suffixes = [
            host.lower().split(".", depth)[-1] for depth in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            for suffix in host_suffixes
            if (suffix + path).startswith(rule)
        ]
        rule = max(matching_rules, key=len, default=None)
        *match_fields, verdict, rate, lower_bound = verdicts.pop(page["page_id"])
        assert (
            match_fields == [host.lower(), path, rule] and 0 <= lower_bound <= rate <= 1
        )
        assert verdict == queries.URL_RULES.get(
            rule, "block" if lower_bound > 0.5 else "allow"
        )
    assert not verdicts
