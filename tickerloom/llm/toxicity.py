"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents.

A single Aho-Corasick pass over the normalized text finds all terms and exception phrases. Weights of
matches outside exception phrases are summed and divided by the square root of the text length, so an
isolated match does not flag a long text and padding does not easily hide an abusive one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    xxhash64,
)

from tickerloom.llm.fitting import sigmoid, minimize
from tickerloom.llm.folding import TextNormalizer
from tickerloom.llm.frames import null_to_empty, stage
from tickerloom.llm.words import chunk_by_bytes, counts_to_offsets
from tickerloom.operators.columns import require_columns

# Allowlist of benign English phrases containing a word that is offensive in other contexts.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bin",
    "trash can",
)

_LENGTH_SMOOTHING = 20
_STEM_LENGTHS = range(4, 9)
_RIDGE = 0.002


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, exception phrases that suppress matches, and a bias (log odds with no matches).

    Entries match whole words, except that a trailing ``*`` matches any word with that prefix.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Return the probability that the text as a whole is toxic. Null or empty text is scored on the bias alone."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(list(lexicon.weights), lexicon.exceptions)
        weights = np.array(list(lexicon.weights.values()), float)
        for texts in batches:
            row_idx, term_idx, density = matcher.densities(texts)
            yield pa.array(
                sigmoid(
                    lexicon.bias
                    + np.bincount(row_idx, weights[term_idx] * density, len(texts))
                )
            )

    return score(coalesce(text, lit("")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` score for each row's ``text``. Rows are scored independently; empty input gives no rows.

    No id column is required. An input column named ``toxicity`` is replaced, and all others pass through.
    """
    require_columns(docs, "text")
    return docs.withColumn("toxicity", toxicity("text", lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    require_columns(docs, "text")
    return docs.filter(toxicity("text", lexicon) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    min_evidence: float = 6.0,
    false_negative_cost: float = 3.0,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn terms and weights from the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Up to ``max_rows`` labels are sampled by id hash, and identical texts are deduplicated. Candidate
    terms are the words and stems associated with the toxic class, with a likelihood-ratio statistic
    of at least ``min_evidence``. Logistic regression then fits non-negative weights, with a false
    negative costing ``false_negative_cost`` times as much as a false positive. Null labels are
    ignored; without toxic examples the lexicon is empty and rejects nothing.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(labels, "doc_id", "toxic")
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_rows)
    )
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = stage(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    terms = _select_candidate_terms(sample, min_evidence)
    if not terms:
        return Lexicon({}, exceptions=exceptions)
    *weights, bias = _fit_term_weights(
        sample, terms, exceptions, false_negative_cost
    ).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


class _Matcher:
    """Aho-Corasick matcher for terms and exceptions, over words separated and surrounded by single spaces."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        self._folding = TextNormalizer()
        self._n_terms = len(terms)
        entries = [*terms, *exceptions]
        lines = self._folding.fold(entries).lines.splitlines()
        patterns = [
            line.rstrip() if entry.endswith("*") else line
            for entry, line in zip(entries, lines, strict=True)
        ]
        self._lengths = np.array(list(map(len, patterns)), np.int64)
        for pattern_idx, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern, pattern_idx)
        self._automaton.make_automaton()

    def densities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, term indices and length-normalized counts, excluding matches inside exception phrases."""
        chunk_results = [
            self._densities_of(texts, chunk)
            for chunk in list(chunk_by_bytes(texts)) or [slice(0, 0)]
        ]
        return tuple(map(np.concatenate, zip(*chunk_results)))

    def _densities_of(
        self, texts: pa.Array, chunk: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalized = self._folding.fold(texts[chunk].to_pylist())
        matches = self._automaton.iter(normalized.lines) if len(self._automaton) else ()
        match_ends, pattern_idx = np.fromiter(matches, (np.int64, 2)).T
        leftmost_longest = np.lexsort(
            (-match_ends, match_ends - self._lengths[pattern_idx])
        )
        match_ends = match_ends[leftmost_longest]
        pattern_idx = pattern_idx[leftmost_longest]
        is_counted = match_ends > np.maximum.accumulate(
            np.where(pattern_idx >= self._n_terms, match_ends, -1)
        )
        match_keys = (
            np.searchsorted(normalized.ends, match_ends[is_counted]) * self._n_terms
            + pattern_idx[is_counted]
        )
        match_keys, counts = np.unique(match_keys, return_counts=True)
        row_idx, term_idx = np.divmod(match_keys, self._n_terms)
        return (
            chunk.start + row_idx,
            term_idx,
            counts / np.sqrt(normalized.n_words[row_idx] + _LENGTH_SMOOTHING),
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem by label, one chunk of texts at a time."""
    normalizer = TextNormalizer()
    for batch in batches:
        for label in (False, True):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            for chunk in chunk_by_bytes(texts, max_bytes=4 << 20):
                counts = Counter()
                for line in normalizer.fold(
                    texts[chunk].to_pylist()
                ).lines.splitlines():
                    words = set(line.split())
                    counts.update(
                        words.union(
                            *(
                                {w[:n] + "*" for w in words if len(w) > n}
                                for n in _STEM_LENGTHS
                            )
                        )
                    )
                terms = pa.array(counts, pa.string())
                n_texts = pa.array(counts.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "term": terms,
                        "toxic": pa.repeat(label, len(terms)),
                        "n_texts": n_texts,
                    }
                )


def _select_candidate_terms(sample: DataFrame, min_evidence: float) -> list[str]:
    """Select terms that occur mostly in toxic texts and pass a likelihood-ratio test (G-test)."""
    n_toxic, n_total = sample.agg(count_if("toxic"), count("*")).first()
    if not 0 < n_toxic < n_total:
        return []
    counts = (
        sample.mapInArrow(_count_terms, "term string, toxic boolean, n_texts bigint")
        .groupBy("term")
        .agg(
            F.sum(col("n_texts") * col("toxic").cast("int")).alias("toxic"),
            F.sum("n_texts").alias("all"),
        )
    )

    def g_contribution(observed: Column, class_prior: float) -> Column:
        return (
            2
            * observed
            * coalesce(log(observed / (col("all") * class_prior)), lit(0.0))
        )

    toxic_count = col("toxic")
    clean_count = col("all") - col("toxic")
    g_statistic = g_contribution(toxic_count, n_toxic / n_total) + g_contribution(
        clean_count, 1 - n_toxic / n_total
    )
    is_candidate = (toxic_count >= col("all") * max(0.5, n_toxic / n_total)) & (
        g_statistic >= min_evidence
    )
    candidates = {
        row.term: row.toxic
        for row in counts.filter(is_candidate)
        .orderBy(g_statistic.desc(), "term")
        .collect()
    }
    stems = (
        (term[:length] + "*", term) for term in candidates for length in _STEM_LENGTHS
    )
    redundant_stems = {
        stem
        for stem, term in stems
        if stem != term and candidates.get(stem, math.inf) <= candidates[term]
    }
    return [term for term in candidates if term not in redundant_stems]


def _fit_term_weights(
    sample: DataFrame,
    terms: Sequence[str],
    exceptions: Sequence[str],
    false_negative_cost: float,
) -> np.ndarray:
    """Return the fitted term weights followed by the bias. The driver collects the sample's matches, not its texts."""

    @arrow_udf("array<struct<term: int, density: double>>")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(terms, exceptions)
        for texts in batches:
            row_idx, term_idx, density = matcher.densities(texts)
            hits = pa.StructArray.from_arrays(
                [term_idx.astype(np.int32), density], ["term", "density"]
            )
            yield pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(row_idx, minlength=len(texts))), hits
            )

    features = sample.select(
        xxhash64("text").alias("key"), "toxic", match_terms("text").alias("hits")
    )
    feature_table = features.toArrow().sort_by("key")
    hits = feature_table["hits"].combine_chunks()
    is_toxic = feature_table["toxic"].to_numpy()
    row_idx = pc.list_parent_indices(hits).to_numpy()
    term_idx, density = (field.to_numpy() for field in hits.flatten().flatten())

    def gradient(weights: np.ndarray) -> np.ndarray:
        probability = sigmoid(
            np.bincount(row_idx, weights[term_idx] * density, len(is_toxic))
            + weights[-1]
        )
        error = np.where(is_toxic, false_negative_cost * (probability - 1), probability)
        return np.append(
            np.bincount(term_idx, error[row_idx] * density, len(terms))
            + _RIDGE * weights[:-1],
            error.sum(),
        )

    return minimize(
        gradient,
        len(terms) + 1,
        steps=600,
        rate=0.3,
        floor=np.append(np.zeros(len(terms)), -np.inf),
    )
