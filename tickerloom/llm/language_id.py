"""Language identification using subword unigram models, marginalised over segmentations.

All languages share the vocabulary of a public tokenizer, and each has its own token probabilities.
The forward algorithm sums over all segmentations instead of choosing one, which avoids bias towards
the tokenizer's dominant language. The probabilities are learned by expectation maximisation
(Kudo, 2018), with one Spark aggregation per iteration.

A word is a run of ASCII letters and non-ASCII characters, lowercased and prefixed with a space.
Tokens never cross word boundaries, so the likelihood of a text is the product of its word
likelihoods, and a task scores each distinct word only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from tickerloom.llm.frames import unnest_row, nest_row, stage
from tickerloom.llm.piece_lattice import Lattice, Vocabulary, read_rank_file
from tickerloom.llm.words import LETTERS_LOWER, TokenizedTexts, chunk_by_bytes
from tickerloom.operators.columns import require_columns

UNDETERMINED = "und"
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and token log probabilities (``log_chances``), with one row per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language (columns) given each text (rows)."""
        text_ids, word_ids, words = _distinct_words(texts)
        lattice = Lattice(words, self.vocabulary)
        log_likelihoods = [
            np.bincount(text_ids, lattice.log_likelihoods(row)[word_ids], len(texts))
            for row in self.log_chances
        ]
        log_joint = np.column_stack(log_likelihoods) + self.log_priors
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokens that can occur in a word from a rank file (default: the multilingual one in ``TOKENIZER_DIR``)."""
    tokens = read_rank_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    return Vocabulary(
        token
        for token in tokens
        if token == token.translate(LETTERS_LOWER) and b" " not in token[1:]
    )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    rows_per_language: int | None = 20_000,
    rounds: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit token probabilities on ``text`` and ``lang``, ignoring rows missing either and languages with no words.

    Languages with more than ``rows_per_language`` rows are downsampled to that many on average by
    hashing ``doc_id``, which may be of any type; ``None`` disables sampling. Priors are always
    computed from all rows. ``smoothing`` is the weight of a background distribution shared by all
    languages, so an unseen token favours none of them. The model is sent to every executor, and
    more than ``max_languages`` distinct labels raise ``ValueError``.
    """
    require_columns(labelled_df, "doc_id", "text", "lang")
    train_df = labelled_df.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    row_counts = dict(
        sorted(train_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(row_counts) > max_languages:
        raise ValueError(
            f"The labels name more than {max_languages} languages; raise max_languages if that is meant"
        )
    log_probs = np.full((len(row_counts), len(vocabulary)), -np.log(len(vocabulary)))
    if not row_counts:
        return LanguageModel(vocabulary, [], np.zeros(0), log_probs)

    language_id = (array_position(lit(list(row_counts)), col("lang")) - 1).cast("int")
    if rows_per_language is not None:
        train_df = train_df.filter(
            pmod(xxhash64("doc_id"), lit(list(row_counts.values()))[language_id])
            < rows_per_language
        )
    word_counts_df = stage(
        _count_words(
            train_df.select(
                language_id.alias("language"), make_valid_utf8("text").alias("text")
            )
        )
    )
    has_words = np.zeros(len(row_counts), bool)
    for _ in range(rounds):
        token_counts = _expected_token_counts(word_counts_df, vocabulary, log_probs)
        has_words, log_probs = token_counts.any(axis=1), _smooth_token_distributions(
            token_counts, smoothing
        )
    languages = [
        language for language, is_trained in zip(row_counts, has_words) if is_trained
    ]
    return LanguageModel(
        vocabulary,
        languages,
        np.log([row_counts[name] for name in languages]),
        log_probs[has_words],
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``lang_score``, its posterior probability.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in sort order. Rows are scored independently with
    no shuffle, so duplicates are preserved and no ID column is required. Existing ``lang_pred`` and
    ``lang_score`` columns are replaced, and all other columns pass through.
    """
    require_columns(docs_df, "text")
    if not model.languages:
        return unnest_row(
            nest_row(docs_df), lang_pred=lit(UNDETERMINED), lang_score=lit(0.0)
        )

    @arrow_udf("struct<language: string, chance: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = np.vstack(
            [
                model.posteriors(texts[rows])
                for rows in chunk_by_bytes(texts, max_bytes=_CHUNK_BYTES)
            ]
        )
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["language", "chance"]
        )

    scored_df = nest_row(
        docs_df,
        best=predict_language(make_valid_utf8("text")),
        has_letter=col("text").rlike(r"\p{L}"),
    )
    return unnest_row(
        scored_df,
        lang_pred=when(col("has_letter"), col("best.language")).otherwise(UNDETERMINED),
        lang_score=when(col("has_letter"), col("best.chance")).otherwise(0.0),
    )


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode words, returning each occurrence's text index and word index, and the normalized dictionary."""
    words = TokenizedTexts(texts, LETTERS_LOWER)
    encoded = words.spelled().view(pa.large_string()).dictionary_encode()
    normalized = pc.utf8_replace_slice(pc.utf8_lower(encoded.dictionary), 0, 0, " ")
    return (
        np.repeat(np.arange(len(texts)), words.counts),
        encoded.indices.to_numpy().astype(np.int64),
        normalized,
    )


def _count_words(examples_df: DataFrame) -> DataFrame:
    def count_partition_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_bytes(batch["text"], max_bytes=_CHUNK_BYTES):
                text_ids, word_ids, words = _distinct_words(batch["text"][rows])
                language_ids = (
                    batch["language"][rows].to_numpy().astype(np.int64)[text_ids]
                )
                keys, counts = np.unique(
                    (language_ids << 32) | word_ids, return_counts=True
                )
                decoded_words = words.take(keys & 0xFFFFFFFF).cast(pa.string())
                yield pa.record_batch(
                    {"language": keys >> 32, "word": decoded_words, "n": counts}
                )

    partial_counts_df = examples_df.mapInArrow(
        count_partition_words, "language bigint, word string, n bigint"
    )
    return (
        partial_counts_df.groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("language")
    )


def _expected_token_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step, returning one expected count per language and token regardless of the number of words."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros_like(log_probs)
        for batch in batches:
            for language_id in pc.unique(batch["language"]).to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language_id))
                lattice = Lattice(language_batch["word"], vocabulary)
                token_counts[language_id] += lattice.expected_uses(
                    log_probs[language_id], language_batch["n"].to_numpy()
                )
        nonzero_indices = np.flatnonzero(token_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": token_counts.flat[nonzero_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell bigint, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    token_counts = np.zeros_like(log_probs)
    token_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return token_counts


def _smooth_token_distributions(
    token_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Run the M-step, smoothing with an equal mix of the cross-language mean and the uniform distribution."""
    token_probs = token_counts / np.maximum(token_counts.sum(axis=1, keepdims=True), 1)
    background = (token_probs.mean(axis=0) + 1 / token_counts.shape[1]) / 2
    return np.log((1 - smoothing) * token_probs + smoothing * background)
