"""Test language identification against brute-force sums over all segmentations. All texts are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tests.llm.builders import (
    collect_by_id,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tickerloom.llm import queries
from tickerloom.llm.language_id import (
    fit_language_model,
    identify_language,
    load_vocabulary,
)
from tickerloom.llm.piece_lattice import MAX_WORD_LENGTH, Lattice, Vocabulary

SMALL_VOCABULARY = Vocabulary(
    [
        b" a",
        b"ab",
        b"aba",
        b"bab",
        b" xy",
        b"yx",
        b"xyxy",
        b" abab",
        "é".encode(),
        "aé".encode(),
    ]
)
EXAMPLES = [
    (1, "abab aba ab", "one"),
    (2, "Bab, aÉ abba!", "one"),
    (3, "xyxy yx xy", "two"),
    (4, "xyyx", "two"),
]


def make_labelled_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string, lang string", rows)


def segmentations(word, piece_ids):
    if not word:
        yield []
    for length in range(1, len(word) + 1):
        if word[:length] in piece_ids:
            yield from (
                [piece_ids[word[:length]], *rest]
                for rest in segmentations(word[length:], piece_ids)
            )


def weighted_segmentations(word, vocabulary, log_probs):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    return [
        (path, math.exp(log_probs[path].sum()))
        for path in segmentations(word.encode(), piece_ids)
    ]


@pytest.mark.parametrize("is_public", [False, True])
def test_lattice_sums_over_all_segmentations(is_public):
    vocabulary = load_vocabulary() if is_public else SMALL_VOCABULARY
    rng = random.Random(1)
    words = [
        " " + "".join(rng.choices("ababxyé", k=rng.randint(1, 8))) for _ in range(20)
    ] + [" nation", " 日本語"]
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(len(vocabulary))))
    counts = np.arange(1, len(words) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(vocabulary))
    for word, count in zip(words, counts):
        paths = weighted_segmentations(word, vocabulary, log_probs)
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / likelihoods[-1])
    lattice = Lattice(pa.array(words), vocabulary)
    np.testing.assert_allclose(lattice.log_likelihoods(log_probs), np.log(likelihoods))
    np.testing.assert_allclose(
        lattice.expected_uses(log_probs, counts), expected_counts
    )


def test_scores_every_byte_of_word_exceeding_max_length():
    length = 3 * MAX_WORD_LENGTH + 5
    log_probs = np.full(len(SMALL_VOCABULARY), -2.0)
    assert Lattice(pa.array(["z" * length, "z"]), SMALL_VOCABULARY).log_likelihoods(
        log_probs
    ).tolist() == [-2.0 * length, -2.0]


def test_score_is_posterior_given_full_text(spark):
    model = fit_language_model(
        make_labelled_df(spark, [*EXAMPLES, (5, "ba", "one")]), SMALL_VOCABULARY
    )
    joint = [
        prior
        * sum(
            weight
            for _, weight in weighted_segmentations(
                " q éx", SMALL_VOCABULARY, log_probs
            )
        )
        for prior, log_probs in zip((3, 2), model.log_chances)
    ]
    row = identify_language(
        make_labelled_df(spark, [(1, "Q; Éx", None)]), model
    ).first()
    assert (row.lang_pred, row.lang_score) == (
        ["one", "two"][np.argmax(joint)],
        pytest.approx(max(joint) / sum(joint)),
    )
    assert np.exp(model.log_chances).sum(axis=1) == pytest.approx(1)


def test_more_rounds_increase_training_likelihood(spark):
    lattice = Lattice(pa.array([" xyxy", " yx", " xy", " xyyx"]), SMALL_VOCABULARY)
    models = [
        fit_language_model(
            make_labelled_df(spark, EXAMPLES),
            SMALL_VOCABULARY,
            rounds=rounds,
            smoothing=1e-9,
        )
        for rounds in (1, 3)
    ]
    initial_log_likelihood, final_log_likelihood = (
        lattice.log_likelihoods(model.log_chances[1]).sum() for model in models
    )
    assert final_log_likelihood > initial_log_likelihood


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (5, None, "one"),
        (6, "abab", None),
        (7, "12 ...", "wordless"),
        (None, "ab", "one"),
        EXAMPLES[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, EXAMPLES + edge_cases)),
        SMALL_VOCABULARY,
    )
    assert model.languages == ["one", "two"]
    texts = [
        None,
        "",
        "12 — ½ ☃!",
        "ABAB",
        "abab " * 10 + "xyxy " * 300_000,
        "xy" * 500_000,
        "ABAB",
    ]
    docs = make_df(spark, "text string, lang_pred int", [(text, 0) for text in texts])
    rows = identify_language(with_conflicting_columns(docs), model).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "one",
        "two",
        "two",
        "one",
    ]
    assert [row.lang_score for row in rows[:3]] == [0, 0, 0] and all(
        0.5 <= row.lang_score <= 1 for row in rows[3:]
    )
    assert preserves_conflicting_columns(rows)
    assert (
        identify_language(make_labelled_df(spark, [(1, None, None)]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_language(make_labelled_df(spark, []), model).count() == 0


def test_breaks_ties_by_language_order(spark):
    tied_docs = make_labelled_df(spark, [(1, "ab", "second"), (2, "ab", "first")])
    assert collect_by_id(
        identify_language(tied_docs, fit_language_model(tied_docs, SMALL_VOCABULARY)),
        "doc_id",
        "lang_pred",
        "lang_score",
    ) == {
        1: ("first", 0.5),
        2: ("first", 0.5),
    }


@pytest.mark.parametrize("rows", [[], [(1, "ab", None)], [(1, "12", "one")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    model = fit_language_model(make_labelled_df(spark, rows), SMALL_VOCABULARY)
    assert {
        row[-2:]
        for row in identify_language(make_labelled_df(spark, EXAMPLES), model).collect()
    } == {("und", 0.0)}


def test_downsampling_preserves_minority_language(spark):
    rows = [(doc_id, "abab aba", "large") for doc_id in range(2000)] + [
        (2000, "xyxy", "small")
    ]
    model = fit_language_model(
        make_labelled_df(spark, rows), SMALL_VOCABULARY, rows_per_language=20
    )
    assert (
        identify_language(make_labelled_df(spark, [(1, "xyxy xyxy xyxy", None)]), model)
        .first()
        .lang_pred
        == "small"
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            make_labelled_df(spark, rows), SMALL_VOCABULARY, max_languages=1
        )


def test_held_out_accuracy_on_sample_table(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = queries.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    for language in set(labels.values()):
        predictions = [
            row.lang_pred
            for row in rows
            if row.held_out and labels[row.doc_id] == language
        ]
        assert predictions.count(language) >= 0.93 * (
            len(predictions) - predictions.count("und")
        )
