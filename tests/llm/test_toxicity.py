"""Test text normalization, term matching and lexicon training. The insults and their obfuscations are synthetic."""

import math
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_rows
from tests.llm.builders import (
    documents,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tickerloom.llm.folding import TextNormalizer, normalize_words
from tickerloom.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"trash": 10.0, "nitwit*": 20.0, "go away": 40.0},
    bias=-4.0,
    exceptions=["trash can", "the trash"],
)


@pytest.mark.parametrize(
    "disguise",
    [
        "STUPID",
        "5tup1d",
        "$tup!d",
        "ѕtuріd",
        "ｓｔｕｐｉｄ",
        "𝐬tüpíd",
        "stu\u200bpid",
        "stupid!!!",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(f"So, {disguise} 2024 $15") == [
        "so",
        "stupid",
        "2024",
        "$15",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aZ 12$!@.\n\0éоﬁ½한😀\u0301\u200b", max_size=20),
        max_size=5,
    )
)
def test_batch_normalization_matches_per_word_reference(texts):
    def normalize_reference(text):
        decomposed = unicodedata.normalize("NFKD", text or "").lower().replace("о", "o")
        stripped = "".join(
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        words = re.findall(r"[\w@$!]*\w", stripped)
        return [
            (
                w
                if re.fullmatch(r"\$*\d+", w)
                else w.translate(str.maketrans("1@$!", "iasi"))
            )
            for w in words
        ]

    normalized = TextNormalizer().fold(texts)
    expected = [normalize_reference(text) for text in texts]
    assert normalized.lines == "".join(
        " ".join(["", *words, "\n"]) for words in expected
    )
    assert normalized.n_words.tolist() == [len(words) for words in expected]


def test_terms_and_exceptions_do_not_match_across_documents(spark):
    docs = documents(
        spark, enumerate(["go", "away", "the", "trash trash", "can"])
    ).coalesce(1)
    assert collect_sorted_rows(drop_toxic(docs, LEXICON), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]


def test_score_excludes_exceptions_and_normalizes_by_sqrt_length(spark):
    weights = {
        None: 0,
        "": 0,
        "Tr4sh, trash!": 20,
        "trashy untrash": 0,
        "a trash can of trash": 10,
        "the trash can": 0,
        "n1twits, go\naway": 60,
        "calm " * 300_000 + "nitwit": 20,
    }
    scored_df = score_toxicity(documents(spark, enumerate(weights)), LEXICON)
    margins = [
        weight / math.sqrt(len((text or "").split()) + 20) - 4
        for text, weight in weights.items()
    ]
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    ] == pytest.approx([1 / (1 + math.exp(-margin)) for margin in margins])


def test_drop_toxic_preserves_non_toxic_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "fine"), (1, "fine"), (None, None), (2, "Go away!")])
    )
    filtered_df = drop_toxic(docs, LEXICON)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
    ] and preserves_conflicting_columns(filtered_df.collect())


def test_fitted_lexicon_matches_words_and_stems_in_unseen_texts(spark):
    def make_text(doc_id):
        insults = 2 * [
            (
                f"grumble{chr(97 + doc_id // 26)}{chr(97 + doc_id % 26)}"
                if doc_id % 2
                else "blorp"
            )
        ]
        return " ".join(
            [
                "the",
                "grumpy",
                *random_words(doc_id, 40),
                *(insults if doc_id % 5 == 0 else []),
            ]
        )

    docs = documents(
        spark, {doc_id: make_text(doc_id) for doc_id in range(300)} | {300: None}
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *[(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)],
            (300, 0),
            (201, None),
            (None, 1),
        ],
    )
    lexicon = fit_lexicon(docs, labels, max_rows=150)
    assert {
        "blorp",
        "grumble*",
    } <= lexicon.weights.keys() and "the" not in lexicon.weights
    assert collect_sorted_rows(drop_toxic(docs, lexicon), "doc_id") == [
        (doc_id,) for doc_id in range(301) if doc_id % 5 or doc_id == 300
    ]


def test_lexicon_fitted_on_empty_input_drops_no_rows(spark):
    lexicon = fit_lexicon(
        documents(spark, {}), make_df(spark, LABELS_SCHEMA, []), exceptions=()
    )
    assert drop_toxic(documents(spark, {1: "anything"}), lexicon).count() == 1
    assert score_toxicity(documents(spark, {}), lexicon).isEmpty()
