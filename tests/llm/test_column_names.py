"""Tests for how operators handle input/output column name collisions and non-integer ids."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df
from tickerloom.llm.crf import LinearChainCRF
from tickerloom.llm.decontamination import find_benchmark_overlap
from tickerloom.llm.exact_dedup import DigestIndex
from tickerloom.llm.html_extraction import Extractor, extract_main_text
from tickerloom.llm.mixing import mix_sources
from tickerloom.llm.near_dedup import near_duplicate_groups
from tickerloom.llm.pii import find_personal_data
from tickerloom.llm.prefix_trie import build_prefix_trie
from tickerloom.llm.reputation import Reputation
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.toxicity import Lexicon, score_toxicity
from tickerloom.llm.url_filter import classify_urls, build_rule_table

UNTRAINED_MODEL = LinearChainCRF({}, [[[0, 0], [0, 0]]] * 2)
TRANSFORMS_BY_OUTPUT_COLUMNS = {
    "epoch n_words": lambda docs: mix_sources(docs, {"web": 1}),
    "toxicity": lambda docs: score_toxicity(docs, Lexicon({})),
    "pii_spans": find_personal_data,
    "n_words n_hit hit_spans item_ids contaminated": lambda docs: find_benchmark_overlap(
        docs, docs
    ),
    "text": lambda docs: extract_main_text(
        docs, Extractor(UNTRAINED_MODEL, UNTRAINED_MODEL)
    ),
    "n_words n_removed removed_spans": lambda docs: remove_repeated_passages(
        docs.withColumn("doc_id", lit(1))
    ),
    "host path rule verdict bad_rate bad_rate_low": lambda docs: classify_urls(
        docs, build_rule_table(docs.sparkSession, {}), Reputation([], 0, 0, ())
    ),
}


@pytest.fixture
def docs(spark):
    """Return one synthetic row with string ids, usable as a document, page, benchmark item or chat turn."""
    row = dict.fromkeys(
        [
            "doc_id",
            "item_id",
            "conv_id",
            "turn",
            "role",
            "text",
            "html",
            "url",
            "source",
        ],
        "web",
    )
    return make_df(spark, ", ".join(f"{name} string" for name in row), [row])


@pytest.mark.parametrize("names", TRANSFORMS_BY_OUTPUT_COLUMNS)
def test_output_column_overwrites_input_column_with_same_name(docs, names):
    input_df = docs.withColumns(dict.fromkeys(names.split(), lit("mine")))
    result_df = TRANSFORMS_BY_OUTPUT_COLUMNS[names](input_df)
    assert result_df.columns == input_df.columns and "mine" not in tuple(
        result_df.first()
    )


def test_operators_that_order_by_id_reject_non_integer_ids(spark, docs, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    for operator in (
        index.admit,
        near_duplicate_groups,
        remove_repeated_passages,
        build_prefix_trie,
    ):
        with pytest.raises(ValueError, match="must be an integer"):
            operator(docs)
