"""Row-level reports that run the corpus operators on full tables with production settings.

The data directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), their ``labels``
(``doc_id``, ``quality``, ``toxic``), a ``benchmark`` (``item_id``, ``text``), web ``pages``
(``page_id``, ``url``, ``html``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
Long outputs are reported as digests so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    first,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tickerloom.llm import chat, pii
from tickerloom.llm.decontamination import find_benchmark_overlap
from tickerloom.llm.exact_dedup import DigestIndex
from tickerloom.llm.html_extraction import extract_main_text, fit_extractor
from tickerloom.llm.language_id import (
    fit_language_model,
    identify_language,
    load_vocabulary,
)
from tickerloom.llm.minhash import SimilarityConfig
from tickerloom.llm.mixing import assign_cyclic_weights, plan_mix
from tickerloom.llm.near_dedup import near_duplicate_groups
from tickerloom.llm.page_labels import bootstrap_labels
from tickerloom.llm.prefix_trie import build_prefix_trie
from tickerloom.llm.reputation import fit_reputation
from tickerloom.llm.source_divergence import profile_terms
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tickerloom.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from tickerloom.llm.urls import extract_path
from tickerloom.runtime import new_scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)

# Number of batches used to load a corpus into the digest index. Each is deduplicated against earlier batches.
INDEX_BATCHES = 3

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_lexicon(read_corpus_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_lexicon(spark, data_dir),
    )
    score = col("toxicity")
    predicted = (col("toxicity") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows, then hash the turns and targets parsed back from them.

    Hashing requires the full text in one row. Most conversations fit in a single window and are
    hashed before the shuffle, so only the text of multi-window conversations is shuffled.
    """
    is_single_window = size("new_turns") == col("conversation_turns")

    def aggregate_digest(text: Column) -> Column:
        chunks = sort_array(
            collect_list(
                when(~is_single_window, struct("first_turn", text.alias("piece")))
            )
        )
        return coalesce(
            first(when(is_single_window, sha2(text, 256))), _sha256(chunks["piece"], "")
        )

    turns_text = array_join(
        transform(
            "new_turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
        ),
        "",
    )
    return (
        chat.parse_chat_windows(chat.build_chat_windows(conversations))
        .groupBy("conv_id")
        .agg(
            F.sum(size("new_turns")).alias("n_turns"),
            aggregate_digest(turns_text).alias("turns_sha256"),
            F.sum(length("loss_text")).alias("loss_chars"),
            aggregate_digest(col("loss_text")).alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the context-free PII kinds."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    context_free_kinds = [
        recognizer.kind for recognizer in pii.CONTEXT_FREE_RECOGNIZERS
    ]
    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in context_free_kinds
        ],
        _sha256(format_spans(filter_spans(*context_free_kinds)), ",").alias(
            "base_sha256"
        ),
        array_join(format_spans(col("pii_spans")), ",").alias("spans"),
        size("pii_spans").cast("bigint").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on labels bootstrapped from a sample of the pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_extractor(bootstrap_labels(pages, pick_by="page_id"))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy, loading batches into the index at ``index_dir`` or a new index."""
    index = DigestIndex(
        spark, index_dir or new_scratch_path(spark, "digest-index"), best_wins=True
    )
    return index.admit(read_corpus_table(spark, data_dir, "documents"), INDEX_BATCHES)


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    reputation = fit_reputation(
        label_pages(pages, read_corpus_table(spark, data_dir, "labels"))
    )
    return classify_urls(pages, build_rule_table(spark, URL_RULES), reputation).drop(
        "url"
    )


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join pages to labels on the URL path's trailing document ID, flagging toxic or low-quality pages as ``bad``."""
    doc_id = regexp_extract(
        extract_path(col("url")), r"/([0-9]+)(?:/|\.html)?\z", 1
    ).try_cast("bigint")
    binary_labels = labels.select(
        "doc_id", ((col("toxic") == 1) | (col("quality") == 0)).alias("bad")
    )
    return (
        pages.select("url", doc_id.alias("doc_id"))
        .join(binary_labels, "doc_id")
        .select("url", "bad")
    )


def language_predictions(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Predict each document's language and flag the 25% of documents held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out), load_vocabulary(rank_file))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from every other source and its top 200 overrepresented terms, per language."""

    def format_section(section: str, ranked: DataFrame, item_col: str) -> DataFrame:
        columns = [
            lit(section).alias("part"),
            col(item_col).alias("item"),
            col("divergence").alias("value"),
        ]
        return ranked.select("lang", "source", *columns, "rank")

    profiles = profile_terms(read_corpus_table(spark, data_dir, "documents"))
    return format_section("pair", profiles.between_sources(), "other").union(
        format_section("term", profiles.overused_terms(), "term")
    )


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report every distinct conversation prefix, with a digest of the IDs of the conversations that end there."""
    return (
        build_prefix_trie(turns, conversations).with_ending_digests().drop("n_tokens")
    )


def _sha256(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)
