"""Tests for exact deduplication with the digest index."""

from pyspark.sql.functions import col, sha2

from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
)
from tickerloom.llm.exact_dedup import DigestIndex, filter_unseen


def test_ignores_only_ascii_whitespace_and_keeps_longest_text_then_lowest_id(
    spark, tmp_path, as_if_large
):
    long_text = "word " * 400_000
    texts = {
        1: "ab",
        2: "a\x0b b",
        3: "a\t\nb",
        4: "a\xa0b",
        5: "AB",
        6: None,
        7: "",
        8: " ",
        9: long_text,
        10: long_text + "\n",
    }
    texts |= dict.fromkeys(range(100, 200), "a text that most rows hold")
    decisions_df = DigestIndex(spark, str(tmp_path)).admit(documents(spark, texts))
    assert collect_by_id(decisions_df) == plain.exact_duplicates(
        texts
    ) and not uses_python_udf(decisions_df)


def test_reopened_index_rejects_known_texts_and_batch_replay_is_idempotent(
    spark, tmp_path
):
    path = str(tmp_path / "the index")
    DigestIndex(spark, path, buckets=3).admit(documents(spark, {5: "old"}))
    index = DigestIndex(spark, path, buckets=7)
    batch_df = documents(spark, {1: "o l d", 2: "new", 3: "new"})
    for _ in range(2):
        assert collect_by_id(index.admit(batch_df), "doc_id", "keep_id", "kept") == {
            1: (5, False),
            2: (2, True),
            3: (2, False),
        }
    with index.as_table() as table_name:
        assert index.buckets == 3 and collect_sorted_rows(
            spark.table(table_name), "keep_id"
        ) == [(2,), (5,)]
        probe_df = spark.range(9).select(
            sha2(col("id").cast("string"), 256).alias("digest")
        )
        plan = (
            filter_unseen(probe_df, spark.table(table_name))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_deduplicates_across_batches_and_keeps_best_document(spark, tmp_path):
    texts = {
        doc_id: f"text {doc_id % 10}" + " " * (doc_id % 7) for doc_id in range(300)
    }
    index = DigestIndex(spark, str(tmp_path), best_wins=True)
    assert collect_by_id(
        index.admit(documents(spark, texts), batches=4)
    ) == plain.exact_duplicates(texts)
    assert 10 < index.entries.read().count() < 30
    index.compact()
    assert (
        index.entries.read().count() == 10
        and len(index.entries.read().inputFiles()) <= index.buckets
    )
    assert collect_by_id(
        index.admit(documents(spark, texts))
    ) == plain.exact_duplicates(texts)


def test_removes_duplicate_rows_and_ranks_null_ids_last(spark, tmp_path):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "shared"),
        (9, "shared"),
        (None, "alone"),
        (2, "a b"),
        (2, "ab "),
    ]
    deduped_rows = (
        DigestIndex(spark, str(tmp_path))
        .drop_duplicates(with_conflicting_columns(documents(spark, rows)))
        .collect()
    )
    assert sorted((row.doc_id or 0, row.text[0]) for row in deduped_rows) == [
        (0, "a"),
        (1, "t"),
        (2, "a"),
        (9, "s"),
    ]
    assert preserves_conflicting_columns(deduped_rows)


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).admit(documents(spark, {})).isEmpty()
