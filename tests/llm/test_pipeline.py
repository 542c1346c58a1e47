"""Test each corpus pipeline stage on the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.builders import (
    documents,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tickerloom.runtime import materialize


def test_stages_produce_expected_output_and_are_skipped_on_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    inputs = []

    def capture_inputs(transform):
        def stage(spark, docs, sf_dir):
            assert docs.columns == pq.read_schema(f"{data_dir}/documents.parquet").names
            inputs.append(dict(docs.select("doc_id", "text").collect()))
            return transform(spark, docs, sf_dir)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            (name, capture_inputs(transform))
            for name, transform in corpus_pipeline.STAGES
        ],
    )
    mix = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    raw, non_toxic, exact_deduped, near_deduped, decontaminated = inputs

    labels = pq.read_table(f"{data_dir}/labels.parquet").drop_null().to_pylist()
    assert sum(
        (label["doc_id"] in non_toxic) != label["toxic"] for label in labels
    ) >= 0.95 * len(labels)
    assert exact_deduped.keys() == {
        keep_id for keep_id, *_ in plain.exact_duplicates(non_toxic).values()
    }
    assert near_deduped.keys() == {
        root for _, root, _ in plain.near_duplicates(exact_deduped, "0.8").values()
    }
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    hits = plain.contamination(near_deduped, items, 10)
    assert decontaminated == {
        doc_id: raw[doc_id] for doc_id, (_, n_hit, _) in hits.items() if not n_hit
    }
    assert all(decontaminated[row.doc_id].startswith(row.text) for row in mix)
    n_words = sum(len(plain.words(text)) for text in decontaminated.values())
    rounding_tolerance = len({row.source for row in mix}) / 2
    assert sum(len(plain.words(row.text)) for row in mix) == pytest.approx(
        n_words, abs=rounding_tolerance
    )

    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == len(mix)
        and len(inputs) == 5
    )


def test_reruns_stages_when_input_changes(spark, tmp_path, monkeypatch):
    def passthrough(spark, docs, sf_dir):
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", passthrough)])
    for n_documents in (1, 2):
        for name in ("documents", "labels", "benchmark"):
            pq.write_table(
                pa.table({"doc_id": range(n_documents)}), tmp_path / f"{name}.parquet"
            )
        assert (
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
            == n_documents
        )


def run_all_stages(spark, data_dir, docs):
    row_counts = []
    for _, transform in corpus_pipeline.STAGES:
        docs = materialize(transform(spark, docs, data_dir))
        row_counts.append(docs.count())
    return row_counts, docs.collect()


def test_handles_null_blank_duplicate_and_long_rows_with_conflicting_columns(
    spark, data_dir
):
    long_doc_words = random_words(0, 100_000)
    rows = [
        (1, None, None),
        (2, "", "s"),
        (3, "twice over", "s"),
        (3, "twice over", "s"),
        (None, "no id", "s"),
    ]
    rows += [(4, " ".join(long_doc_words), "s"), (5, " ".join(long_doc_words[1:]), "s")]
    row_counts, mix = run_all_stages(
        spark, data_dir, with_conflicting_columns(documents(spark, rows))
    )
    assert row_counts == [7, 5, 4, 4, 3] and preserves_conflicting_columns(mix)
    assert {row.doc_id: row.n_words for row in mix} == {3: 2, None: 2, 4: 100_000}


def test_handles_empty_input(spark, data_dir):
    assert run_all_stages(spark, data_dir, documents(spark, [])) == ([0] * 5, [])
