"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Filtering stages return rows unchanged, including any extra columns. Texts are evaluated without
truncation, and null text is treated as empty: one blank document passes the filters but adds nothing
to the mix. Duplicate rows are reduced to one, with ties broken by the smallest ``doc_id``. Rows are
not dropped for having a null id or source, and empty input produces an empty mix.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, length, xxhash64

import tickerloom
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.exact_dedup import DigestIndex
from tickerloom.llm.mixing import assign_cyclic_weights, mix_sources
from tickerloom.llm.near_dedup import drop_near_duplicates
from tickerloom.llm.queries import (
    INDEX_BATCHES,
    SOURCE_WEIGHT_CYCLE,
    read_corpus_table,
    train_toxicity_lexicon,
)
from tickerloom.llm.toxicity import drop_toxic
from tickerloom.runtime import build_session, new_scratch_path, scratch_scope
from tickerloom.sources.folders import Folder
from tickerloom.sources.outputs import OutputTable

_INPUT_TABLES = ("documents", "labels", "benchmark")
_FINGERPRINT_FILE = "_fingerprint"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels table."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"), best_wins=True)
    return index.drop_duplicates(docs, INDEX_BATCHES)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of the remaining words, with one row per document and epoch."""
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each stage's output as Parquet for the next to read.

    Outputs go to ``output_dir``, which defaults to a new scratch directory. A rerun into the same
    directory resumes after the last completed stage, unless an input file, the library version
    or the source code of that stage or an earlier one has changed.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    fingerprint = repr(
        (tickerloom.__version__, SOURCE_WEIGHT_CYCLE, _input_checksum(spark, sf_dir))
    )
    for name, transform in STAGES:
        fingerprint = hashlib.sha256(
            (fingerprint + inspect.getsource(transform)).encode()
        ).hexdigest()
        stage_table = OutputTable(spark, f"{output_root}/{name}")
        stage_dir = Folder(spark, f"{output_root}/{name}")
        if (
            not stage_dir.has(_FINGERPRINT_FILE)
            or stage_dir.read_text(_FINGERPRINT_FILE) != fingerprint
        ):
            with scratch_scope(spark), stage_table.replacement() as replacement_dir:
                transform(spark, docs, sf_dir).write.parquet(replacement_dir.path)
                replacement_dir.publish_text(_FINGERPRINT_FILE, fingerprint)
        docs = stage_table.read()
    return docs


def _input_checksum(spark: SparkSession, sf_dir: str) -> int:
    """Return a checksum of the input files' paths, sizes and modification times without opening them."""
    table_paths = [f"{sf_dir}/{name}.parquet" for name in _INPUT_TABLES]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables, options.output)
