"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tickerloom.llm.crf import LinearChainCRF, LabelledSequences, fit_crf
from tickerloom.llm.html_blocks import Page
from tickerloom.llm.html_features import block_features, container_features, holders
from tickerloom.llm.page_labels import sample_pages
from tickerloom.operators.columns import require_columns

_SEQUENCE_TYPE = pa.list_(
    pa.struct(
        {
            "features": pa.list_(pa.string()),
            "adjoining": pa.bool_(),
            "label": pa.bool_(),
        }
    )
)
_EXAMPLE_TYPE = pa.struct({"holders": _SEQUENCE_TYPE, "blocks": _SEQUENCE_TYPE})


@dataclass(frozen=True)
class Extractor:
    """A two-stage model: ``holders`` scores candidates for the main container, and ``blocks`` labels each block."""

    holders: LinearChainCRF
    blocks: LinearChainCRF


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2_500, blocks_per_page: int = 128
) -> Extractor:
    """Train an extractor on the ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

    Up to ``max_pages`` pages are sampled by hash. Each is parsed in full on the executors, regardless
    of size, and features for at most ``blocks_per_page`` blocks from its head and tail are collected
    to the driver. Rows with a null in either column are ignored, and a model trained on no data
    extracts no text. Use ``page_labels.bootstrap_labels`` to generate labelled pages from an
    unlabelled crawl.
    """
    require_columns(labelled_df, "html", "main_text")

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def featurize(markups: pa.Array, main_texts: pa.Array) -> pa.Array:
        pages = zip(markups.to_pylist(), main_texts.to_pylist())
        return pa.array(
            [build_training_example(*page, blocks_per_page) for page in pages],
            _EXAMPLE_TYPE,
        )

    sample_df = sample_pages(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    examples = (
        sample_df.select("key", featurize("html", "main_text").alias("example"))
        .toArrow()
        .sort_by("key")
    )
    return Extractor(
        *map(_fit_sequences, examples["example"].combine_chunks().flatten())
    )


def extract_main_text(pages_df: DataFrame, model: Extractor) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` that the model labels as main text, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Rows are processed independently with no shuffle,
    and empty input returns an empty result. No ID column is required. An existing ``text`` column
    is replaced, and all other columns pass through.
    """
    require_columns(pages_df, "html")

    @arrow_udf("string")
    def extract(markups: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(markup.as_py(), model) for markup in markups], pa.string()
        )

    return pages_df.withColumn("text", extract("html"))


def main_text(markup: str | None, model: Extractor) -> str:
    """Extract the main text of a single page."""
    page = Page(markup)
    if not page.blocks:
        return ""
    candidates = holders(page)
    scores = [
        model.holders.vote(features) for features in container_features(candidates)
    ]
    labels = model.blocks.decode(
        block_features(page, candidates[scores.index(max(scores))]), page.adjoining()
    )
    return "\n".join(block.text for block in compress(page.blocks, labels))


def build_training_example(markup: str, text: str, max_items: int) -> tuple[list, list]:
    """Convert a labelled page into training sequences for the container and block models.

    The main container is the first one with main text that shares its DOM path with the largest such container.
    """
    page = Page(markup)
    if not page.blocks:
        return [], []
    labels = _align_blocks(
        [block.text for block in page.blocks],
        [" ".join(line.split()) for line in text.split("\n")],
    )
    n_main_blocks = Counter(
        block.element.holder for block in compress(page.blocks, labels)
    )
    candidates = holders(page)
    content_containers = [
        container for container in candidates if n_main_blocks[container.element]
    ] or candidates
    largest = max(content_containers, key=lambda container: container.mass)
    main_container = next(
        container
        for container in content_containers
        if container.element.shape == largest.element.shape
    )
    container_items = [
        (features, False, container is main_container)
        for container, features in zip(candidates, container_features(candidates))
        if any(labels)
        and (container is main_container or not n_main_blocks[container.element])
    ]
    block_items = zip(block_features(page, main_container), page.adjoining(), labels)
    return _take_head_and_tail(
        container_items, len(container_items), max_items
    ), _take_head_and_tail(block_items, len(labels), max_items)


def _align_blocks(blocks: Sequence[str], lines: Sequence[str]) -> list[bool]:
    """Return a mask of the blocks that match ``lines`` in order.

    Matching backwards from the earliest possible end skips earlier blocks with duplicate text.
    """
    block_texts = set(blocks)
    lines, n_matched, end = [line for line in lines if line in block_texts], 0, 0
    for i, block in enumerate(blocks):
        if n_matched < len(lines) and block == lines[n_matched]:
            n_matched, end = n_matched + 1, i + 1
    labels = [False] * len(blocks)
    for i in reversed(range(end)):
        if n_matched and blocks[i] == lines[n_matched - 1]:
            n_matched, labels[i] = n_matched - 1, True
    return labels


def _take_head_and_tail(items: Iterable, n_items: int, max_items: int) -> list:
    return [
        item
        for i, item in enumerate(items)
        if i < max_items // 2 or i >= n_items - max_items // 2
    ]


def _fit_sequences(chains: pa.ListArray) -> LinearChainCRF:
    """Fit a CRF. Given multiple pages, drop features that occur on only one of them to avoid overfitting."""
    features, adjoining, labels = chains.flatten().flatten()
    encoded = features.flatten().dictionary_encode()
    columns = (
        chains.value_lengths(),
        adjoining,
        labels,
        pc.list_parent_indices(features),
        encoded.indices,
    )
    *sequence_arrays, item_ids, feature_ids = (
        column.to_numpy(zero_copy_only=False) for column in columns
    )
    page_ids = pc.list_parent_indices(chains).to_numpy()[item_ids]
    doc_freqs = np.bincount(
        np.unique((feature_ids.astype(np.int64) << 32) | page_ids) >> 32
    )
    is_frequent = doc_freqs[feature_ids] >= min(2, len(chains))
    model = fit_crf(
        LabelledSequences(
            *sequence_arrays,
            item_ids[is_frequent],
            feature_ids[is_frequent],
            encoded.dictionary.to_pylist(),
        )
    )
    return LinearChainCRF(
        {name: weight for name, weight in model.weights.items() if weight},
        model.transitions,
    )
