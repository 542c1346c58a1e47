"""Substring matching of many codes against many texts, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    substr,
    transform,
)

from tickerloom.functions.logic import once


def substring_join(
    texts: DataFrame, text_col: str, codes: DataFrame, code_col: str
) -> DataFrame:
    """Join ``texts`` to ``codes`` where ``text_col`` contains ``code_col``, dropping ``text_col``.

    Each text is split into its distinct n-grams for every code length, and those n-grams are the
    join keys. The cost scales with the text volume and the number of distinct code lengths, not
    with the number of codes, and neither side has to be small. Nulls on either side never match.
    """

    # Bytes can be sliced at any offset in constant time, and UTF-8 never matches in the middle of a character.
    def extract_ngrams(text_bytes: Column) -> Column:
        def extract_for_length(length: Column) -> Column:
            starts = sequence(lit(1), F.length(text_bytes) - length + 1)
            return array_distinct(
                transform(
                    starts, lambda start: F.hex(substr(text_bytes, start, length))
                )
            )

        return flatten(
            transform(
                F.filter("_lengths", lambda length: length <= F.length(text_bytes)),
                extract_for_length,
            )
        )

    text_ngrams = (
        texts.withColumn(
            "_lengths", codes.agg(collect_set(octet_length(code_col))).scalar()
        )
        .withColumn(
            "_gram", explode(once(col(text_col).cast("binary"), extract_ngrams))
        )
        .drop(text_col, "_lengths")
    )
    return text_ngrams.join(codes.withColumn("_gram", F.hex(code_col)), "_gram").drop(
        "_gram"
    )
