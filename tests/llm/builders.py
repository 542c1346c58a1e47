"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Names that collide with the operators' temporary columns, plus one that needs escaping.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "key",
    "size",
    "digest",
    "node",
    "home",
    "found",
    "rules",
    "n_rows",
    "odd.`name`",
)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from an id-to-text mapping or (doc_id, text, source) rows."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect rows into a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = (df.select(*columns) if columns else df).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
