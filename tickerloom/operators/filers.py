"""Filer key normalization, entity resolution and amount parsing for financial statement lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    substr,
    when,
    xxhash64,
)

from tickerloom.functions.text import numeric_key, statement_amount, trimmed_key
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import with_totals
from tickerloom.runtime import materialize

RAW_KEYS = ("cnpj_cia", "denom_cia", "cd_cvm")
CLEAN_KEYS = ("tax_id", "filer_name", "filer_code")

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def with_clean_keys(lines: DataFrame) -> DataFrame:
    """Add ``tax_id``, ``filer_name`` and ``filer_code``: the filer keys without padding, or null."""
    return lines.withColumns(
        {
            "tax_id": trimmed_key(col("cnpj_cia")),
            "filer_name": trimmed_key(col("denom_cia")),
            "filer_code": numeric_key(col("cd_cvm"), max_digits=18),
        }
    )


def count_key_combinations(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct kind count and year range for each combination of clean keys.

    Lines are pre-aggregated by raw key, so cleaning runs once per raw variant instead of once per line.
    """
    raw_key_counts = lines.groupBy(*RAW_KEYS, "kind").agg(
        count("*").alias("n_lines"),
        F.min("file_year").alias("first_year"),
        F.max("file_year").alias("last_year"),
    )
    return (
        with_clean_keys(raw_key_counts)
        .groupBy(*CLEAN_KEYS)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("kind").alias("n_kinds"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )


def resolve_filer_identities(lines: DataFrame) -> DataFrame:
    """Group tax ids whose lines are transitively linked by a shared tax id, name or code.

    Keys are the nodes of a graph. Each is prefixed with its index in ``CLEAN_KEYS``, so tax ids
    sort first and the root of a connected component is its smallest tax id.
    """
    key_counts = with_clean_keys(
        lines.groupBy(*RAW_KEYS).agg(count("*").alias("n_lines"))
    )
    nodes = [
        concat(lit(str(i)), col(key).cast("string")) for i, key in enumerate(CLEAN_KEYS)
    ]
    filers = materialize(
        key_counts.select(
            coalesce(*nodes).alias("node"), array(*nodes).alias("keys"), "n_lines"
        )
    )
    roots = connected_components(
        filers.select(col("node").alias("a"), explode("keys").alias("b"))
    )

    is_tax_id = col("node").startswith("0")
    resolved_nodes = (
        filers.dropna(subset="node")
        .groupBy("node")
        .agg(F.sum("n_lines").alias("own_lines"))
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return (
        with_totals(
            resolved_nodes,
            ["root"],
            spread=["node"],
            n_tax_ids=count_if(is_tax_id),
            n_lines=F.sum("own_lines"),
        )
        .filter(is_tax_id)
        .select(
            substr("node", lit(2)).alias("tax_id"),
            substr("root", lit(2)).alias("group_tax_id"),
            "n_tax_ids",
            "n_lines",
        )
    )


def with_amounts(lines: DataFrame) -> DataFrame:
    """Parse ``vl_conta`` into an exact ``amount`` and add a ``parse_status`` of ok, missing or unreadable."""
    raw_amount = col("vl_conta")
    status = (
        when(isnotnull("amount"), "ok")
        .when(raw_amount != "", "unreadable")
        .otherwise("missing")
    )
    return lines.withColumn("amount", statement_amount(raw_amount)).withColumn(
        "parse_status", status
    )


def _distinct_estimate(value: Column) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct filer and account counts per kind and year."""
    return lines.groupBy("kind", "file_year").agg(
        count("*").alias("n_lines"),
        _distinct_estimate(trimmed_key(col("cnpj_cia"))).alias("n_filers"),
        _distinct_estimate(col("cd_conta")).alias("n_accounts"),
    )
