"""Operators for universes: named lists of symbols that are analyzed together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count_distinct, get, lit, upper

from tickerloom.functions.text import exchange_code, safe_name
from tickerloom.operators.joins import skew_join, with_totals

# Maps each catalog column to its attribute name in the source universe lists.
ATTRIBUTES = {
    "description": "descricao",
    "segment": "segmento",
    "sector": "setor",
    "products": "producao",
    "market": "mercado",
}


def distinct_members(universe_members: DataFrame) -> DataFrame:
    """Return each universe's distinct symbols, uppercased to match the price bars."""
    return universe_members.select(
        "universe", upper("symbol").alias("symbol")
    ).distinct()


def _get_attribute(name: str) -> Column:
    return get(F.filter("attrs", lambda entry: entry["attr_name"] == name), 0)[
        "attr_value"
    ]


def catalog(universe_members: DataFrame) -> DataFrame:
    """Build a member catalog with symbol variants, flattened attributes and market type conflicts across universes."""
    market_symbol = upper("symbol")
    entries = universe_members.select(
        "universe",
        "symbol",
        market_symbol.alias("market_symbol"),
        exchange_code(market_symbol).alias("exchange_code"),
        safe_name(market_symbol).alias("safe_name"),
        *[
            _get_attribute(attribute).alias(column)
            for column, attribute in ATTRIBUTES.items()
        ],
        "market_type",
    )
    with_symbol_stats = with_totals(
        entries,
        ["market_symbol"],
        spread=["universe"],
        n_universes=count_distinct("universe"),
        type_conflict=~F.min("market_type").eqNullSafe(F.max("market_type")),
    )
    return with_symbol_stats.select(
        *entries.columns, "n_universes", "type_conflict"
    ).drop("market_type")


def label_members(universe_members: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build chart labels for each universe member and left join ``metrics`` on the uppercased symbol.

    The labels are ``name (market type)`` and ``SYMBOL | country``; each is null if any component is null.
    """
    labelled = universe_members.select(
        "universe",
        "symbol",
        upper("symbol").alias("_quoted"),
        concat("display_name", lit(" ("), "market_type", lit(")")).alias("type_label"),
        concat(upper("symbol"), lit(" | "), "country").alias("country_label"),
    )
    keyed_metrics = metrics.withColumnRenamed("symbol", "_quoted")
    return skew_join(
        labelled, keyed_metrics, ["_quoted"], spread=["universe"], how="left"
    ).drop("_quoted")
