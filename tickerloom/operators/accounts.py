"""Typed account amounts from financial statements: time series for research and restatement detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    lag,
    lit,
    when,
)

from tickerloom.functions.logic import all_of
from tickerloom.functions.text import statement_amount, trimmed_key

# Marks a statement's current reporting period, as opposed to the comparative period.
CURRENT_PERIOD = "ÚLTIMO"

_STATEMENT_KEY = ["kind", "tax_id", "dt_refer"]
_ENTRY_KEY = ["ordem_exerc", "cd_conta", "coluna_df"]


def _typed_columns() -> dict[str, Column]:
    version = when(
        col("versao").rlike(r"\A[0-9]{1,9}\z"), col("versao").try_cast("int")
    ).otherwise(0)
    return {
        "version_no": version,
        "coluna_df": coalesce("coluna_df", lit("")),
        "amount": statement_amount(col("vl_conta")),
    }


def account_series(ticker_lines: DataFrame) -> DataFrame:
    """Return one amount per ticker, kind, ``period_end`` and account, from each statement's latest version.

    ``amount`` is null unless the account's parseable lines have exactly one distinct value.
    ``year_change`` is the change from the same date a year earlier. Lines are aggregated per account
    first, so a window partition holds one statement or one account's yearly values, regardless of
    how many lines a filer has.
    """
    statement_key = ["ticker", "kind", "period_end"]
    account_key = ["cd_conta", "coluna_df"]
    is_date = col("dt_refer").rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    year = F.year("period_end")
    amount = col("amount")
    yoy_window = Window.partitionBy(
        "ticker", "kind", *account_key, date_format("period_end", "MM-dd")
    ).orderBy(year)
    prior_year_amount = when(
        lag(year).over(yoy_window) == year - 1, lag(amount).over(yoy_window)
    )
    return (
        ticker_lines.filter(col("ordem_exerc") == CURRENT_PERIOD)
        .withColumns(
            {
                **_typed_columns(),
                "period_end": when(is_date, col("dt_refer").try_cast("date")),
            }
        )
        .dropna(subset=["cd_conta", "period_end"])
        .groupBy(*statement_key, *account_key, "version_no")
        .agg(
            count("*").alias("n_lines"),
            count_distinct(amount).alias("n_amounts"),
            F.max(amount).alias("amount"),
        )
        .withColumn(
            "_latest", F.max("version_no").over(Window.partitionBy(*statement_key))
        )
        .filter(col("version_no") == col("_latest"))
        .withColumn("amount", when(col("n_amounts") == 1, amount))
        .withColumn("year_change", amount - prior_year_amount)
        .drop("_latest")
    )


def find_restatements(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Find entries that were ``added``, ``withdrawn`` or ``restated`` in statements present in both inputs.

    Statements are keyed by kind, tax id and date, and compared using the latest version in each input.
    An entry with several lines takes their maximum amount, so duplicate lines have no effect.
    """
    is_new = col("is_new")
    window = Window.partitionBy(*_STATEMENT_KEY)

    def parse_entries(lines: DataFrame, new: bool) -> DataFrame:
        typed = lines.withColumns(
            {
                **_typed_columns(),
                "tax_id": trimmed_key(col("cnpj_cia")),
                "is_new": lit(new),
            }
        )
        valid = typed.filter(
            all_of(
                col(name) != ""
                for name in ("tax_id", "dt_refer", "ordem_exerc", "cd_conta")
            )
        )
        return valid.select(
            *_STATEMENT_KEY, *_ENTRY_KEY, "is_new", "version_no", "amount"
        )

    latest_stored, latest_new = (
        F.max(when(side, col("version_no"))).over(window) for side in (~is_new, is_new)
    )
    in_both_inputs = latest_stored.isNotNull() & latest_new.isNotNull()
    is_latest = col("version_no") == when(is_new, latest_new).otherwise(latest_stored)
    stored_amount, new_amount = (
        F.max(when(side, col("amount"))) for side in (~is_new, is_new)
    )
    outcome = (
        when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "withdrawn")
        .when(~stored_amount.eqNullSafe(new_amount), "restated")
    )
    return (
        parse_entries(stored, False)
        .union(parse_entries(downloaded, True))
        .groupBy(*_STATEMENT_KEY, *_ENTRY_KEY, "is_new", "version_no")
        .agg(F.max("amount").alias("amount"))
        .withColumn("_counts", in_both_inputs & is_latest)
        .filter("_counts")
        .groupBy(*_STATEMENT_KEY, *_ENTRY_KEY)
        .agg(
            outcome.alias("outcome"),
            stored_amount.alias("stored_amount"),
            new_amount.alias("new_amount"),
        )
        .dropna(subset="outcome")
    )
