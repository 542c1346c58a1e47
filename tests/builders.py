"""Builders for small test inputs. All companies, tax ids, prices and files are synthetic."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.sources.tables import SCHEMAS

START_DATE = date(2024, 1, 1)


def day(number: int) -> date:
    return START_DATE + timedelta(int(number))


def moment(number: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(number)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, which may omit trailing fields. ``schema`` is DDL or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write input tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def prices(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build a DataFrame with one price per symbol and calendar day."""
    rows = [
        (symbol, day(number), price)
        for symbol, values in series.items()
        for number, price in enumerate(values)
    ]
    return make_df(spark, "symbol string, trade_date date, price double", rows)


def make_bar(
    symbol: str, number: int, close: float | None, load: int = 1, **overrides
) -> dict:
    price_fields = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price", "adj_close"], close
    )
    load_metadata = {"load_id": load, "fetched_at": moment(load)}
    return {
        "symbol": symbol,
        "trade_date": day(number),
        **price_fields,
        "volume": 100,
        **load_metadata,
        **overrides,
    }


def random_walk(seed: int, length: int) -> list[float]:
    return (
        100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    ).tolist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def column(
    df: DataFrame, name: str, order_by: Sequence[str] = ("symbol", "trade_date")
) -> list:
    return [row[-1] for row in collect_sorted_rows(df, *order_by, name)]


def report(*lines: str, ending: str = "\n") -> bytes:
    """Build an index composition report from the given data lines."""
    all_lines = [
        "Title",
        "Código;Ação;Tipo;Qtde.;Part.",
        *lines,
        "Total;;;1;100,000;",
        "Divisor;;;1,0;;",
    ]
    return "".join(line + ending for line in all_lines).encode("latin-1")


def make_zip_archive(
    *members: tuple[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive of Latin-1 encoded members, allowing duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, text in members:
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()
