"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory under a shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "bars": (
        "symbol string, trade_date date, open_price double, high_price double, low_price double, "
        "close_price double, adj_close double, volume bigint, currency string, load_id bigint, fetched_at timestamp"
    ),
    "fx_rates": "currency string, rate_date date, rate double",
    "market_holidays": "holiday_date date, holiday_name string",
    "universe_members": (
        "universe string, symbol string, display_name string, country string, market_type string, "
        "attrs array<struct<attr_name: string, attr_value: string>>"
    ),
    "forecast_log": (
        "forecast_id bigint, forecaster string, symbol string, trade_date date, split_name string, "
        "prob_rise double, issued_at timestamp"
    ),
    "issuers": "ticker string, cnpj string, company_name string, cvm_code bigint",
    "filing_lines": (
        "kind string, file_year int, cnpj_cia string, denom_cia string, cd_cvm string, dt_refer string, "
        "versao string, ordem_exerc string, coluna_df string, cd_conta string, ds_conta string, vl_conta string"
    ),
    "filing_archives": "folder string, file_name string, modified_at timestamp, file_bytes binary",
    "index_list": "index_code string, list_order bigint, index_name string",
    "index_files": "file_name string, modified_at timestamp, file_bytes binary",
    "stored_files": "folder string, file_name string, size_bytes bigint, modified_at timestamp",
    "run_records": (
        "record_id bigint, job string, stage string, step string, item_key string, written_at timestamp, "
        "payload string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using the schema stored in its files, so that missing columns can be detected."""
    if name not in SCHEMAS:
        raise ValueError(f"Unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream an input table's Parquet files from ``source_dir`` using the declared schema.

    A stateful query's shuffle partition count is fixed on its first run, and every partition writes
    state files in each micro-batch. If ``state_partitions`` is set, the stream uses a separate session
    with that many shuffle partitions.
    """
    if state_partitions is not None:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
