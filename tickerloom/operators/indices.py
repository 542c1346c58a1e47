"""Match landed reports to indices, select the latest reports and check coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    contains,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from tickerloom.functions.payloads import text_field
from tickerloom.functions.returns import compounded_return
from tickerloom.functions.series import SeriesSpec
from tickerloom.functions.text import (
    ascii_lower,
    file_extension,
    decode_latin1,
    market_symbol,
)
from tickerloom.operators.joins import skew_join, with_totals
from tickerloom.operators.panels import join_members
from tickerloom.operators.ranking import running_sums
from tickerloom.operators.run_state import filter_by_step, with_fields
from tickerloom.operators.substrings import substring_join
from tickerloom.runtime import materialize, repartition_across_cores
from tickerloom.sources.compositions import has_holdings, holdings


def _recency() -> Column:
    return struct("modified_at", "file_name")


def _tag_file_names(
    files: DataFrame, index_list: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map each ``file_name`` to the first listed ``index_code`` it contains, dropping unmatched files."""
    names = files.select("file_name", *extra_columns, col("file_name").alias("_name"))
    matches = substring_join(
        names, "_name", index_list.select("index_code", "list_order"), "index_code"
    )
    first_match = F.min(struct("list_order", "index_code"))["index_code"]
    return matches.groupBy("file_name", *extra_columns).agg(
        first_match.alias("index_code")
    )


def tag_files(files: DataFrame, index_list: DataFrame) -> DataFrame:
    """Add ``index_code``: the first listed code found in the file name, or null. The list can be any size."""
    return files.join(_tag_file_names(files, index_list), "file_name", "left").select(
        *files.columns, "index_code"
    )


def get_latest_files(tagged: DataFrame) -> DataFrame:
    """Return the latest file per index with all its columns, breaking ties by descending file name."""
    latest = max_by(struct(*tagged.columns), _recency()).alias("_newest")
    return (
        tagged.dropna(subset="index_code")
        .groupBy("index_code")
        .agg(latest)
        .select("_newest.*")
    )


def describe_files(files: DataFrame, index_list: DataFrame) -> DataFrame:
    """Return each file's index, extension and size, and whether it is the latest for its index."""
    size = octet_length("file_bytes").cast("bigint").alias("size_bytes")
    tagged = materialize(
        tag_files(files.select("file_name", "modified_at", size), index_list)
    )
    latest = get_latest_files(tagged).select("file_name", lit(True).alias("_latest"))
    return tagged.join(latest, "file_name", "left").select(
        "file_name",
        "index_code",
        file_extension(col("file_name")).alias("extension"),
        "size_bytes",
        isnotnull("_latest").alias("is_latest"),
    )


def current_holdings(files: DataFrame, index_list: DataFrame) -> DataFrame:
    """Return the holdings in each index's latest report that has any, skipping empty files and error pages."""
    latest_files = get_latest_files(
        _tag_file_names(files.filter(has_holdings()), index_list, "modified_at")
    )
    return holdings(files.join(latest_files.drop("modified_at"), "file_name"))


def get_distinct_members(index_holdings: DataFrame) -> DataFrame:
    """Deduplicate holdings by index and symbol, keeping the maximum positive ``weight_pct``, if any."""
    weight = when(col("weight_pct") > 0, col("weight_pct"))
    return materialize(
        index_holdings.dropna(subset="code")
        .groupBy("index_code", market_symbol(col("code")).alias("symbol"))
        .agg(F.max(weight).alias("weight_pct"))
    )


def build_membership_history(files: DataFrame, index_list: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive index reports containing a symbol.

    An interval ends at the first report without the symbol. Reports with no holdings are failed downloads
    and are ignored. Reports are numbered in slices using only metadata, so an index can have any number of them.
    """
    tagged = _tag_file_names(files.filter(has_holdings()), index_list, "modified_at")
    report_order = [asc("modified_at"), asc("file_name")]
    reports = materialize(
        running_sums(tagged, ["index_code"], report_order, report_no=lit(1))
    )
    file_symbols = (
        holdings(files)
        .dropna(subset="code")
        .select("file_name", market_symbol(col("code")).alias("symbol"))
    )
    member_series = SeriesSpec(("index_code", "symbol"), "report_no")
    intervals = (
        file_symbols.distinct()
        .join(reports, "file_name")
        .withColumn("_spell", col("report_no") - member_series.position())
        .groupBy(*member_series.by, "_spell")
        .agg(
            member_series.earliest("file_name").alias("first_file"),
            member_series.latest("file_name").alias("last_file"),
            F.min("modified_at").alias("valid_from"),
            (F.max("report_no") + 1).alias("report_no"),
            count("*").alias("n_reports"),
        )
    )
    end_times = reports.select(
        "index_code", "report_no", col("modified_at").alias("valid_to")
    )
    history = intervals.join(end_times, ["index_code", "report_no"], "left")
    return history.select(
        *member_series.by,
        "first_file",
        "last_file",
        "valid_from",
        "valid_to",
        "n_reports",
    )


def weighted_returns(returns: DataFrame, members: DataFrame) -> DataFrame:
    """Compute daily and cumulative returns per index, weighted over the members that have a return that day."""
    weight = col("weight_pct")
    covered_weight = F.sum(weight).cast("double")
    return (
        join_members(returns.dropna(subset="ret"), members.filter(weight.isNotNull()))
        .groupBy("index_code", "trade_date")
        .agg(
            count("*").alias("n_members"),
            covered_weight.alias("covered_pct"),
            (F.sum(weight.cast("double") * col("ret")) / covered_weight).alias(
                "index_return"
            ),
        )
        .withColumn(
            "cumulative_return",
            compounded_return(col("index_return"), SeriesSpec(("index_code",))),
        )
    )


def _normalize_for_search(files: DataFrame) -> DataFrame:
    return files.select(
        "file_name",
        ascii_lower(col("file_name")).alias("_name"),
        ascii_lower(decode_latin1("file_bytes")).alias("_content"),
    )


def validate_downloads(records: DataFrame, files: DataFrame) -> DataFrame:
    """Validate that the file for each recorded download exists and is not empty.

    ``mentions_code`` reports whether the file mentions its index but does not affect the status.
    Each file is searched once per index, regardless of how many records reference it.
    """
    downloads = materialize(
        with_fields(filter_by_step(records, "indices", "extract", "download"))
        .select(
            "record_id",
            col("item_key").alias("index_code"),
            text_field(col("fields"), "downloaded_file").alias("file_name"),
        )
        .dropna(subset="file_name")
        .distinct()
    )
    join_keys = ["index_code", "file_name"]
    code = ascii_lower(col("index_code"))
    file_checks = (
        _normalize_for_search(files.filter(octet_length("file_bytes") > 0))
        .join(downloads.select(*join_keys).distinct(), "file_name")
        .select(
            *join_keys,
            (contains("_name", code) | contains("_content", code)).alias("_mentions"),
        )
    )
    is_valid = isnotnull("_mentions")
    return skew_join(
        downloads, file_checks, join_keys, spread=["record_id"], how="left"
    ).select(
        "record_id",
        *join_keys,
        when(is_valid, "successful").otherwise("failed").alias("status"),
        when(~is_valid, "validation").alias("failure_point"),
        coalesce("_mentions", lit(False)).alias("mentions_code"),
    )


def _with_found_counts(coverage: DataFrame) -> DataFrame:
    return with_totals(
        coverage, (), n_found=count_if("is_found"), n_expected=count("*")
    )


def landing_coverage(files: DataFrame, index_list: DataFrame) -> DataFrame:
    """Count the landed files whose name or content mentions each expected index (ASCII case-insensitive)."""
    texts = _normalize_for_search(repartition_across_cores(files, "file_name")).select(
        "file_name",
        posexplode(array("_name", "_content")).alias("_in_content", "_text"),
    )
    codes = index_list.select(
        "index_code", ascii_lower(col("index_code")).alias("_code")
    )
    counts = (
        substring_join(texts, "_text", codes, "_code")
        .groupBy("index_code", "file_name")
        .agg(F.min("_in_content").alias("_only_in_content"))
        .groupBy("index_code")
        .agg(
            count("*").alias("n_files"), F.sum("_only_in_content").alias("n_by_content")
        )
    )
    coverage = (
        index_list.select("index_code").join(counts, "index_code", "left").fillna(0)
    )
    return _with_found_counts(
        materialize(coverage.withColumn("is_found", col("n_files") > 0))
    )


def parse_output_listing(stored_files: DataFrame, folder: str = "indices") -> DataFrame:
    """Extract ``index_code`` and ``output_modified_at`` for each index CSV in a file listing."""
    return stored_files.filter(
        (col("folder") == folder) & col("file_name").endswith(".csv")
    ).select(
        regexp_replace("file_name", r"\.csv\z", "").alias("index_code"),
        col("modified_at").alias("output_modified_at"),
    )


def output_coverage(index_list: DataFrame, outputs: DataFrame) -> DataFrame:
    """Left join the expected indices to ``outputs`` and flag those that have a matching row."""
    found = outputs.select(lit(True).alias("is_found"), "*")
    coverage = index_list.select("index_code").join(found, "index_code", "left")
    return _with_found_counts(coverage.fillna(False, "is_found"))
