"""Correlation matrices of balanced panels, computed by tiled matrix multiplication."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickerloom.operators.joins import with_totals
from tickerloom.runtime import materialize, estimate_task_count

_PAIR_SCHEMA = "universe string, symbol_a string, symbol_b string, n_obs bigint, correlation double"

# Returns are shuffled as arrays, at eight bytes per value.
_RETURNS_PER_TASK = 4_000_000


def correlation_matrix(
    returns: DataFrame, min_returns: int = 3, band_size: int = 512
) -> DataFrame:
    """Compute pairwise Pearson correlations of ``ret`` per universe; null if either series is constant.

    All members of a universe must have the same dates. To avoid a self-join on daily rows, members
    are hashed into bands of about ``band_size``, and each pair of bands (a tile) is computed as one
    matrix product within a task. This distributes a large universe over many tasks of bounded size.
    """
    vectors = (
        returns.dropna(subset="ret")
        .groupBy("universe", "symbol")
        .agg(
            sort_array(collect_list(struct("trade_date", "ret")))["ret"].alias(
                "returns"
            )
        )
        .withColumn("n_returns", size("returns"))
        .where(col("n_returns") >= min_returns)
    )
    tiled = (
        with_totals(
            materialize(vectors),
            ["universe"],
            spread=["symbol"],
            n_bands=ceil(count("*") / band_size),
        )
        .withColumn("band", pmod(xxhash64("symbol"), "n_bands"))
        .withColumn("partner", explode(sequence(lit(0), col("n_bands") - 1)))
        .withColumns(
            {
                "row_band": least("band", "partner"),
                "column_band": greatest("band", "partner"),
            }
        )
    )
    tile_key = ["universe", "row_band", "column_band"]
    # Size partitions by data volume, because a task sorts all of its tiles before processing the first.
    n_tasks = estimate_task_count(
        returns.sparkSession,
        tiled.agg(F.sum("n_returns")).first()[0] or 0,
        _RETURNS_PER_TASK,
    )
    return (
        tiled.repartition(n_tasks, *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(_correlate_tile, _PAIR_SCHEMA)
    )


def _correlate_tile(key: tuple[str, int, int], tile: pd.DataFrame) -> pd.DataFrame:
    universe, row_band, column_band = key
    tile = tile.sort_values("symbol")
    symbols = tile["symbol"].to_numpy()
    bands = tile["band"].to_numpy()
    returns = np.stack(tile["returns"].to_numpy())
    centred = returns - returns.mean(axis=1, keepdims=True)
    norms = np.where(
        np.ptp(returns, axis=1) > 0, np.linalg.norm(centred, axis=1), np.nan
    )
    normalized = centred / norms[:, None]
    row_indices, col_indices = np.triu_indices(len(tile), k=1)
    if row_band != column_band:
        is_cross_band = bands[row_indices] != bands[col_indices]
        row_indices = row_indices[is_cross_band]
        col_indices = col_indices[is_cross_band]
    return pd.DataFrame(
        {
            "universe": universe,
            "symbol_a": symbols[row_indices],
            "symbol_b": symbols[col_indices],
            "n_obs": returns.shape[1],
            "correlation": np.clip(
                (normalized @ normalized.T)[row_indices, col_indices], -1, 1
            ),
        }
    )
