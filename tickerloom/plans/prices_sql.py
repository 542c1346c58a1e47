"""The price queries in DuckDB SQL."""

from tickerloom.plans.inputs_sql import prices

_BAR_COLUMNS = "symbol, trade_date, open_price, high_price, low_price, close_price, adj_close, volume"

BARS_SCAN = f"""
WITH {prices("close_price")}
SELECT {_BAR_COLUMNS} FROM current
WHERE upper(symbol) IN (SELECT upper(symbol) FROM universe_members) AND symbol <> '^BENCH'
    AND trade_date >= DATE '2013-01-01' AND trade_date < DATE '2023-12-31'
"""

BARS_UPSERT = f"""
WITH {prices("close_price")},
    earlier AS (
        SELECT symbol, trade_date, max(load_id) AS earlier_load FROM bars
        WHERE fetched_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' GROUP BY ALL)
SELECT {_BAR_COLUMNS}, load_id,
    CASE WHEN earlier_load IS NULL THEN 'inserted' WHEN earlier_load = load_id THEN 'kept' ELSE 'updated' END AS outcome
FROM current LEFT JOIN earlier USING (symbol, trade_date)
"""

MONTHLY_BARS = f"""
WITH {prices("close_price")}
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, arg_min(open_price, trade_date) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
    arg_max(adj_close, trade_date) AS adj_close, sum(volume)::BIGINT AS volume, count(*) AS n_days
FROM prices GROUP BY 1, 2
"""

SERIES_EXTENT = f"""
WITH {prices("close_price")},
    landed AS (SELECT symbol, count(*) AS n_landed, count(DISTINCT load_id) AS n_loads FROM bars GROUP BY 1)
SELECT symbol, n_landed, n_loads, count(*) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) - count(close_price) AS missing_close, count(*) - count(adj_close) AS missing_adj_close,
    count(*) - count(volume) AS missing_volume, arg_max(close_price, trade_date) AS last_close
FROM current JOIN landed USING (symbol) GROUP BY 1, 2, 3
"""
