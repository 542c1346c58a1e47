"""DuckDB SQL versions of the trend, screening and market model queries."""

from tickerloom.plans.inputs_sql import (
    BAND_AGGREGATES,
    RETURNS_CTE,
    histogram,
    line_fit,
    p_value,
    prices,
)

_LINEAR_TREND_CTES = f"""{prices("adj_close")},
    numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS x FROM prices),
    lines AS (SELECT symbol, {line_fit("p", "x")} FROM numbered GROUP BY 1),
    fitted AS (
        SELECT symbol, trade_date, x::INT AS time_index, intercept + slope * x AS fit,
            100 * (p - fit) / nullif(fit, 0) AS deviation_pct
        FROM numbered JOIN lines USING (symbol)),
    observed AS (
        SELECT symbol, trade_date AS day, CASE WHEN abs(deviation_pct) < 1e-9 THEN 0 ELSE deviation_pct END AS x,
            50 AS bins
        FROM fitted WHERE deviation_pct IS NOT NULL QUALIFY count(*) OVER (PARTITION BY symbol) >= 3)"""

_USD_PRICES_CTES = f"""{prices("adj_close")},
    rates AS (SELECT DISTINCT currency, rate_date AS trade_date, rate FROM fx_rates WHERE isfinite(rate) AND rate > 0),
    dollars AS (
        SELECT symbol, trade_date, p AS price, rate, p / rate AS price_usd,
            row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS x
        FROM prices JOIN rates USING (currency, trade_date) WHERE trade_date >= DATE '2010-01-01'),
    usd_lines AS (SELECT symbol, {line_fit("price_usd", "x")} FROM dollars GROUP BY 1),
    rate_lines AS (SELECT symbol, {line_fit("rate", "x")} FROM dollars GROUP BY 1),
    deviations AS (
        SELECT symbol, trade_date, 100 * (price_usd / nullif(u.intercept + u.slope * x, 0) - 1) AS usd_deviation_pct,
            100 * (rate / nullif(r.intercept + r.slope * x, 0) - 1) AS rate_deviation_pct
        FROM dollars JOIN usd_lines u USING (symbol) JOIN rate_lines r USING (symbol))"""

LINEAR_TREND = f"""
WITH {_LINEAR_TREND_CTES}
SELECT symbol, n AS n_days, slope, intercept, r2, std_err,
    CASE WHEN std_err > 0 THEN {p_value("slope / std_err", "(n - 2)")} WHEN r2 IS NOT NULL THEN 0 END AS p_value,
    row_number() OVER (ORDER BY slope DESC, symbol) AS slope_rank
FROM lines WHERE n >= 3
"""

TREND_DEVIATION = f"WITH {_LINEAR_TREND_CTES} SELECT * FROM fitted"

DEVIATION_BANDS = f"""
WITH {_LINEAR_TREND_CTES},
    marked AS (SELECT *, arg_max(x, day) OVER (PARTITION BY symbol) AS latest FROM observed),
    bands AS (SELECT symbol, {BAND_AGGREGATES} FROM marked GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY dev_last, symbol) AS deviation_rank FROM bands
"""

DEVIATION_HISTOGRAM = f"""
WITH {_LINEAR_TREND_CTES}, {histogram("symbol")} SELECT * EXCLUDE (series_mean, latest_value) FROM histogram
"""

MOVING_AVERAGE_SCREEN = f"""
WITH {prices("adj_close")},
    screen AS (
        SELECT symbol, max(trade_date) AS last_date, arg_max(p, trade_date) AS last_price,
            CASE WHEN count(*) >= 200 THEN list_avg(arg_max(p, trade_date, 200)) END AS ma200,
            100 * (last_price - ma200) / ma200 AS gap, CASE WHEN abs(gap) < 1e-9 THEN 0 ELSE gap END AS distance_pct
        FROM prices GROUP BY 1)
SELECT * EXCLUDE (gap), row_number() OVER (ORDER BY distance_pct NULLS LAST, symbol) AS distance_rank FROM screen
"""

DRAWDOWN_SCREEN = f"""
WITH {prices("adj_close")},
    screen AS (
        SELECT symbol, max(trade_date) AS last_date, arg_max(p, trade_date) AS last_price, max(p) AS peak_price,
            100 * (last_price - peak_price) / peak_price AS drawdown_pct
        FROM prices WHERE trade_date >= DATE '2019-06-17' AND trade_date < DATE '2024-06-17' GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY drawdown_pct, symbol) AS drawdown_rank FROM screen
"""

BENCHMARK_PAIRS = f"""
WITH {prices("adj_close")}, {RETURNS_CTE}
SELECT a.symbol, trade_date, a.r AS asset_return, b.r AS benchmark_return
FROM returns a JOIN returns b USING (trade_date)
WHERE a.symbol <> '^BENCH' AND b.symbol = '^BENCH' AND a.r IS NOT NULL AND b.r IS NOT NULL
"""

CAPM_BY_SYMBOL = f"""
WITH {prices("adj_close")},
    pairs AS (
        SELECT a.symbol, a.p / lag(a.p) OVER w - 1 AS y, b.p / lag(b.p) OVER w - 1 AS x
        FROM prices a JOIN prices b USING (trade_date) WHERE a.symbol <> '^BENCH' AND b.symbol = '^BENCH'
        WINDOW w AS (PARTITION BY a.symbol ORDER BY trade_date)),
    lines AS (SELECT symbol, {line_fit("y", "x")} FROM pairs GROUP BY 1)
SELECT symbol, n AS n_obs, slope AS beta, 252 * intercept AS alpha, r2, std_err, slope / nullif(std_err, 0) AS t_stat,
    {p_value("slope / nullif(std_err, 0)", "(n - 2)")} AS p_value,
    row_number() OVER (ORDER BY slope DESC NULLS LAST, symbol) AS beta_rank
FROM lines WHERE n >= 3
"""

DOLLAR_REBASED = f"""
WITH {_USD_PRICES_CTES}
SELECT * EXCLUDE (x), 100 * price / first(price) OVER w AS price_rebased, 100 * rate / first(rate) OVER w
    AS rate_rebased,
    100 * price_usd / first(price_usd) OVER w AS usd_rebased
FROM dollars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

DOLLAR_TREND_DEVIATION = f"WITH {_USD_PRICES_CTES} SELECT * FROM deviations"

DOLLAR_DEVIATION_HISTOGRAMS = f"""
WITH {_USD_PRICES_CTES},
    observed AS (
        SELECT symbol, 'usd' AS metric, trade_date AS day, usd_deviation_pct AS raw, 70 AS bins,
            CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS x FROM deviations
        UNION ALL SELECT symbol, 'rate', trade_date, rate_deviation_pct AS raw, 70,
            CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END FROM deviations),
    {histogram("symbol, metric")}
SELECT * FROM histogram
"""
