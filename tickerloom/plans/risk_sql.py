"""DuckDB SQL versions of the risk queries."""

from tickerloom.plans.inputs_sql import (
    INDICATORS_CTE,
    RETURNS_CTE,
    histogram,
    prices,
    rolling,
)

_VALID_INDICATORS_CTES = f"{INDICATORS_CTE}, settled AS (SELECT * FROM indicators WHERE rolling_sharpe IS NOT NULL)"

_SUMMARY_CTES = f"""{_VALID_INDICATORS_CTES},
    cutoffs AS (SELECT symbol, quantile_cont(r, 0.05) AS q5, quantile_cont(r, 0.01) AS q1 FROM settled GROUP BY 1),
    summary AS (
        SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
            arg_max(p, trade_date) AS last_price, count(*) AS n_days,
            100 * (last_price / arg_min(p, trade_date) - 1) AS total_return_pct,
            100 * (pow(last_price / arg_min(p, trade_date), 252 / count(*)) - 1) AS cagr_pct,
            100 * stddev_samp(r) * sqrt(252) AS volatility_pct, 100 * min(drawdown) AS max_drawdown_pct,
            avg(r) * sqrt(252) / nullif(stddev_samp(r), 0) AS sharpe,
            -164.48536269514729 * stddev_samp(r) AS var95_pct, -232.63478740408408 * stddev_samp(r) AS var99_pct,
            100 * min(q5) AS hist_var95_pct, 100 * min(q1) AS hist_var99_pct,
            100 * avg(r) FILTER (r <= q5) AS cvar95_pct, 100 * avg(r) FILTER (r <= q1) AS cvar99_pct,
            nullif(skewness(r), 'NaN') AS skew, kurtosis(r) AS excess_kurtosis
        FROM settled JOIN cutoffs USING (symbol) GROUP BY 1)"""

RISK_SUMMARY = f"WITH {_SUMMARY_CTES} SELECT * EXCLUDE (first_date, last_date, last_price) FROM summary"

STORED_RISK_SUMMARY = RISK_SUMMARY


def _build_headline_metrics_sql(
    setting_name: str,
    symbol_filter: str,
    start_date: str,
    price_col: str,
    vol_window: int,
    sharpe_window: int,
    z_score: float,
) -> str:
    predicate = f"{price_col} > 0 AND trade_date >= DATE '{start_date}' AND trade_date < DATE '2024-06-17' AND {symbol_filter}"
    return f"""
    WITH {prices(price_col, predicate)}, {RETURNS_CTE},
        indicators AS (
            SELECT *, sqrt(252) * {rolling("stddev_samp", "r", vol_window)} AS vol,
                sqrt(252) * {rolling("avg", "r", sharpe_window)} / nullif({rolling("stddev_samp", "r", sharpe_window)}, 0) AS sharpe
            FROM returns)
    SELECT '{setting_name}' AS setting_name, symbol, count(*) AS n_days,
        100 * (arg_max(p, trade_date) / arg_min(p, trade_date) - 1) AS total_return_pct,
        100 * min(drawdown) AS max_drawdown_pct, 100 * stddev_samp(r) * {z_score} AS var_pct,
        100 * arg_max(vol, trade_date) AS last_volatility_pct, arg_max(sharpe, trade_date) AS rolling_sharpe
    FROM indicators WHERE vol IS NOT NULL AND sharpe IS NOT NULL GROUP BY symbol"""


_IN_UNIVERSE_FILTER = "upper(symbol) IN (SELECT upper(symbol) FROM universe_members)"

RISK_REPORT_SETTINGS = f"""
({_build_headline_metrics_sql("standard", "true", "2014-06-17", "close_price", 21, 63, -1.6448536269514729)})
UNION ALL ({_build_headline_metrics_sql("custom", _IN_UNIVERSE_FILTER, "2023-06-17", "adj_close", 42, 30, -1.9599639845400545)})
"""

RISK_CURRENT_STATE = f"""
WITH {_VALID_INDICATORS_CTES},
    today AS (SELECT * FROM settled QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol))
SELECT symbol, t.trade_date AS last_date, t.p AS last_price, 100 * t.r AS return_pct, 100 * t.vol AS volatility_pct,
    t.rolling_sharpe, 100 * t.drawdown AS drawdown_pct, 100 * avg((s.r < t.r)::INT) AS return_percentile,
    100 * avg((s.vol < t.vol - 1e-12)::INT) AS volatility_percentile
FROM today t JOIN settled s USING (symbol) GROUP BY ALL
"""

RISK_REPORT_DISPLAY = f"""
WITH {_SUMMARY_CTES}
SELECT symbol, strftime(first_date, '%d/%m/%Y') || ' - ' || strftime(last_date, '%d/%m/%Y') AS period_text,
    printf('R$ %.2f', last_price) AS price_text, printf('%.1f%%', total_return_pct) AS total_return_text,
    printf('%.1f%%', max_drawdown_pct) AS max_drawdown_text, printf('%.1f%% a.a.', volatility_pct) AS volatility_text,
    printf('%.2f', sharpe) AS sharpe_text
FROM summary WHERE n_days >= 2
"""

RISK_REPORT_CARD = f"""
WITH {_SUMMARY_CTES}
SELECT symbol, unnest(range(1, 16))::INT AS line_no,
    unnest(['Price', 'Total return', 'Annual growth', 'Volatility', 'Maximum drawdown', 'Sharpe ratio',
        'Value at risk 95%', 'Value at risk 99%', 'Expected shortfall 95%', 'Expected shortfall 99%', 'Skewness',
        'Excess kurtosis', 'Latest return', 'Latest volatility', 'Percentile of latest return']) AS figure,
    unnest([printf('R$ %.2f', s.last_price), printf('%.1f%%', total_return_pct), printf('%.1f%% a.a.', cagr_pct),
        printf('%.1f%% a.a.', s.volatility_pct), printf('%.1f%%', max_drawdown_pct), printf('%.2f', sharpe),
        printf('%.2f%%', var95_pct), printf('%.2f%%', var99_pct), printf('%.2f%%', cvar95_pct),
        printf('%.2f%%', cvar99_pct), printf('%.2f', skew), printf('%.2f', excess_kurtosis),
        printf('%.2f%%', return_pct), printf('%.1f%%', t.volatility_pct), printf('%.0f%%', return_percentile)]) AS text
FROM summary s JOIN ({RISK_CURRENT_STATE}) t USING (symbol)
"""

RISK_HISTOGRAMS = f"""
WITH {_VALID_INDICATORS_CTES},
    observed AS (
        SELECT symbol, 'return' AS metric, trade_date AS day, r AS x, 60 AS bins FROM settled
        UNION ALL SELECT symbol, 'volatility', trade_date, vol, 50 FROM settled),
    {histogram("symbol, metric")}
SELECT * EXCLUDE (latest_value) FROM histogram
"""

MONTHLY_HISTOGRAMS = f"""
WITH {prices("close_price")},
    months AS (SELECT symbol, date_trunc('month', trade_date) AS day, arg_max(p, trade_date) AS p FROM prices
        GROUP BY 1, 2),
    observed AS (
        SELECT symbol, 'price' AS metric, day, p AS x, 50 AS bins FROM months
        UNION ALL SELECT symbol, 'return', day, p / lag(p) OVER (PARTITION BY symbol ORDER BY day) - 1, 50 FROM months),
    {histogram("symbol, metric")}
SELECT * EXCLUDE (series_mean, latest_value) FROM histogram
"""

RETURN_INDICATORS = f"""
WITH {INDICATORS_CTE}
SELECT symbol, trade_date, r AS ret, ln(1 + r) AS log_ret,
    product(1 + r) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS cumulative_ret,
    vol AS volatility, rolling_sharpe, drawdown
FROM indicators
"""

ROLLING_RETURN_STATS = f"""
WITH {INDICATORS_CTE}
SELECT symbol, trade_date, {rolling("max", "r", 21)} AS ret_max, {rolling("avg", "r", 21)} AS ret_mean,
    {rolling("min", "r", 21)} AS ret_min, {rolling("sum", "r", 21)} AS ret_sum
FROM returns
"""

PEAKS_TROUGHS = f"""
WITH {prices("close_price")},
    around AS (
        SELECT *, sign(p - lag(p) OVER w) + sign(p - lead(p) OVER w) AS turn
        FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, CASE WHEN turn = 2 THEN 'peak' ELSE 'trough' END AS turning_point, p AS price
FROM around WHERE abs(turn) = 2
"""

VOLATILITY_LEVELS = f"""
WITH {INDICATORS_CTE}
SELECT symbol, count(*) AS n_values, avg(vol) AS vol_mean, arg_max(vol, trade_date) AS vol_last,
    quantile_cont(vol, 0.25) AS vol_q25, quantile_cont(vol, 0.5) AS vol_q50,
    quantile_cont(vol, 0.75) AS vol_q75, quantile_cont(vol, 0.9) AS vol_q90
FROM indicators WHERE vol IS NOT NULL GROUP BY 1
"""

RETURN_VOLATILITY_LINE = f"""
WITH {_VALID_INDICATORS_CTES},
    lines AS (
        SELECT symbol, regr_slope(r, vol) AS slope, regr_intercept(r, vol) AS intercept, min(vol) AS lo, max(vol) AS hi
        FROM settled GROUP BY 1 HAVING hi > lo)
SELECT symbol, i::INT AS point_no, slope, intercept, lo + i * (hi - lo) / 199 AS grid_vol,
    intercept + slope * grid_vol AS fitted_return
FROM lines, range(200) AS points(i)
"""

CONFIDENCE_ELLIPSE = f"""
WITH {_VALID_INDICATORS_CTES},
    moments AS (
        SELECT symbol, avg(vol) AS mean_vol, avg(r) AS mean_r, var_samp(vol) AS a, covar_samp(vol, r) AS b,
            var_samp(r) AS d
        FROM settled GROUP BY 1 HAVING count(*) >= 3),
    axes AS (
        SELECT *, sqrt(pow(a - d, 2) + 4 * b * b) AS gap, sqrt(-ln(0.05) * (a + d + gap)) AS semi_major,
            sqrt(-ln(0.05) * greatest(a + d - gap, 0)) AS semi_minor, atan2(2 * b, a - d) / 2 AS angle,
            2 * pi() * i / 299 AS t
        FROM moments, range(300) AS points(i))
SELECT symbol, i::INT AS point_no, semi_major, semi_minor, angle,
    mean_vol + semi_major * cos(t) * cos(angle) - semi_minor * sin(t) * sin(angle) AS point_vol,
    mean_r + semi_major * cos(t) * sin(angle) + semi_minor * sin(t) * cos(angle) AS point_return
FROM axes
"""

RISK_RETURN_PROFILE = f"""
WITH {prices("adj_close", "true")},
    moves AS (SELECT symbol, p, lag(p) OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM prices),
    returns AS (SELECT symbol, CASE WHEN before <> 0 THEN p / before - 1 WHEN before = 0 AND p <> 0 THEN 0 END AS r
        FROM moves),
    profiles AS (
        SELECT symbol, count(r) AS n_returns, avg(r) AS ret_mean, stddev_samp(r) AS ret_std
        FROM returns GROUP BY 1 HAVING n_returns >= 2)
SELECT *, avg(ret_mean) OVER () AS market_mean, avg(ret_std) OVER () AS market_std,
    coalesce((ret_mean - market_mean) / nullif(stddev_pop(ret_mean) OVER (), 0), 0) AS z_mean,
    coalesce((ret_std - market_std) / nullif(stddev_pop(ret_std) OVER (), 0), 0) AS z_std
FROM profiles
"""
