"""The monthly market comparisons in DuckDB SQL."""

from tickerloom.plans.inputs_sql import MEMBERS_CTE, histogram, line_fit, prices

_ALIGNED_PANEL_CTES = f"""{MEMBERS_CTE},
    panel AS (
        SELECT universe, symbol, date_trunc('month', trade_date)::DATE AS month_start, arg_max(p, trade_date) AS p
        FROM members JOIN prices USING (symbol) GROUP BY 1, 2, 3),
    aligned AS (
        SELECT universe, symbol, month_start, p,
            last_value(p IGNORE NULLS) OVER (PARTITION BY universe, symbol ORDER BY month_start) AS carried
        FROM (SELECT DISTINCT universe, symbol FROM panel)
            JOIN (SELECT DISTINCT universe, month_start FROM panel) USING (universe)
            LEFT JOIN panel USING (universe, symbol, month_start))"""

_CLEANED_PANEL_CTES = f"""{prices("close_price", "true")}, {_ALIGNED_PANEL_CTES},
    covered AS (
        SELECT * FROM aligned WINDOW m AS (PARTITION BY universe, symbol)
        QUALIFY count(p) OVER m >= floor(0.8 * count(*) OVER m)),
    without_zeros AS (
        SELECT * FROM covered QUALIFY month_start < max(month_start) OVER (PARTITION BY universe)
            OR bool_or(p IS DISTINCT FROM 0) OVER (PARTITION BY universe, month_start)),
    trimmed AS (
        SELECT * FROM without_zeros QUALIFY month_start < max(month_start) OVER (PARTITION BY universe)
            OR bool_and(p IS NOT NULL) OVER (PARTITION BY universe, month_start)),
    cleaned AS (
        SELECT *, (row_number() OVER w - 1)::INT AS time_index, carried / nullif(lag(carried) OVER w, 0) - 1 AS r
        FROM trimmed WINDOW w AS (PARTITION BY universe, symbol ORDER BY month_start)),
    lines AS (SELECT universe, symbol, {line_fit("p", "time_index")} FROM cleaned GROUP BY 1, 2),
    fitted AS (
        SELECT universe, symbol, month_start, time_index, p AS price, intercept + slope * time_index AS fit,
            p - fit AS residual
        FROM cleaned JOIN lines USING (universe, symbol))"""

MARKETS_REBASED_MONTHLY = f"""
WITH {prices("adj_close", "adj_close > 0 AND trade_date >= DATE '2010-01-01'")}, {_ALIGNED_PANEL_CTES}
SELECT universe, symbol, month_start, carried AS price, 100 * carried / first_value(p) OVER w AS rebased,
    100 * carried / first_value(p IGNORE NULLS) OVER w AS rebased_own
FROM aligned WINDOW w AS (PARTITION BY universe, symbol ORDER BY month_start)
"""

PANEL_TREND_RESIDUALS = f"WITH {_CLEANED_PANEL_CTES} SELECT * FROM fitted"

MARKETS_TREND_DISTANCE = f"""
WITH {_CLEANED_PANEL_CTES},
    latest AS (
        SELECT universe, symbol, month_start, CASE WHEN abs(residual) < 1e-9 THEN 0 ELSE residual END AS residual
        FROM fitted QUALIFY month_start = max(month_start) OVER (PARTITION BY universe))
SELECT *, residual / nullif(max(abs(residual)) OVER (PARTITION BY universe), 0) AS distance,
    row_number() OVER (PARTITION BY universe ORDER BY residual, symbol)::INT AS distance_rank
FROM latest WHERE residual IS NOT NULL
"""

MARKETS_LAST_MONTH_RETURNS = f"""
WITH {_CLEANED_PANEL_CTES},
    complete AS (SELECT * FROM cleaned QUALIFY bool_and(r IS NOT NULL) OVER (PARTITION BY universe, month_start)),
    latest AS (SELECT * FROM complete QUALIFY month_start = max(month_start) OVER (PARTITION BY universe))
SELECT universe, symbol, strftime(month_start, '%Y-%m') AS month_label, r AS month_return,
    row_number() OVER (PARTITION BY universe ORDER BY r, symbol)::INT AS return_rank
FROM latest
"""

MARKETS_MONTHLY_HISTOGRAMS = f"""
WITH {_CLEANED_PANEL_CTES},
    complete AS (SELECT * FROM cleaned QUALIFY bool_and(r IS NOT NULL) OVER (PARTITION BY universe, month_start)),
    observed AS (
        SELECT universe, symbol, 'price' AS metric, month_start AS day, p AS x, 50 AS bins FROM cleaned
        UNION ALL SELECT universe, symbol, 'return', month_start, r, 50 FROM complete),
    {histogram("universe, symbol, metric")}
SELECT * EXCLUDE (series_mean, latest_value) FROM histogram
"""
