"""DuckDB SQL versions of the universe and daily panel queries."""

from tickerloom.plans.inputs_sql import (
    BAND_AGGREGATES,
    MEMBERS_CTE,
    histogram,
    line_fit,
    p_value,
    prices,
)

_PANEL_CTES = f"""{MEMBERS_CTE},
    panel AS (SELECT universe, symbol, trade_date, p FROM members JOIN prices USING (symbol)),
    calendar AS (SELECT DISTINCT universe, trade_date FROM panel),
    calendar_sizes AS (SELECT universe, count(*) AS n_dates FROM calendar GROUP BY 1)"""

_COMPLETE_BAR_FILTER = "adj_close > 0 AND volume IS NOT NULL AND isfinite(open_price + high_price + low_price + close_price)"

_COMPLETE = f"""{prices("adj_close", _COMPLETE_BAR_FILTER)}, {_PANEL_CTES},
    dense AS (
        SELECT panel.* FROM panel JOIN calendar_sizes USING (universe)
        QUALIFY n_dates - count(*) OVER (PARTITION BY universe, symbol) <= 200),
    shared AS (
        SELECT * FROM dense
        QUALIFY count(*) OVER (PARTITION BY universe,
        trade_date) = count(DISTINCT symbol) OVER (PARTITION BY universe)),
    complete AS (
        SELECT universe, symbol, trade_date, (row_number() OVER w - 1)::INT AS time_index, p AS price,
            p / lag(p) OVER w - 1 AS ret
        FROM shared WINDOW w AS (PARTITION BY universe, symbol ORDER BY trade_date))"""

UNIVERSE_CATALOG = r"""
SELECT universe, symbol, upper(symbol) AS market_symbol, regexp_replace(upper(symbol), '\.SA$', '') AS exchange_code,
    replace(upper(symbol), '.', '_') AS safe_name,
    [a.attr_value FOR a IN attrs IF a.attr_name = 'descricao'][1] AS description,
    [a.attr_value FOR a IN attrs IF a.attr_name = 'segmento'][1] AS segment,
    [a.attr_value FOR a IN attrs IF a.attr_name = 'setor'][1] AS sector,
    [a.attr_value FOR a IN attrs IF a.attr_name = 'producao'][1] AS products,
    [a.attr_value FOR a IN attrs IF a.attr_name = 'mercado'][1] AS market,
    count(DISTINCT universe) OVER s AS n_universes, count(DISTINCT market_type) OVER s > 1 AS type_conflict
FROM universe_members WINDOW s AS (PARTITION BY upper(symbol))
"""

UNIVERSE_LATEST_LABELLED = f"""
WITH {prices("close_price")}
SELECT universe, m.symbol, display_name || ' (' || market_type || ')' AS type_label,
    upper(m.symbol) || ' | ' || country AS country_label, max(trade_date) AS last_date,
    arg_max(p, trade_date) AS last_price
FROM universe_members m LEFT JOIN prices ON prices.symbol = upper(m.symbol) GROUP BY ALL
"""

PANEL_COVERAGE = f"""
WITH {prices("adj_close", "true")}, {_PANEL_CTES},
    counted AS (
        SELECT universe, symbol, coalesce(min(n_dates), 0) AS n_dates, count(p) AS n_values
        FROM members LEFT JOIN panel USING (universe, symbol) LEFT JOIN calendar_sizes USING (universe) GROUP BY 1, 2)
SELECT *, n_dates - n_values AS n_missing, n_values = 0 AS is_empty, n_missing <= 200 AS within_gap_limit,
    n_values >= floor(0.8 * n_dates) AS within_coverage
FROM counted
"""

PANEL_EXTENT = f"""
WITH {_COMPLETE}
SELECT universe, count(DISTINCT symbol) AS n_members, count(DISTINCT time_index) AS n_dates
FROM dense LEFT JOIN complete USING (universe, symbol, trade_date) GROUP BY 1
"""

PANEL_ALIGN_FILL = f"""
WITH {prices("adj_close", "true")}, {_PANEL_CTES},
    filled AS (
        SELECT universe, symbol, trade_date, p AS price,
            last_value(p IGNORE NULLS) OVER (PARTITION BY universe, symbol ORDER BY trade_date) AS filled_price
        FROM (SELECT DISTINCT universe, symbol FROM panel) JOIN calendar USING (universe)
            LEFT JOIN panel USING (universe, symbol, trade_date))
SELECT *, CASE WHEN lag(filled_price) OVER w <> 0 THEN filled_price / lag(filled_price) OVER w - 1
    WHEN lag(filled_price) OVER w = 0 AND filled_price <> 0 THEN 0 END AS ret
FROM filled WINDOW w AS (PARTITION BY universe, symbol ORDER BY trade_date)
"""

PANEL_COMPLETE_RETURNS = f"WITH {_COMPLETE} SELECT * FROM complete"

GROUP_TREND_SCREEN = f"""
WITH {_COMPLETE},
    lines AS (
        SELECT universe, symbol, {line_fit("price", "time_index")}, arg_max(price, trade_date) AS last_price,
            CASE WHEN count(*) >= 200 THEN list_avg(arg_max(price, trade_date, 200)) END AS ma200
        FROM complete GROUP BY 1, 2),
    screen AS (
        SELECT universe, symbol, n AS n_days, slope, intercept, r2, std_err,
            CASE WHEN std_err > 0 THEN {p_value("slope / std_err", "(n - 2)")} WHEN r2 IS NOT NULL THEN 0 END
                AS p_value,
            100 * (last_price / nullif(intercept + slope * (n - 1), 0) - 1) AS deviation_pct,
            100 * (last_price / ma200 - 1) AS ma200_pct
        FROM lines WHERE n >= 3)
SELECT *, row_number() OVER (PARTITION BY universe ORDER BY slope DESC, symbol)::INT AS slope_rank,
    row_number() OVER (PARTITION BY universe ORDER BY deviation_pct NULLS LAST, symbol)::INT AS deviation_rank
FROM screen
"""

GROUP_MOVING_AVERAGE_SCREEN = f"""
WITH {_COMPLETE},
    screen AS (
        SELECT universe, symbol, max(trade_date) AS last_date, arg_max(price, trade_date) AS last_price,
            CASE WHEN count(*) >= 200 THEN list_avg(arg_max(price, trade_date, 200)) END AS ma200,
            100 * (last_price / ma200 - 1) AS raw, CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS distance_pct
        FROM complete GROUP BY 1, 2)
SELECT * EXCLUDE raw,
    row_number() OVER (PARTITION BY universe ORDER BY distance_pct NULLS LAST, symbol)::INT AS distance_rank
FROM screen
"""

GROUP_TREND_DEVIATION = f"""
WITH {_COMPLETE},
    lines AS (SELECT universe, symbol, {line_fit("price", "time_index")} FROM complete GROUP BY 1, 2),
    deviations AS (
        SELECT universe, symbol, trade_date, time_index, intercept + slope * time_index AS fit,
            100 * (price - fit) / nullif(fit, 0) AS raw, CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS x
        FROM complete JOIN lines USING (universe, symbol) WHERE n >= 3),
    binned AS (
        SELECT *, min(x) OVER m AS lo, max(x) OVER m AS hi,
            CASE WHEN x IS NULL THEN NULL WHEN lo = hi THEN 1 ELSE least(50, 1 + floor(50 * (x - lo) / (hi - lo)))
            END::INT AS bin_no
        FROM deviations WINDOW m AS (PARTITION BY universe, symbol))
SELECT universe, symbol, trade_date, time_index, fit, x AS deviation_pct, bin_no,
    nullif(count(x) OVER (PARTITION BY universe, symbol, bin_no), 0) AS n_in_bin
FROM binned
"""

GROUP_DEVIATION_BANDS = f"""
WITH {_COMPLETE},
    lines AS (SELECT universe, symbol, {line_fit("price", "time_index")} FROM complete GROUP BY 1, 2),
    deviations AS (
        SELECT universe, symbol, trade_date, 100 * (price / nullif(intercept + slope * time_index, 0) - 1) AS raw,
            CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS x
        FROM complete JOIN lines USING (universe, symbol) WHERE raw IS NOT NULL),
    marked AS (SELECT *, arg_max(x, trade_date) OVER (PARTITION BY universe, symbol) AS latest FROM deviations)
SELECT universe, symbol, {BAND_AGGREGATES} FROM marked GROUP BY 1, 2 HAVING count(*) >= 3
"""

GROUP_HISTOGRAMS = f"""
WITH {_COMPLETE},
    observed AS (
        SELECT universe, symbol, 'price' AS metric, trade_date AS day, price AS x, 50 AS bins FROM complete
        UNION ALL SELECT universe, symbol, 'return', trade_date, ret, 50 FROM complete),
    {histogram("universe, symbol, metric")}
SELECT * FROM histogram
"""

GROUP_CAPM = f"""
WITH {_COMPLETE},
    lines AS (
        SELECT universe, a.symbol, {line_fit("a.ret", "b.ret")}
        FROM complete a JOIN complete b USING (universe, trade_date)
        WHERE a.symbol <> '^BENCH' AND b.symbol = '^BENCH' GROUP BY 1, 2)
SELECT universe, symbol, n AS n_obs, slope AS beta, 252 * intercept AS alpha, r2, slope / nullif(std_err, 0) AS t_stat,
    {p_value("slope / nullif(std_err, 0)", "(n - 2)")} AS p_value,
    row_number() OVER (PARTITION BY universe ORDER BY slope DESC NULLS LAST, symbol)::INT AS beta_rank
FROM lines WHERE n >= 3
"""

GROUP_CAPM_DISPLAY = f"""
SELECT universe, symbol, n_obs, printf('%.4f', beta) AS beta_text, printf('%.2f%%', 100 * alpha) AS alpha_text,
    printf('%.4f', r2) AS r2_text, printf('%.2f', t_stat) AS t_stat_text,
    CASE WHEN p_value < 0.0001 THEN '<0.0001' ELSE printf('%.4f', p_value) END AS p_value_text, beta_rank
FROM ({GROUP_CAPM})
"""

UNIVERSE_RETURN_CORRELATION = f"""
WITH {_COMPLETE}
SELECT universe, a.symbol AS symbol_a, b.symbol AS symbol_b, count(a.ret) AS n_obs,
    nullif(corr(a.ret, b.ret), 'NaN') AS correlation
FROM complete a JOIN complete b USING (universe, trade_date) WHERE a.symbol < b.symbol GROUP BY 1, 2, 3
HAVING n_obs >= 3
"""
