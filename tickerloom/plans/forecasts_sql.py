"""DuckDB SQL equivalents of the forecast queries."""

from tickerloom.plans.inputs_sql import TARGETS_CTE

_FORECASTS_CTE = """
    issued AS (
        SELECT * FROM forecast_log
        QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY forecaster, symbol, trade_date)),
    forecasts AS (
        SELECT *, (prob_rise > 0.5)::INT AS prediction,
            row_number() OVER (PARTITION BY forecaster, symbol ORDER BY trade_date DESC) AS age
        FROM issued WHERE isfinite(prob_rise) AND prob_rise BETWEEN 0 AND 1)"""

_OUTCOMES_CTE = f"""{TARGETS_CTE}, {_FORECASTS_CTE},
    outcomes AS (SELECT forecasts.*, label, target_date FROM forecasts LEFT JOIN targets USING (symbol, trade_date)),
    assessed AS (SELECT * FROM outcomes WHERE label IS NOT NULL)"""

FORECAST_CLASS_COUNTS = f"""
WITH {_FORECASTS_CTE} SELECT forecaster, split_name, prediction, count(*) AS n_rows FROM forecasts GROUP BY ALL
"""

FORECAST_CONFUSION = f"""
WITH {_OUTCOMES_CTE}
SELECT forecaster, symbol, split_name,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    avg((label = prediction)::INT) AS accuracy
FROM assessed GROUP BY ALL
"""

FORECAST_CLASS_REPORT = f"""
WITH {_OUTCOMES_CTE},
    classes AS (
        SELECT forecaster, split_name, c::VARCHAR AS report_row,
            coalesce(avg((label = c)::INT) FILTER (prediction = c), 0) AS precision_score,
            coalesce(avg((prediction = c)::INT) FILTER (label = c), 0) AS recall_score,
            coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
            count(*) FILTER (label = c) AS support, avg((label = prediction)::INT) AS accuracy
        FROM assessed, range(2) AS classes(c) GROUP BY 1, 2, 3)
SELECT * FROM classes
UNION ALL
SELECT forecaster, split_name, 'macro', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT, min(accuracy)
FROM classes GROUP BY 1, 2
UNION ALL
SELECT forecaster, split_name, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT, min(accuracy)
FROM classes GROUP BY 1, 2
"""

FORECAST_ROC_AUC = f"""
WITH {_OUTCOMES_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY forecaster, split_name ORDER BY prob_rise)
            + (count(*) OVER (PARTITION BY forecaster, split_name, prob_rise) - 1) / 2 AS mid_rank
        FROM assessed)
SELECT forecaster, split_name, count(*) FILTER (label = 1) AS n_rise, count(*) FILTER (label = 0) AS n_fall,
    (sum(mid_rank) FILTER (label = 1) - n_rise * (n_rise + 1) / 2) / nullif(n_rise * n_fall, 0) AS auc,
    1 - auc AS auc_complement
FROM ranked GROUP BY 1, 2
"""

FORECAST_STATUS = f"""
WITH {_OUTCOMES_CTE}
SELECT forecaster, symbol, trade_date, prob_rise, 1 - prob_rise AS prob_fall, ['fall', 'rise'][prediction + 1]
    AS expected,
    coalesce(['fall', 'rise'][label + 1], 'unknown') AS observed,
    CASE WHEN label IS NULL THEN 'pending' WHEN label = prediction THEN 'hit' ELSE 'miss' END AS status
FROM outcomes WHERE age <= 30
"""

FORECAST_SENTENCES = f"""
WITH {_OUTCOMES_CTE}
SELECT forecast_id, symbol, trade_date, target_date, prediction,
    coalesce('By ' || strftime(target_date, '%d/%m/%Y') || ' volatility is expected to ' || ['fall',
    'rise'][prediction + 1],
        'Not yet known') AS sentence
FROM outcomes
"""

FORECAST_CALENDAR = f"""
WITH {_FORECASTS_CTE},
    open_days AS (
        SELECT DATE '2024-06-17' + i::INT AS business_date, row_number() OVER (ORDER BY i) AS day_no
        FROM range(1000) AS days(i)
        WHERE isodow(business_date) <= 5 AND business_date NOT IN (SELECT holiday_date FROM market_holidays)),
    recent AS (
        SELECT *, row_number() OVER (PARTITION BY forecaster, symbol ORDER BY trade_date) AS day_no
        FROM forecasts WHERE age <= 21)
SELECT forecaster, symbol, trade_date, day_no::INT AS day_no, business_date, prediction
FROM recent JOIN open_days USING (day_no)
"""
