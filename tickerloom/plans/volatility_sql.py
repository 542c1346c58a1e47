"""DuckDB SQL versions of the volatility target and feature queries."""

from tickerloom.plans.inputs_sql import TARGETS_CTE, line_fit, rolling

_FEATURES_CTES = f"""{TARGETS_CTE},
    first_parts AS (
        SELECT *, sd - lag(sd) OVER w AS change, {rolling("sum", "sd", 5)} AS burst,
            {rolling("sum", "sd", 21)} - sd AS earlier_level,
            {rolling("min", "sd", 8)} AS sd_low, {rolling("max", "sd", 8)} AS sd_high,
            {rolling("min", "volume", 8)} AS v_low, {rolling("max", "volume", 8)} AS v_high,
            (volume - v_low) / nullif(v_high - v_low, 0) AS volume_position,
            (volume - v_low) / nullif(v_high - {rolling("min", "volume", 9)}, 0) AS u
        FROM targets WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
    second_parts AS (
        SELECT *, 1 / nullif(1 - volume_position * sd, 0) AS weight, change - lag(change) OVER w AS bend,
            burst - lag(burst) OVER w AS burst_change
        FROM first_parts WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
    features AS (
        SELECT *, change * {rolling("max", "weight", 5)} AS feature,
            CASE WHEN (sd - sd_low) / nullif(sd_high - sd_low, 0) <= 0.1 THEN 1 ELSE 0 END AS f1,
            CASE WHEN u <= 0.1 THEN 1 WHEN u >= 0.8 THEN 2 ELSE 0 END AS f2,
            2 * change - {rolling("min", "change", 8)} - {rolling("max", "change", 8)} AS f3,
            sd / nullif(abs({rolling("sum", "earlier_level", 21)}), 0) AS f4,
            (lag(burst_change) OVER w - lag(burst_change, 2) OVER w)
                / nullif(1 - bend * {rolling("max", "volume", 5)}, 0) AS f5
        FROM second_parts WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
    long AS (
        SELECT symbol, n_bars, label, sd_future, unnest(['f1', 'f2', 'f3', 'f4', 'f5']) AS feature_name,
            unnest([f1, f2, f3, f4, f5]) AS x
        FROM features)"""

VOLATILITY_TARGET = f"""
WITH {TARGETS_CTE}
SELECT symbol, trade_date, sd, sd_future, sd_future - sd AS sd_change, label, target_date FROM targets
"""

VOLUME_WEIGHTED_VOL_CHANGE = f"WITH {_FEATURES_CTES} SELECT symbol, trade_date, sd, volume_position, feature FROM features"

VOLATILITY_FEATURES = (
    f"WITH {_FEATURES_CTES} SELECT symbol, trade_date, f1, f2, f3, f4, f5 FROM features"
)

FEATURE_SUMMARY = f"""
WITH {_FEATURES_CTES}
SELECT symbol, feature_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM long WHERE label IS NOT NULL GROUP BY 1, 2
"""

FEATURE_CORRELATION = f"""
WITH {_FEATURES_CTES},
    correlations AS (
        SELECT symbol, feature_name, nullif(corr(x, sd_future), 'NaN') AS correlation
        FROM long WHERE n_bars > 42 GROUP BY 1, 2)
SELECT *,
    CASE WHEN abs(correlation) > 0.5 THEN 'strong' WHEN abs(correlation) > 0.3 THEN 'moderate'
        WHEN correlation IS NOT NULL THEN 'weak' END AS strength,
    row_number() OVER (PARTITION BY symbol ORDER BY round(abs(correlation), 4) DESC NULLS LAST, feature_name)::INT
        AS feature_rank
FROM correlations
"""

FEATURE_TREND_LINE = f"""
WITH {_FEATURES_CTES},
    lines AS (
        SELECT symbol, {line_fit("sd_future", "feature")}, nullif(corr(sd_future, feature), 'NaN') AS correlation
        FROM features GROUP BY 1)
SELECT symbol, n AS n_pairs, slope, intercept, correlation FROM lines WHERE n >= 2
"""

TEMPORAL_SPLIT = f"""
WITH {TARGETS_CTE},
    halves AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS place,
            count(*) OVER (PARTITION BY symbol) // 2 AS n_train
        FROM targets WHERE label IS NOT NULL)
SELECT symbol, trade_date, label, CASE WHEN place <= n_train THEN 'train' ELSE 'test' END AS split_name,
    place <= n_train AND place + 21 > n_train AS looks_into_test
FROM halves
"""
