"""Shared CTEs and SQL fragments for the DuckDB reference queries.

They use straightforward windows, cross joins and subqueries, and share no logic with
the Spark code they validate.
"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
    for name in ("open_price", "high_price", "low_price", "close_price", "adj_close")
)


def prices(field: str, condition: str | None = None) -> str:
    """Build the ``prices`` CTE: deduplicated bars with a finite (and by default positive) ``field`` as ``p``."""
    return f"""
    current AS (
        SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS})
        FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_id DESC) = 1),
    prices AS (SELECT *, {field} AS p FROM current WHERE isfinite({field}) AND {condition or f"{field} > 0"})"""


def rolling(aggregate: str, value: str, window_size: int) -> str:
    """Build a rolling aggregate per symbol that is null unless the window has ``window_size`` non-null values."""
    window = (
        f"(PARTITION BY symbol ORDER BY trade_date ROWS {window_size - 1} PRECEDING)"
    )
    return f"(CASE WHEN count({value}) OVER {window} = {window_size} THEN {aggregate}({value}) OVER {window} END)"


def line_fit(y: str, x: str) -> str:
    """Build the ``n``, ``slope``, ``intercept``, ``r2`` and ``std_err`` aggregates for an OLS regression of y on x."""
    return f"""
        regr_count({y}, {x})::BIGINT AS n,
        CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_slope({y}, {x}) END AS slope,
        CASE WHEN regr_sxx({y}, {x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept,
        pow(nullif(corr({y}, {x}), 'NaN'), 2) AS r2,
        sqrt(CASE WHEN 1 - r2 > 1e-14 THEN 1 - r2 ELSE 0 END
            * regr_syy({y}, {x}) / nullif(regr_sxx({y}, {x}), 0) / greatest(n - 2, 1)) AS std_err"""


def p_value(t_stat: str, dof: str) -> str:
    """Build the two-sided Student's t p-value, using Simpson's rule on the density in ``atan(t_stat / sqrt(dof))``."""

    def integrate_from(angle: str) -> str:
        return f"""((pi() / 2 - {angle}) * list_sum(list_transform(range(20001), lambda i:
            CASE WHEN i IN (0, 20000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
            * pow(abs(cos({angle} + i * (pi() / 2 - {angle}) / 20000)), {dof} - 1))))"""

    tail_probability = f"{integrate_from(f'atan(abs({t_stat}) / sqrt({dof}))')} / {integrate_from('0')}"
    return f"list_transform([{tail_probability}], lambda share: CASE WHEN share < 1e-8 THEN 0 ELSE share END)[1]"


def histogram(keys: str) -> str:
    """Build the ``histogram`` CTE from ``observed``, which must have the key columns, ``day``, ``x`` and ``bins``."""
    return f"""
    spans AS (
        SELECT *, min(x) OVER s AS lo, max(x) OVER s AS hi, avg(x) OVER s AS series_mean,
            day = max(day) OVER s AS is_last, arg_max(x, day) OVER s AS latest_value
        FROM observed WHERE x IS NOT NULL WINDOW s AS (PARTITION BY {keys})),
    binned AS (
        SELECT *, CASE WHEN lo = hi THEN 1 ELSE least(bins, 1 + floor(bins * (x - lo) / (hi - lo))) END::INT AS bin_no
        FROM spans),
    histogram AS (
        SELECT {keys}, bin_no, count(*) AS n_values, min(lo + (bin_no - 1) * (hi - lo) / bins) AS bin_low,
            min(lo + bin_no * (hi - lo) / bins) AS bin_high, bool_or(is_last) AS holds_latest,
            min(series_mean) AS series_mean, min(latest_value) AS latest_value
        FROM binned GROUP BY {keys}, bin_no)"""


BAND_AGGREGATES = """
    avg(x) AS dev_mean, quantile_cont(x, 0.5) AS dev_median, stddev_samp(x) AS dev_std, min(latest) AS dev_last,
    dev_mean - dev_std AS low1, dev_mean + dev_std AS high1, dev_mean - 2 * dev_std AS low2,
    dev_mean + 2 * dev_std AS high2, 100 * avg((x < latest)::INT) AS last_percentile"""

RETURNS_CTE = """
    returns AS (
        SELECT *, row_number() OVER w AS row_no, p / lag(p) OVER w - 1 AS r, p / max(p) OVER w - 1 AS drawdown
        FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""

INDICATORS_CTE = f"""{prices("close_price")}, {RETURNS_CTE},
    indicators AS (
        SELECT *, {rolling("stddev_samp", "r", 21)} AS sd, sd * sqrt(252) AS vol,
            sqrt(252) * {rolling("avg", "r", 63)} / nullif({rolling("stddev_samp", "r", 63)}, 0) AS rolling_sharpe
        FROM returns)"""

TARGETS_CTE = f"""{INDICATORS_CTE},
    ahead AS (
        SELECT *, lead(sd, 21) OVER w AS sd_future, lead(trade_date, 21) OVER w AS later_date,
            max(trade_date) OVER (PARTITION BY symbol) AS last_date, count(*) OVER (PARTITION BY symbol) AS n_bars
        FROM indicators WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
    targets AS (
        SELECT *, (sd_future > sd)::INT AS label,
            count_if(later_date IS NULL) OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS overhang,
            coalesce(later_date, [last_date + i::INT FOR i IN range(1,
            40) IF isodow(last_date + i::INT) <= 5][overhang])
                AS target_date
        FROM ahead)"""

MEMBERS_CTE = "members AS (SELECT DISTINCT universe, upper(symbol) AS symbol FROM universe_members)"

RECORDS_CTE = """
    records AS (
        SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END
            AS j,
            j ->> 'status' AS status, j ->> 'failure_point' AS failure_point,
            coalesce(status = 'successful' AND failure_point IS NULL, false) AS is_done
        FROM (SELECT DISTINCT * FROM run_records)),
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY job, stage, step, item_key) AS n_records FROM records
        QUALIFY row_number() OVER (PARTITION BY job, stage, step, item_key ORDER BY written_at DESC,
        record_id DESC) = 1)"""
