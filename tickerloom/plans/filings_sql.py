"""DuckDB SQL equivalents of the statement queries, except those that read ZIP archives."""

_TEXT_COLUMNS = "cnpj_cia denom_cia cd_cvm dt_refer versao ordem_exerc coluna_df cd_conta ds_conta vl_conta".split()

AMOUNT = """
    CASE WHEN regexp_full_match(vl_conta, '-?[0-9]{1,18}(,[0-9]{1,2})?')
        THEN replace(vl_conta, ',', '.')::DECIMAL(20, 2) END"""


def _trim_sql(column: str) -> str:
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    return (
        f"nullif(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), '')"
    )


LINES_CTE = f"""
    lines AS (
        SELECT *, {_trim_sql("cnpj_cia")} AS tax_id, {_trim_sql("denom_cia")} AS filer_name,
            {_trim_sql("cd_cvm")} AS code_text,
            CASE WHEN regexp_full_match(code_text, '[0-9]+') THEN try_cast(code_text AS BIGINT) END AS any_code,
            CASE WHEN length(code_text) <= 18 THEN any_code END AS filer_code
        FROM filing_lines)"""

MATCHED_CTE = f"""{LINES_CTE},
    candidates AS (
        SELECT ticker, 1 AS tier, 'tax_id' AS matched_by, lines.* FROM issuers JOIN lines ON tax_id = {_trim_sql("cnpj")}
        UNION ALL SELECT ticker, 2, 'name', lines.* FROM issuers JOIN lines ON filer_name = {_trim_sql("company_name")}
        UNION ALL SELECT ticker, 3, 'code', lines.* FROM issuers JOIN lines ON any_code = cvm_code),
    matched AS (SELECT * FROM candidates QUALIFY tier = min(tier) OVER (PARTITION BY ticker, kind)),
    report AS (
        SELECT ticker, kind, min(matched_by) AS matched_by, count(tier) AS n_rows
        FROM issuers CROSS JOIN (SELECT DISTINCT kind FROM lines) LEFT JOIN matched USING (ticker, kind)
        GROUP BY 1, 2)"""

FILINGS_SPLIT_BY_TICKER = f"""
WITH {MATCHED_CTE} SELECT ticker, matched_by, kind, file_year, {", ".join(_TEXT_COLUMNS)} FROM matched
"""

TICKER_STATEMENT_SERIES = f"""
WITH {MATCHED_CTE},
    typed AS (
        SELECT ticker, kind, try_cast(dt_refer AS DATE) AS period_end, cd_conta, coalesce(coluna_df, '') AS coluna_df,
            CASE WHEN regexp_full_match(versao, '[0-9]{{1,9}}') THEN versao::INT ELSE 0 END AS version_no, {AMOUNT} AS x
        FROM matched WHERE ordem_exerc = 'ÚLTIMO' AND cd_conta IS NOT NULL AND period_end::VARCHAR = dt_refer
        QUALIFY version_no = max(version_no) OVER (PARTITION BY ticker, kind, period_end)),
    accounts AS (
        SELECT * EXCLUDE x, count(*) AS n_lines, count(DISTINCT x) AS n_amounts,
            CASE WHEN n_amounts = 1 THEN min(x) END AS amount
        FROM typed GROUP BY 1, 2, 3, 4, 5, 6)
SELECT a.*, a.amount - b.amount AS year_change
FROM accounts a LEFT JOIN accounts b
    ON (a.ticker, a.kind, a.cd_conta, a.coluna_df, year(a.period_end) - 1, strftime(a.period_end, '%m-%d'))
     = (b.ticker, b.kind, b.cd_conta, b.coluna_df, year(b.period_end), strftime(b.period_end, '%m-%d'))
"""

FILINGS_SPLIT_RESUME = f"""
WITH {MATCHED_CTE},
    items AS (SELECT *, replace(ticker, '.SA', '') AS code FROM report)
SELECT ticker, kind, CASE WHEN folder IS NOT NULL THEN 'kept' WHEN n_rows > 0 THEN 'written' ELSE 'unmatched' END
    AS outcome,
    CASE WHEN folder IS NULL THEN n_rows ELSE 0 END AS rows_written
FROM items LEFT JOIN stored_files ON folder = 'tickers/' || code AND file_name = code || '_' || kind || '.csv'
"""

FILINGS_CSV_READ_BACK = f"""
SELECT 'itr_cia_aberta_' || kind || '_2011-2024' AS stem, nullif(kind, '') AS kind, file_year,
    {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}
FROM filing_lines
"""

ISSUER_MATCH_REPORT = f"""
WITH {MATCHED_CTE}
SELECT ticker, kind, matched_by, CASE WHEN n_rows > 0 THEN 'successful' ELSE 'failed' END AS status,
    CASE WHEN n_rows = 0 THEN 'validation' END AS failure_point, n_rows,
    count(*) FILTER (n_rows = 0) OVER (PARTITION BY kind) AS n_unmatched
FROM report
"""

UNMATCHED_TICKERS = (
    f"WITH {MATCHED_CTE} SELECT kind, ticker FROM report WHERE n_rows = 0"
)

FILER_KEYS_NORMALIZE = f"""
WITH {LINES_CTE}
SELECT tax_id, filer_name, filer_code, count(*) AS n_lines, count(DISTINCT kind) AS n_kinds,
    min(file_year) AS first_year, max(file_year) AS last_year
FROM lines GROUP BY ALL
"""

FILER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {LINES_CTE},
    filers AS (
        SELECT tax_id, filer_name, filer_code, count(*) AS n_lines,
            row_number() OVER (ORDER BY tax_id, filer_name, filer_code) AS id
        FROM lines GROUP BY 1, 2, 3),
    links AS (
        SELECT a.id AS here, b.id AS there FROM filers a JOIN filers b
            ON a.tax_id = b.tax_id OR a.filer_name = b.filer_name OR a.filer_code = b.filer_code),
    reached(origin, id) AS (
        SELECT tax_id, id FROM filers WHERE tax_id IS NOT NULL
        UNION SELECT origin, there FROM reached JOIN links ON here = id)
SELECT origin AS tax_id, min(filers.tax_id) AS group_tax_id, count(DISTINCT filers.tax_id) AS n_tax_ids,
    sum(n_lines)::BIGINT AS n_lines
FROM reached JOIN filers USING (id) GROUP BY origin
"""

FILING_AMOUNTS_PARSE = f"""
SELECT kind, file_year, cnpj_cia, dt_refer, ordem_exerc, cd_conta, vl_conta, {AMOUNT} AS amount,
    CASE WHEN coalesce(vl_conta, '') = '' THEN 'missing' WHEN amount IS NULL THEN 'unreadable' ELSE 'ok' END
        AS parse_status
FROM filing_lines
"""
