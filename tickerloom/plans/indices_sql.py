"""The index report queries in DuckDB SQL."""

from tickerloom.plans.filings_sql import MATCHED_CTE
from tickerloom.plans.inputs_sql import RECORDS_CTE, RETURNS_CTE, prices

HOLDINGS_CTE = r"""
    files AS (
        SELECT file_name, modified_at, octet_length(file_bytes) AS size_bytes,
            coalesce(array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(file_bytes), '..')], ''),
            '')
                AS content,
            (SELECT arg_min(index_code, list_order) FROM index_list WHERE contains(file_name, index_code)) AS index_code
        FROM index_files),
    split_files AS (SELECT *, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS texts
        FROM files),
    file_lines AS (
        SELECT index_code, file_name, modified_at, len(texts) AS n_lines, unnest(texts) AS line,
            generate_subscripts(texts, 1)::INT AS line_no
        FROM split_files),
    holdings AS (
        SELECT index_code, file_name, modified_at, line_no, [nullif(nullif(x, ''), 'NaN') FOR x IN split(line, ';')]
            AS f,
            f[1] AS code, f[2] AS asset_name, f[3] AS share_type,
            CASE WHEN regexp_full_match(f[4], '[+-]?[0-9.]+') THEN try_cast(replace(f[4], '.', '') AS BIGINT) END
                AS quantity,
            CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,6}(,[0-9]{1,3})?')
                THEN try_cast(replace(f[5], ',', '.') AS DECIMAL(9, 3)) END AS weight_pct
        FROM file_lines WHERE line_no BETWEEN 3 AND n_lines - 2 AND line <> '' AND len(split(line, ';')) <= 6),
    current_holdings AS (
        SELECT * FROM holdings WHERE index_code IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY index_code ORDER BY modified_at DESC, file_name DESC) = 1),
    members AS (
        SELECT index_code, code || '.SA' AS symbol, max(weight_pct)::DOUBLE AS weight
        FROM current_holdings WHERE code IS NOT NULL GROUP BY 1, 2)"""

_FOUND_COUNTS = (
    "count(*) FILTER (is_found) OVER () AS n_found, count(*) OVER () AS n_expected"
)

INDEX_FILES_TAG = rf"""
WITH {HOLDINGS_CTE}
SELECT file_name, index_code, regexp_extract(file_name, '.\.([^.]*)$', 1) AS extension, size_bytes,
    index_code IS NOT NULL AND row_number() OVER (PARTITION BY index_code ORDER BY modified_at DESC, file_name DESC) = 1
        AS is_latest
FROM files
"""

INDEX_SKIPPED_LINES = f"""
WITH {HOLDINGS_CTE}
SELECT file_name, line_no, line FROM file_lines WHERE line_no BETWEEN 3 AND n_lines - 2 AND len(split(line, ';')) > 6
"""

INDEX_FILES_VALIDATE = f"""
WITH {HOLDINGS_CTE}, {RECORDS_CTE},
    downloads AS (
        SELECT record_id, item_key, j ->> 'downloaded_file' AS file_name FROM records
        WHERE job = 'indices' AND stage = 'extract' AND step = 'download' AND file_name IS NOT NULL)
SELECT record_id, item_key AS index_code, file_name, CASE WHEN size_bytes > 0 THEN 'successful' ELSE 'failed' END
    AS status,
    CASE WHEN status = 'failed' THEN 'validation' END AS failure_point,
    status = 'successful' AND (contains(lower(file_name), lower(item_key)) OR contains(lower(content), lower(item_key)))
        AS mentions_code
FROM downloads LEFT JOIN files USING (file_name)
"""

INDEX_LANDING_COVERAGE = f"""
WITH {HOLDINGS_CTE},
    mentions AS (
        SELECT l.index_code, contains(lower(file_name), lower(l.index_code)) AS by_name,
            contains(lower(content), lower(l.index_code)) AS by_content
        FROM index_list l LEFT JOIN files ON true),
    coverage AS (
        SELECT index_code, count(*) FILTER (by_name OR by_content) AS n_files,
            count(*) FILTER (by_content AND NOT by_name) AS n_by_content, n_files > 0 AS is_found
        FROM mentions GROUP BY 1)
SELECT *, {_FOUND_COUNTS} FROM coverage
"""

INDEX_OUTPUT_COVERAGE = f"""
WITH coverage AS (
    SELECT index_code, file_name IS NOT NULL AS is_found, modified_at AS output_modified_at
    FROM index_list LEFT JOIN stored_files ON folder = 'indices' AND file_name = index_code || '.csv')
SELECT *, {_FOUND_COUNTS} FROM coverage
"""

INDEX_DOWNLOAD_PENDING = f"""
WITH {RECORDS_CTE},
    items AS (
        SELECT *, j ->> 'indice' AS recorded_index, j ->> 'downloaded_file' AS recorded_file FROM index_list
        LEFT JOIN latest ON job = 'indices' AND stage = 'extract' AND step = 'download' AND item_key = index_code)
SELECT index_code,
    CASE WHEN record_id IS NULL THEN 'no_record'
        WHEN recorded_index IS NULL OR recorded_file IS NULL THEN 'unreadable'
        WHEN NOT contains(lower(recorded_file), lower(recorded_index)) OR file_name IS NULL THEN 'file_missing'
        WHEN is_done THEN 'done'
        WHEN status IN ('failed', 'no_file_detected') OR failure_point IN ('driver_creation', 'exception')
            THEN 'earlier_failure'
        WHEN failure_point = 'validation' THEN 'validation_failed'
        ELSE 'unknown_status' END AS reason,
    reason <> 'done' AS is_pending
FROM items LEFT JOIN index_files ON file_name = recorded_file
"""

INDEX_TRANSFORM_PENDING = f"""
WITH {HOLDINGS_CTE}, {RECORDS_CTE}
SELECT f.file_name, index_code,
    CASE WHEN record_id IS NULL THEN 'no_record'
        WHEN j IS NULL THEN 'unreadable'
        WHEN (j ->> 'output_file') IS DISTINCT FROM index_code || '.csv' OR s.file_name IS NULL THEN 'output_missing'
        WHEN NOT is_done THEN 'not_successful'
        WHEN abs(try_cast(j ->> 'input_mtime' AS DOUBLE) - epoch(f.modified_at)) < 1 THEN 'done'
        ELSE 'input_changed' END AS reason,
    reason <> 'done' AS is_pending
FROM files f
    LEFT JOIN latest ON job = 'indices' AND stage = 'processed' AND step = 'transform_1' AND item_key = f.file_name
    LEFT JOIN stored_files s ON s.folder = 'indices' AND s.file_name = index_code || '.csv'
WHERE index_code IS NOT NULL
"""

INDEX_COMPOSITION_RESUME = f"""
WITH {HOLDINGS_CTE},
    first_run AS (
        SELECT index_code, last(file_name ORDER BY modified_at, file_name) AS first_file FROM holdings
        WHERE modified_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY 1)
SELECT index_code, first_file, file_name AS final_file,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN first_file IS NULL THEN 'new'
        WHEN first_file = file_name THEN 'kept' ELSE 'replaced' END AS outcome,
    count(line_no) AS n_rows
FROM index_list LEFT JOIN first_run USING (index_code) LEFT JOIN current_holdings USING (index_code) GROUP BY ALL
"""

INDEX_MEMBERSHIP_HISTORY = f"""
WITH {HOLDINGS_CTE},
    reports AS (
        SELECT *, row_number() OVER w AS n, lead(modified_at) OVER w AS next_at
        FROM (SELECT DISTINCT index_code, file_name, modified_at FROM holdings WHERE index_code IS NOT NULL)
        WINDOW w AS (PARTITION BY index_code ORDER BY modified_at, file_name)),
    held AS (
        SELECT *, (lag(n) OVER (PARTITION BY index_code, symbol ORDER BY n) IS DISTINCT FROM n - 1)::INT AS enters
        FROM (SELECT DISTINCT file_name, code || '.SA' AS symbol FROM holdings WHERE code IS NOT NULL)
            JOIN reports USING (file_name)),
    spells AS (SELECT *, sum(enters) OVER (PARTITION BY index_code, symbol ORDER BY n) AS spell FROM held)
SELECT index_code, symbol, arg_min(file_name, n) AS first_file, arg_max(file_name, n) AS last_file,
    min(modified_at) AS valid_from, arg_max_null(next_at, n) AS valid_to, count(*) AS n_reports
FROM spells GROUP BY index_code, symbol, spell
"""

CONSTITUENT_BARS = f"""
WITH {HOLDINGS_CTE}, {prices("adj_close")}
SELECT index_code, symbol, trade_date, adj_close, volume FROM members JOIN prices USING (symbol)
"""

INDEX_WEIGHTED_RETURNS = f"""
WITH {HOLDINGS_CTE}, {prices("adj_close")}, {RETURNS_CTE},
    daily AS (
        SELECT index_code, trade_date, count(*) AS n_members, sum(weight) AS covered_pct,
            weighted_avg(r, weight) AS index_return
        FROM members JOIN returns USING (symbol) WHERE weight > 0 AND r IS NOT NULL GROUP BY 1, 2)
SELECT *, product(1 + index_return) OVER (PARTITION BY index_code ORDER BY trade_date) - 1 AS cumulative_return
FROM daily
"""

INDEX_FILING_COVERAGE = f"""
WITH {HOLDINGS_CTE}, {MATCHED_CTE}
SELECT index_code, kinds.kind, count(*) AS n_members, count(ticker) AS n_mapped, count(matched_by) AS n_matched,
    coalesce(sum(n_rows), 0)::BIGINT AS n_lines
FROM members CROSS JOIN (SELECT DISTINCT kind FROM lines) AS kinds
    LEFT JOIN report ON ticker = symbol AND report.kind = kinds.kind
GROUP BY 1, 2
"""
