"""DuckDB SQL versions of the run record queries."""

from tickerloom.plans.inputs_sql import RECORDS_CTE


def _extract_integer_sql(field: str) -> str:
    return rf"try_cast(regexp_extract((j -> '{field}')::VARCHAR, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)"


RUN_RECORDS_LATEST = f"""
WITH {RECORDS_CTE}
SELECT job, stage, step, item_key, record_id, written_at, n_records, j IS NOT NULL AS is_readable, status,
    failure_point,
    j ->> 'run_id' AS run_id, {_extract_integer_sql("attempts")} AS attempts, {_extract_integer_sql("processed_rows")}
        AS processed_rows
FROM latest
"""

RUN_RECORDS_VALIDATE = f"""
WITH {RECORDS_CTE}
SELECT record_id, job, step,
    CASE WHEN j IS NULL THEN 'unreadable'
        WHEN NOT list_has_all(json_keys(j), ['pipeline', 'stage', 'step', 'status', 'failure_point', 'run_id',
            'timestamp', 'source', 'host', 'environment']) THEN 'missing_field'
        WHEN coalesce(status, '') NOT IN ('successful', 'failed', 'no_file_detected', 'driver_error', 'pending',
            'running', 'partial_success', 'skipped', 'retrying', 'timeout', 'cancelled') THEN 'unknown_status'
        WHEN status = 'successful' AND failure_point IS NOT NULL THEN 'success_with_failure_point' END AS fault
FROM records WHERE fault IS NOT NULL
"""

RUN_DASHBOARD = f"""
WITH {RECORDS_CTE}
SELECT job, j ->> 'run_id' AS run_id, min(written_at) AS started_at, max(written_at) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, count(*) AS n_records,
    count(DISTINCT (stage, step, item_key)) AS n_items, count(*) FILTER (is_done) AS n_done,
    count(*) FILTER (status IN ('failed', 'no_file_detected', 'driver_error')) AS n_failed,
    coalesce(sum({_extract_integer_sql("processed_rows")}), 0)::BIGINT AS processed_rows
FROM records WHERE run_id IS NOT NULL GROUP BY 1, 2
"""
