"""DuckDB SQL equivalents of the backup-level reports."""

from shoplake.functions import duckdb_sql as sql

BRONZE_SILVER_RECONCILIATION = f"""
WITH loaded AS (
    SELECT table_name AS entity, mobile_number, entry_date, count(*) AS silver_rows
    FROM {sql.silver()} GROUP BY ALL)
SELECT entity, mobile_number, entry_date, record_count AS bronze_records, silver_rows,
    CASE WHEN record_count IS NULL THEN 'silver_only'
        WHEN record_count = 0 AND silver_rows IS NULL THEN 'nothing_to_load'
        WHEN record_count = 0 THEN 'stale' WHEN silver_rows IS NULL THEN 'unloaded'
        WHEN record_count = silver_rows THEN 'same_count' ELSE 'different_count' END AS status
FROM {sql.files(sql.IS_CURATED_ENTITY)} FULL JOIN loaded USING (entity, mobile_number, entry_date)
"""

BACKUP_SHRINK_ALERTS = f"""
SELECT table_name, mobile_number, entry_date, count(*) AS distinct_rows,
    lag(entry_date) OVER days AS previous_date, lag(count(*)) OVER days AS previous_rows,
    distinct_rows / previous_rows AS ratio
FROM (SELECT DISTINCT * FROM {sql.silver()})
GROUP BY table_name, mobile_number, entry_date
WINDOW days AS (PARTITION BY table_name, mobile_number ORDER BY entry_date)
QUALIFY distinct_rows * 5 < previous_rows * 4
"""

BACKUP_CHURN = f"""
WITH backups AS (
    SELECT table_name, mobile_number, entry_date,
        list(DISTINCT to_json([*COLUMNS(* EXCLUDE (entry_date))])::VARCHAR) AS held
    FROM {sql.silver()} GROUP BY table_name, mobile_number, entry_date)
SELECT table_name, mobile_number, entry_date, lag(entry_date) OVER days AS previous_date,
    len(list_intersect(held, lag(held, 1, []) OVER days)) AS kept_rows,
    len(held) - kept_rows AS added_rows, len(lag(held, 1, []) OVER days) - kept_rows AS dropped_rows
FROM backups
WINDOW days AS (PARTITION BY table_name, mobile_number ORDER BY entry_date)
"""

TENANT_FRESHNESS = f"""
WITH days AS (
    SELECT mobile_number, entry_date, count(DISTINCT table_name) = 4 AS is_complete
    FROM {sql.silver()} GROUP BY ALL)
SELECT mobile_number, min(entry_date) AS first_date, max(entry_date) AS last_date,
    count(*) AS backup_days, count(*) FILTER (is_complete) AS complete_days,
    max(entry_date) FILTER (is_complete) AS last_complete_date,
    (max(last_date) OVER () - last_date)::INT AS days_behind, days_behind > 14 AS is_stale
FROM days
GROUP BY mobile_number
"""
