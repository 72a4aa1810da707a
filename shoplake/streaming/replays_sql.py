"""DuckDB reference queries that compute each streaming job's final state from the full input."""

from shoplake.functions import duckdb_sql as sql

STREAM_BRONZE_TO_SILVER = f"""
WITH loadable AS (
    SELECT * FROM {sql.with_csv_metadata(sql.WELL_FORMED_FILES)} WHERE {sql.IS_KNOWN_ENTITY} AND record_count > 0)
SELECT entity, mobile_number, entry_date, upload_id, count(DISTINCT line_no) AS row_count,
    count(value) AS value_count
FROM {sql.unpivot_silver_cells(sql.latest("loadable"))}
GROUP BY ALL
"""

STREAM_BILLS_UPSERT = f"""
SELECT {sql.key("bill_id")} AS global_bill_id, {sql.key("customer_id")} AS global_customer_id,
    total, paid, status, min(entry_date) OVER (PARTITION BY mobile_number, bill_id) AS first_seen,
    entry_date AS last_seen
FROM silver_bills
WHERE bill_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mobile_number, bill_id ORDER BY entry_date DESC, {sql.order_by_columns_desc("bills")}) = 1
"""

STREAM_BACKUP_COMPLETENESS = f"""
WITH arrivals AS (
    SELECT mobile_number, entry_date, entity, min(uploaded_at) AS first_sent,
        min(uploaded_at) FILTER (record_count > 0 AND {sql.IS_CURATED_ENTITY}) AS arrived_at
    FROM {sql.with_csv_metadata(sql.WELL_FORMED_FILES)} GROUP BY ALL),
backups AS (
    SELECT mobile_number, entry_date, min(first_sent) AS first_upload, max(arrived_at) AS last_at,
        coalesce(list(entity) FILTER (arrived_at IS NOT NULL), []) AS arrived
    FROM arrivals GROUP BY ALL)
SELECT mobile_number, entry_date, first_upload,
    coalesce(array_to_string(list_filter(['bill_items', 'bills', 'customers', 'products'],
        lambda name: NOT list_contains(arrived, name)), ','), '') AS missing,
    CASE WHEN len(arrived) = 4 THEN last_at END AS completed_at
FROM backups
"""

STREAM_UPLOAD_WINDOWS = f"""
SELECT to_timestamp(floor(epoch(uploaded_at) / 3600) * 3600) AS window_start,
    count(*) AS upload_count, sum(strlen(content))::BIGINT AS total_bytes,
    count(*) FILTER (mobile_number IS NULL) AS stray_count,
    count(DISTINCT mobile_number) AS tenant_count,
    count(*) FILTER ({sql.UTC_DAY} > entry_date) AS late_count
FROM bronze_uploads
    LEFT JOIN (SELECT upload_id, mobile_number, entry_date FROM {sql.WELL_FORMED_FILES}) USING (upload_id)
GROUP BY window_start
"""

STREAM_UPLOAD_SESSIONS = f"""
WITH marked AS (
    SELECT *, epoch_us(uploaded_at) - lag(epoch_us(uploaded_at)) OVER (
        PARTITION BY mobile_number ORDER BY uploaded_at) > 1800000000 AS starts_anew
    FROM {sql.WELL_FORMED_FILES}),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (
        PARTITION BY mobile_number ORDER BY uploaded_at) AS session_no
    FROM marked)
SELECT mobile_number, min(uploaded_at) AS session_start, max(uploaded_at) AS session_end,
    count(*) AS upload_count, sum(strlen(content))::BIGINT AS total_bytes,
    min(entry_date) AS oldest_date, max(entry_date) AS newest_date
FROM numbered
GROUP BY mobile_number, session_no
"""
