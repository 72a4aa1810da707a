"""DuckDB SQL equivalents of the bronze zone reports."""

from shoplake.functions import duckdb_sql as sql

BRONZE_MANIFEST = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY path) AS upload_count FROM {sql.WELL_FORMED_FILES})
SELECT path, mobile_number, entry_date, entity, {sql.IS_KNOWN_ENTITY} AS is_known, upload_id,
    uploaded_at, strlen(content) AS size_bytes, upload_count
FROM {sql.latest("counted")}
"""

FILES_PER_TENANT = f"""
SELECT regexp_extract(path, '^bronze/raw/mobile_number=([^/]+)/', 1) AS mobile_number,
    count(*) AS file_count, sum(strlen(content))::BIGINT AS total_bytes,
    max(strlen(content)) AS largest_bytes, count(*) FILTER (content = '') AS zero_byte_files
FROM {sql.latest("bronze_uploads")}
WHERE mobile_number != ''
GROUP BY mobile_number
"""

TENANT_BACKUP_DAYS = f"""
WITH days AS (
    SELECT mobile_number, entry_date, count(DISTINCT path) AS file_count,
        (row_number() OVER in_order)::INT AS day_no, lag(entry_date) OVER in_order AS previous_date
    FROM {sql.WELL_FORMED_FILES}
    GROUP BY mobile_number, entry_date
    WINDOW in_order AS (PARTITION BY mobile_number ORDER BY entry_date))
SELECT *, (entry_date - previous_date - 1)::INT AS missed_days,
    (row_number() OVER (PARTITION BY mobile_number, entry_date - day_no ORDER BY entry_date))::INT
        AS streak_days
FROM days
"""

ENTITY_FILE_STATUS = f"""
WITH files AS {sql.files()},
expected AS (SELECT * FROM (SELECT DISTINCT mobile_number, entry_date FROM files), lake_entities)
SELECT mobile_number, entry_date, entity, curated,
    CASE WHEN path IS NULL THEN 'missing' WHEN header IS NULL THEN 'empty'
        WHEN record_count = 0 THEN 'header_only' ELSE 'ok' END AS status,
    record_count
FROM expected LEFT JOIN files USING (mobile_number, entry_date, entity)
"""

IGNORED_BRONZE_FILES = rf"""
SELECT path,
    CASE WHEN NOT starts_with(path, 'bronze/raw/mobile_number=') THEN 'outside_tenant_folders'
        WHEN len(parts) != 5 OR NOT starts_with(parts[4], 'entry_date=') THEN 'bad_layout'
        WHEN NOT regexp_full_match(parts[3], 'mobile_number=\d+') THEN 'bad_tenant'
        WHEN NOT regexp_full_match(parts[4], 'entry_date=\d\d\d\d-\d\d-\d\d')
            OR coalesce(year(TRY_CAST(parts[4][12:] AS DATE)), 0) < 1 THEN 'bad_date'
        WHEN NOT ends_with(path, '.csv') THEN 'not_csv'
        ELSE 'unknown_entity' END AS reason,
    upload_id, strlen(content) AS size_bytes
FROM (SELECT *, string_split(path, '/') AS parts FROM {sql.latest("bronze_uploads")})
WHERE path NOT IN (SELECT path FROM {sql.WELL_FORMED_FILES} WHERE {sql.IS_KNOWN_ENTITY})
"""

UNCHANGED_BACKUP_FILES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mobile_number, entity ORDER BY entry_date)
        - row_number() OVER (PARTITION BY mobile_number, entity, content ORDER BY entry_date) AS run
    FROM {sql.latest(sql.WELL_FORMED_FILES)}
    WHERE {sql.IS_KNOWN_ENTITY})
SELECT mobile_number, entity, entry_date,
    min(entry_date) OVER (PARTITION BY mobile_number, entity, content, run) AS unchanged_since,
    strlen(content) AS size_bytes
FROM numbered
QUALIFY entry_date > unchanged_since
"""

UPLOAD_DELAY_REPORT = f"""
WITH backups AS (
    SELECT mobile_number, entry_date, count(*) AS upload_count,
        count(*) - count(DISTINCT path) AS resend_count, min(uploaded_at) AS first_upload,
        max(uploaded_at) AS last_upload, (min({sql.UTC_DAY}) - entry_date)::INT AS delay_days
    FROM {sql.WELL_FORMED_FILES}
    GROUP BY mobile_number, entry_date)
SELECT *, EXISTS (
    SELECT 1 FROM backups AS newer
    WHERE newer.mobile_number = backups.mobile_number AND newer.entry_date > backups.entry_date
        AND newer.first_upload < backups.first_upload) AS out_of_order
FROM backups
"""
