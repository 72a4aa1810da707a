"""DuckDB reference queries that define the expected output of the lake jobs."""

from shoplake.functions import duckdb_sql as sql
from shoplake.layout import EXPECTED_COLUMNS

BRONZE_TO_SILVER = f"""
SELECT entity, mobile_number, entry_date, mobile_number AS retailer_id,
    count(DISTINCT line_no) AS row_count, count(value) AS value_count,
    coalesce(sum(length(value)), 0)::BIGINT AS value_chars,
    coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name)
        FILTER (value IS NOT NULL), '') AS filled_columns
FROM {sql.unpivot_silver_cells(sql.files(sql.IS_KNOWN_ENTITY))}
GROUP BY entity, mobile_number, entry_date
"""

SILVER_MERGED_SCHEMA = f"""
WITH files AS {sql.files(sql.IS_KNOWN_ENTITY)},
totals AS (SELECT entity, sum(record_count)::BIGINT AS row_count FROM files GROUP BY entity)
SELECT entity, column_name, row_count, count(value) AS filled_count,
    count(DISTINCT mobile_number) FILTER (value IS NOT NULL) AS tenant_count,
    min(entry_date) FILTER (value IS NOT NULL) AS first_date
FROM {sql.unpivot_silver_cells("files")} JOIN totals USING (entity)
WHERE column_name IS NOT NULL
GROUP BY entity, column_name, row_count
"""

SILVER_TO_GOLD = f"""
SELECT table_name, mobile_number AS source_system, entry_date,
    CASE WHEN table_name IN ('customers', 'bills') THEN {sql.key("customer_id")} END
        AS global_customer_id,
    CASE WHEN table_name IN ('bills', 'bill_items') THEN {sql.key("bill_id")} END
        AS global_bill_id,
    CASE WHEN table_name IN ('products', 'bill_items') THEN {sql.key("product_id")} END
        AS global_product_id
FROM {sql.silver()}
"""


def _optional_global_key_sql(id_column: str) -> str:
    return f"""CASE WHEN bool_or(list_contains(names, '{id_column}')) OVER (PARTITION BY entity)
        THEN {sql.key(sql.value(id_column))} END AS global_{id_column}"""


GOLD_ADDED_ENTITIES = f"""
SELECT entity AS table_name, mobile_number AS source_system, entry_date,
    {_optional_global_key_sql("customer_id")},
    {_optional_global_key_sql("bill_id")},
    {_optional_global_key_sql("product_id")}
FROM {sql.records(sql.files("entity IN (SELECT entity FROM lake_entities WHERE NOT curated)"))}
"""

GOLD_PARTITION_CATALOG = f"""
SELECT table_name, mobile_number AS source_system, entry_date,
    'source_system=' || mobile_number || '/entry_date=' || entry_date AS partition_name,
    count(*) AS row_count
FROM {sql.silver()}
GROUP BY ALL
"""

GOLD_TENANT_EXTRACT = f"""
WITH largest AS (
    SELECT mobile_number, max(entry_date) AS last_day FROM silver_bill_items
    GROUP BY mobile_number ORDER BY count(*) DESC, mobile_number LIMIT 1)
SELECT mobile_number AS source_system, entry_date, {sql.key("bill_id")} AS global_bill_id,
    {sql.key("product_id")} AS global_product_id, {sql.SILVER_COLUMNS["bill_items"]}
FROM silver_bill_items JOIN largest USING (mobile_number)
WHERE last_day - entry_date < 30
"""

GOLD_TO_SNAPSHOT = f"""
SELECT table_name, mobile_number AS source_system, entry_date, count(*) AS row_count,
    count(DISTINCT {sql.key("id")}) AS key_count,
    CASE table_name WHEN 'products' THEN 12 WHEN 'customers' THEN 13 ELSE 14 END AS column_count
FROM {sql.silver()}
GROUP BY table_name, mobile_number, entry_date
"""

LOADED_BACKUPS = f"""
SELECT entity, mobile_number, entry_date, count(*) AS row_count,
    count(DISTINCT CASE entity WHEN 'customers' THEN {sql.value("customer_id")}
        WHEN 'products' THEN {sql.value("product_id")} ELSE {sql.value("bill_id")} END) AS id_count
FROM {sql.records(sql.files(sql.IS_CURATED_ENTITY))}
GROUP BY entity, mobile_number, entry_date
"""

LAKE_INCREMENTAL_REFRESH = f"""
WITH existing AS (
    SELECT table_name AS entity, mobile_number, entry_date, count(*) AS row_count,
        count(DISTINCT id) AS id_count
    FROM {sql.silver()} GROUP BY ALL),
loaded AS ({LOADED_BACKUPS})
SELECT entity AS table_name, mobile_number AS source_system, entry_date,
    CASE WHEN loaded.row_count IS NULL THEN 'kept' WHEN existing.row_count IS NULL THEN 'added'
        ELSE 'replaced' END AS action,
    coalesce(loaded.row_count, existing.row_count) AS row_count,
    coalesce(loaded.id_count, existing.id_count) AS id_count
FROM existing FULL JOIN loaded USING (entity, mobile_number, entry_date)
"""

# When `product_id` first appears in bills, every row gains a key column, forcing a full rewrite.
GOLD_INCREMENTAL_REFRESH = f"""
SELECT table_name, source_system, entry_date, row_count,
    action != 'kept' OR EXISTS (
        SELECT 1 FROM {sql.files("entity = 'bills'")}
        WHERE record_count > 0 AND list_contains(names, 'product_id')) AS rewritten
FROM ({LAKE_INCREMENTAL_REFRESH})
WHERE table_name = 'bills'
"""

_NAMED_BILL_VALUES = ", ".join(
    f"'{name}=' || {name}" for name in sorted(EXPECTED_COLUMNS["bills"])
)

ZONE_RECONCILIATION = f"""
WITH published AS (
    SELECT mobile_number, entry_date, list_sort(list(concat_ws('|', {_NAMED_BILL_VALUES}))) AS shown
    FROM silver_bills GROUP BY mobile_number, entry_date),
uploaded AS (
    SELECT mobile_number, entry_date,
        coalesce(string_agg(column_name || '=' || value, '|' ORDER BY column_name), '') AS record
    FROM {sql.unpivot_silver_cells(sql.files("entity = 'bills'"))}
    GROUP BY mobile_number, entry_date, line_no),
loaded AS (
    SELECT mobile_number, entry_date, list_sort(list(record)) AS fresh
    FROM uploaded GROUP BY mobile_number, entry_date)
SELECT 'bills' AS table_name, mobile_number, entry_date, len(coalesce(fresh, shown)) AS silver_rows,
    len(shown) AS gold_rows, len(shown) AS snapshot_rows,
    CASE WHEN shown IS NULL THEN 'not_in_gold' WHEN fresh != shown THEN 'gold_differs'
        ELSE 'in_step' END AS status
FROM published FULL JOIN loaded USING (mobile_number, entry_date)
"""

CUSTOMER_MASTER_UPSERT = f"""
WITH seen AS (
    SELECT mobile_number, entry_date, customer_id, name, village, balance, 'silver' AS origin
    FROM silver_customers
    UNION ALL
    SELECT mobile_number, entry_date, {sql.value("customer_id")}, {sql.value("name")},
        {sql.value("village")}, {sql.value("balance")}, 'bronze'
    FROM {sql.records(sql.files("entity = 'customers'"))})
SELECT {sql.key("customer_id")} AS global_customer_id, name, village, balance, origin,
    min(entry_date) OVER (PARTITION BY mobile_number, customer_id) AS first_seen,
    entry_date AS last_seen
FROM seen
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mobile_number, customer_id ORDER BY entry_date DESC,
    origin, name DESC NULLS LAST, village DESC NULLS LAST, balance DESC NULLS LAST) = 1
"""

SILVER_RETENTION = f"""
SELECT table_name, mobile_number, entry_date,
    CASE WHEN rank() OVER (PARTITION BY table_name, mobile_number ORDER BY entry_date DESC) <= 3
            THEN 'recent'
        WHEN entry_date = max(entry_date) OVER (
            PARTITION BY table_name, mobile_number, last_day(entry_date)) THEN 'month_end'
        ELSE 'expired' END AS decision,
    count(*) AS rows_before, CASE WHEN decision = 'expired' THEN 0 ELSE count(*) END AS rows_after
FROM {sql.silver()}
GROUP BY table_name, mobile_number, entry_date
"""
