"""DuckDB reference SQL for the stock expiry alerts."""

from shoplake.functions import duckdb_sql as sql

STOCK_EXPIRY_ALERTS = f"""
WITH batches AS (
    SELECT DISTINCT mobile_number, entry_date, {sql.value("product_id")} AS product_id,
        {sql.value("batch_no")} AS batch_no, {sql.number(sql.value("qty"))} AS qty,
        {sql.day(sql.value("expiry_date"))} AS expiry
    FROM {sql.records(sql.files("entity = 'stock'"))}
    QUALIFY entry_date = max(entry_date) OVER (PARTITION BY mobile_number))
SELECT {sql.key("product_id")} AS global_product_id, entry_date,
    sum(if(expiry < entry_date, qty, 0))::DECIMAL(20, 2) AS expired_qty,
    sum(if(expiry >= entry_date, qty, 0))::DECIMAL(20, 2) AS expiring_qty,
    min(expiry) AS first_expiry
FROM batches
WHERE product_id IS NOT NULL AND qty > 0 AND expiry - entry_date <= 90
GROUP BY mobile_number, product_id, entry_date
"""
