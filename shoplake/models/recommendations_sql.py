"""DuckDB SQL for the purchases used to train and evaluate the recommendations."""

from shoplake.functions import duckdb_sql as sql

PURCHASES = f"""
SELECT mobile_number, {sql.key("customer_id")} AS global_customer_id,
    {sql.key("product_id")} AS global_product_id,
    count(*) OVER customer >= 3 AND row_number() OVER (
        customer ORDER BY min({sql.day("bill_date")}) DESC, product_id DESC) = 1 AS is_hidden
FROM {sql.latest_backup("bills")} JOIN {sql.latest_backup("bill_items")}
    USING (mobile_number, bill_id)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {sql.day("bill_date")} IS NOT NULL
GROUP BY mobile_number, customer_id, product_id
WINDOW customer AS (PARTITION BY mobile_number, customer_id)
"""
