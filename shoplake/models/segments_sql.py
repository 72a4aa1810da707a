"""DuckDB SQL query for the RFM metrics used in customer segmentation."""

from shoplake.functions import duckdb_sql as sql

RFM_METRICS = f"""
WITH typed AS (
    SELECT *, {sql.day("bill_date")} AS sold, {sql.number("total")} AS amount
    FROM {sql.current("bills")})
SELECT {sql.key("customer_id")} AS global_customer_id,
    greatest(min(entry_date - sold), 0) AS recency_days, count(*) AS bill_count,
    greatest(sum(amount), 0) AS spend
FROM typed
WHERE customer_id IS NOT NULL AND sold IS NOT NULL AND amount IS NOT NULL
GROUP BY mobile_number, customer_id
"""
