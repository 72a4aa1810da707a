"""DuckDB reference SQL for the exact values that the sketches approximate."""

from shoplake.functions import duckdb_sql as sql

EXACT_DISTINCT_KEYS = f"""
SELECT table_name, coalesce(strftime(entry_date, '%Y-%m'), 'ALL') AS period, count(*) AS row_count,
    count(DISTINCT (mobile_number, id)) AS distinct_keys
FROM {sql.silver(["customers", "bills", "products"])}
WHERE id IS NOT NULL
GROUP BY table_name, ROLLUP (strftime(entry_date, '%Y-%m'))
"""

SORTED_BILL_TOTALS = f"""
WITH bills AS (
    SELECT mobile_number, max({sql.number("total")}) AS amount
    FROM {sql.latest_backup("bills")} WHERE bill_id IS NOT NULL GROUP BY mobile_number, bill_id)
SELECT coalesce(mobile_number, 'ALL') AS source_system, list(amount ORDER BY amount) AS totals
FROM bills
WHERE amount IS NOT NULL
GROUP BY ROLLUP (mobile_number)
"""
