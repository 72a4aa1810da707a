"""DuckDB SQL for the daily bill counts that the forecast predicts."""

from shoplake.functions import duckdb_sql as sql

DAILY_BILLS = f"""
SELECT mobile_number AS source_system, entry_date, {sql.day("bill_date")} AS sold,
    count(DISTINCT bill_id) AS bills
FROM {sql.latest_backup("bills")}
GROUP BY ALL
"""
