"""DuckDB SQL equivalents of the column profile and typed bills validation reports."""

from shoplake.functions import duckdb_sql as sql
from shoplake.layout import CURATED_ENTITIES

_PROFILES = sql.union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        max(length({name}))::INT AS max_length, count({sql.number(name)}) AS number_count,
        count({sql.day(name)}) AS date_count
    FROM silver_{table}"""
    for table in CURATED_ENTITIES
    for name in sql.SILVER_COLUMNS[table].split(", ")
)

SILVER_COLUMN_PROFILE = f"""
SELECT *,
    CASE WHEN ends_with(column_name, '_id') OR null_count = row_count THEN 'string'
        WHEN date_count >= 0.95 * (row_count - null_count) THEN 'date'
        WHEN number_count >= 0.95 * (row_count - null_count) THEN 'number'
        ELSE 'string' END AS suggested_type
FROM {_PROFILES}
"""

BILLS_TYPED_VALIDATION = f"""
WITH typed AS (
    SELECT *, {sql.day("bill_date")} AS typed_date, {sql.number("total")} AS typed_total,
        {sql.number("paid")} AS typed_paid
    FROM silver_bills)
SELECT {sql.key("bill_id")} AS global_bill_id, entry_date, typed_date AS bill_date,
    typed_total AS total, typed_paid AS paid,
    CASE WHEN bill_id IS NULL THEN 'no_bill_id' WHEN typed_date IS NULL THEN 'bad_date'
        WHEN typed_total IS NULL THEN 'bad_total'
        WHEN typed_paid IS NULL AND typed.paid IS NOT NULL THEN 'bad_paid' END AS reject_reason
FROM typed
"""
