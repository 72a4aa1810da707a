"""DuckDB reference SQL for current state and change history."""

from shoplake.functions import duckdb_sql as sql
from shoplake.layout import BILL_VALUE_COLUMNS


def _backup_dates_sql(table: str) -> str:
    return f"""(
        SELECT mobile_number, entry_date,
            lead(entry_date) OVER (PARTITION BY mobile_number ORDER BY entry_date) AS next_date
        FROM silver_{table} GROUP BY mobile_number, entry_date)"""


CURRENT_CUSTOMERS = f"""
SELECT {sql.key("customer_id")} AS global_customer_id, mobile_number AS source_system, entry_date,
    name, src_mobile_number, alt_mobile, village, address, balance, segment
FROM {sql.current("customers")}
"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in BILL_VALUE_COLUMNS
)

BILL_CHANGE_FEED = f"""
WITH later AS (
    SELECT * FROM silver_bills WHERE bill_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mobile_number, entry_date, bill_id
                               ORDER BY {sql.order_by_columns_desc("bills")}) = 1),
earlier AS (
    SELECT later.* REPLACE (next_date AS entry_date)
    FROM later JOIN {_backup_dates_sql("bills")} USING (mobile_number, entry_date)
    WHERE next_date IS NOT NULL)
SELECT {sql.key("bill_id")} AS global_bill_id, entry_date,
    CASE WHEN earlier.retailer_id IS NULL THEN 'insert' WHEN later.retailer_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END AS changed_columns,
    CASE WHEN change_type = 'delete' THEN earlier.total ELSE later.total END AS total,
    CASE WHEN change_type = 'delete' THEN earlier.status ELSE later.status END AS status
FROM later FULL JOIN earlier USING (mobile_number, entry_date, bill_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

PRODUCT_PRICE_HISTORY = f"""
WITH prices AS (
    SELECT {sql.key("product_id")} AS global_product_id, entry_date, next_date,
        max({sql.number("price")}) AS price
    FROM silver_products JOIN {_backup_dates_sql("products")} USING (mobile_number, entry_date)
    WHERE product_id IS NOT NULL
    GROUP BY ALL),
marked AS (
    SELECT *, lag(next_date) OVER days IS DISTINCT FROM entry_date
        OR lag(price) OVER days IS DISTINCT FROM price AS starts_anew
    FROM prices WINDOW days AS (PARTITION BY global_product_id ORDER BY entry_date)),
dated AS (
    SELECT *, max(entry_date) FILTER (starts_anew) OVER (
        PARTITION BY global_product_id ORDER BY entry_date) AS valid_from
    FROM marked)
SELECT global_product_id, valid_from,
    CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS valid_to,
    price, count(*) AS backup_count
FROM dated
GROUP BY global_product_id, valid_from, price
"""
