"""DuckDB reference SQL for the sales tables and reports."""

from shoplake.functions import duckdb_sql as sql

_CURRENT_BILL_ITEMS = f"(SELECT DISTINCT * FROM {sql.latest_backup('bill_items')})"

_ACTIVE_BILLS = f"""(
    SELECT mobile_number, customer_id, {sql.day("bill_date")} AS billed_on,
        {sql.number("total")} AS billed
    FROM {sql.current("bills")}
    WHERE status IS DISTINCT FROM 'cancelled' AND billed_on IS NOT NULL AND billed IS NOT NULL)"""

SALES_FACT_TABLE = f"""
SELECT mobile_number AS source_system, {sql.key("bill_id")} AS global_bill_id, line_no,
    {sql.key("product_id")} AS global_product_id,
    CASE WHEN bills.bill_id IS NOT NULL THEN {sql.key("customer_id")} END AS global_customer_id,
    {sql.day("bill_date")} AS bill_date, status AS bill_status, customers.name AS customer_name,
    products.name AS product_name, {sql.number("qty")} AS qty, {sql.number("amount")} AS amount
FROM {_CURRENT_BILL_ITEMS}
    LEFT JOIN {sql.current("bills")} AS bills USING (mobile_number, bill_id)
    LEFT JOIN {sql.current("customers")} AS customers USING (mobile_number, customer_id)
    LEFT JOIN {sql.current("products")} AS products USING (mobile_number, product_id)
"""

REVENUE_ROLLUP = f"""
SELECT coalesce(shop, 'ALL') AS source_system, coalesce(period, 'ALL') AS bill_month,
    count(*) AS bill_count, sum(billed)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT mobile_number || '_' || customer_id) AS customer_count
FROM (SELECT *, mobile_number AS shop, strftime(billed_on, '%Y-%m') AS period
      FROM {_ACTIVE_BILLS})
GROUP BY CUBE (shop, period)
HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_TENANT = f"""
WITH sold AS (
    SELECT mobile_number, product_id, sum({sql.number("amount")})::DECIMAL(20, 2) AS revenue,
        count({sql.number("amount")}) AS line_count
    FROM {_CURRENT_BILL_ITEMS} WHERE product_id IS NOT NULL GROUP BY ALL HAVING line_count > 0),
named AS (
    SELECT mobile_number, product_id, max(name) AS product_name
    FROM {sql.latest_backup("products")} GROUP BY ALL)
SELECT mobile_number AS source_system,
    (rank() OVER (PARTITION BY mobile_number ORDER BY revenue DESC, product_id))::INT AS sales_rank,
    {sql.key("product_id")} AS global_product_id, product_name, revenue, line_count
FROM sold LEFT JOIN named USING (mobile_number, product_id)
QUALIFY sales_rank <= 10
"""

BILL_TOTAL_RECONCILIATION = f"""
WITH summed AS (
    SELECT {sql.key("bill_id")} AS global_bill_id, entry_date, max({sql.number("total")}) AS total,
        count(lines.retailer_id) AS line_count, count({sql.number("amount")}) AS readable_count,
        sum({sql.number("amount")})::DECIMAL(20, 2) AS line_sum
    FROM {sql.current("bills")}
        LEFT JOIN (SELECT DISTINCT * FROM silver_bill_items) AS lines
        USING (mobile_number, entry_date, bill_id)
    GROUP BY ALL)
SELECT * EXCLUDE (readable_count), (total - line_sum)::DECIMAL(20, 2) AS difference,
    CASE WHEN line_count = 0 THEN 'no_lines'
        WHEN total IS NULL OR readable_count < line_count THEN 'unreadable'
        WHEN total != line_sum THEN 'mismatch' END AS problem
FROM summed
WHERE problem IS NOT NULL
"""

CUSTOMER_PURCHASE_SUMMARY = f"""
SELECT {sql.key("customer_id")} AS global_customer_id, name, count(billed) AS bill_count,
    coalesce(sum(billed), 0)::DECIMAL(20, 2) AS spend, min(billed_on) AS first_bill,
    max(billed_on) AS last_bill, (entry_date - last_bill)::INT AS days_since_last
FROM {sql.current("customers")} LEFT JOIN {_ACTIVE_BILLS} USING (mobile_number, customer_id)
GROUP BY mobile_number, customer_id, name, entry_date
"""

SALE_PRICE_ASOF = f"""
WITH dates AS (
    SELECT mobile_number, bill_id, max({sql.day("bill_date")}) AS bill_date
    FROM {sql.latest_backup("bills")} GROUP BY ALL),
sold AS (
    SELECT row_number() OVER () AS sale_no, {sql.key("bill_id")} AS global_bill_id, line_no,
        {sql.key("product_id")} AS global_product_id, bill_date, {sql.number("rate")} AS rate
    FROM {_CURRENT_BILL_ITEMS} LEFT JOIN dates USING (mobile_number, bill_id)
    WHERE bill_id IS NOT NULL AND product_id IS NOT NULL),
prices AS (
    SELECT mobile_number || '_' || product_id AS product, entry_date AS price_date,
        {sql.number("price")} AS list_price
    FROM silver_products WHERE list_price IS NOT NULL)
SELECT * EXCLUDE (sale_no, product), (rate - list_price)::DECIMAL(20, 2) AS price_gap
FROM sold LEFT JOIN prices ON product = global_product_id AND price_date <= bill_date
QUALIFY row_number() OVER (PARTITION BY sale_no ORDER BY price_date DESC, list_price DESC) = 1
"""
