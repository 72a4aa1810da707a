"""Brute-force DuckDB reference SQL for the product analytics."""

from shoplake.functions import duckdb_sql as sql

BASKET_PAIRS = f"""
WITH items AS (
    SELECT DISTINCT mobile_number, bill_id, {sql.key("product_id")} AS product
    FROM {sql.latest_backup("bill_items")} WHERE bill_id IS NOT NULL AND product_id IS NOT NULL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS bills,
        count(DISTINCT bill_id) OVER (PARTITION BY mobile_number) AS shop_bills
    FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_bills, a.bills AS a_bills,
    b.bills AS b_bills, count(*) * a.shop_bills / (a.bills * b.bills) AS lift
FROM counted AS a JOIN counted AS b USING (mobile_number, bill_id)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.bills, b.bills, a.shop_bills
HAVING count(*) >= 3
"""

# DuckDB's levenshtein() counts bytes, so the single-edit check is done explicitly on characters.
PRODUCT_NAME_STANDARDIZATION = f"""
WITH names AS (
    SELECT trim(regexp_replace({sql.lower("name")}, ' +', ' ', 'g'), ' ') AS text,
        regexp_replace(text, '[^0-9]', '', 'g') AS digits, count(DISTINCT mobile_number) AS tenants
    FROM silver_products WHERE text != '' GROUP BY text)
SELECT a.text AS clean_name, a.tenants AS tenant_count, b.text AS standard_name,
    b.tenants AS standard_tenant_count
FROM names AS a JOIN names AS b USING (digits)
WHERE CASE WHEN levenshtein(a.text, b.text) <= 4 THEN list_bool_or([
    left(a.text, place) = left(b.text, place) AND (
        substr(a.text, place + 2) IN (substr(b.text, place + 1), substr(b.text, place + 2))
        OR substr(a.text, place + 1) = substr(b.text, place + 2))
    FOR place IN range(length(a.text) + 1)]) END
QUALIFY row_number() OVER (PARTITION BY a.text ORDER BY b.tenants DESC, b.text) = 1
"""

CATEGORY_TREE_PATHS = f"""
WITH RECURSIVE categories AS {sql.current("categories")},
reached AS (
    SELECT mobile_number, category_id, if(parent_id IS NULL, 'ok', 'orphan') AS status,
        category_id AS top, 0 AS steps, coalesce(name, '?') AS trail
    FROM categories AS child
    WHERE NOT EXISTS (SELECT 1 FROM categories
                      WHERE mobile_number = child.mobile_number AND category_id = child.parent_id)
    UNION ALL
    SELECT child.mobile_number, child.category_id, status, top, steps + 1,
        trail || ' > ' || coalesce(name, '?')
    FROM reached JOIN categories AS child
        ON child.mobile_number = reached.mobile_number AND child.parent_id = reached.category_id)
SELECT {sql.key("category_id")} AS global_category_id, coalesce(status, 'cycle') AS status,
    if(status = 'ok', top, NULL) AS root_id, if(status = 'ok', steps, NULL) AS depth,
    if(status = 'ok', trail, NULL) AS path
FROM categories LEFT JOIN reached USING (mobile_number, category_id)
"""
