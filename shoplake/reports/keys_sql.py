"""DuckDB SQL versions of the key uniqueness and referential integrity audits."""

from shoplake.functions import duckdb_sql as sql

GLOBAL_KEY_AUDIT = f"""
SELECT table_name, {sql.key("id")} AS global_key, entry_date, mobile_number,
    count(*) AS row_count, count(DISTINCT whole_row) AS variant_count,
    CASE WHEN id IS NULL THEN 'null_id' WHEN variant_count = 1 THEN 'repeated'
        ELSE 'conflict' END AS problem
FROM {sql.silver(["customers", "bills", "products"])} AS whole_row
GROUP BY table_name, mobile_number, entry_date, id
HAVING id IS NULL OR count(*) > 1
"""

TENANT_NUMBER_COLLISIONS = """
WITH formed AS (
    SELECT *, coalesce(nullif(ltrim(mobile_number, '0'), ''), '0') AS numeric_form
    FROM silver_bills),
counted AS (
    SELECT *, count(DISTINCT mobile_number) OVER (PARTITION BY numeric_form) AS group_size,
        count(DISTINCT mobile_number) OVER (PARTITION BY numeric_form, bill_id) AS owners
    FROM formed)
SELECT mobile_number, numeric_form, group_size, count(*) AS row_count,
    count(DISTINCT bill_id) AS bill_ids,
    count(DISTINCT bill_id) FILTER (owners > 1) AS clashing_bill_ids
FROM counted
WHERE group_size > 1
GROUP BY ALL
"""


def _orphan_counts_sql(
    relation: str, child_table: str, parent_table: str, id_column: str
) -> str:
    return f"""
    SELECT '{relation}' AS link, mobile_number, entry_date, count(*) AS child_rows,
        count(*) - count({id_column}) AS null_rows,
        count({id_column}) FILTER (has_parent IS NULL) AS orphan_rows,
        count(DISTINCT {id_column}) FILTER (has_parent IS NULL) AS orphan_ids,
        count(has_backup) = 0 AS parent_backup_missing
    FROM silver_{child_table}
        LEFT JOIN (SELECT DISTINCT mobile_number, entry_date, {id_column}, true AS has_parent
                   FROM silver_{parent_table}) USING (mobile_number, entry_date, {id_column})
        LEFT JOIN (SELECT DISTINCT mobile_number, entry_date, true AS has_backup
                   FROM silver_{parent_table}) USING (mobile_number, entry_date)
    GROUP BY mobile_number, entry_date"""


ORPHAN_REFERENCE_AUDIT = f"""
{_orphan_counts_sql("bill_customer", "bills", "customers", "customer_id")}
UNION ALL {_orphan_counts_sql("item_bill", "bill_items", "bills", "bill_id")}
UNION ALL {_orphan_counts_sql("item_product", "bill_items", "products", "product_id")}
"""
