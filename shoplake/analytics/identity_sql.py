"""Brute-force DuckDB reference SQL for customer clusters and near-duplicate tenants."""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE numbers AS (
    SELECT DISTINCT mobile_number, mobile_number || '_' || customer_id AS customer,
        right(regexp_replace(unnest([src_mobile_number, alt_mobile]), '[^0-9]', '', 'g'), 10)
            AS phone
    FROM silver_customers WHERE customer_id IS NOT NULL),
phones AS (SELECT * FROM numbers WHERE length(phone) = 10 AND phone != repeat(phone[1], 10)),
reached AS (
    SELECT mobile_number, customer, customer AS other FROM numbers
    UNION
    SELECT reached.mobile_number, reached.customer, b.customer
    FROM reached JOIN phones AS a ON a.customer = other JOIN phones AS b USING (phone))
SELECT customer AS global_customer_id, min(other) AS cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT mobile_number) OVER (PARTITION BY cluster_id) AS tenant_count
FROM reached
GROUP BY mobile_number, customer
"""

NEAR_COPY_TENANTS = """
WITH people AS (
    SELECT mobile_number, name, src_mobile_number,
        count(*) OVER (PARTITION BY mobile_number) AS set_size
    FROM silver_customers
    WHERE name IS NOT NULL AND src_mobile_number IS NOT NULL
    GROUP BY mobile_number, name, src_mobile_number)
SELECT a.mobile_number AS tenant_a, b.mobile_number AS tenant_b, a.set_size AS size_a,
    b.set_size AS size_b, count(*) / (size_a + size_b - count(*)) AS similarity
FROM people AS a JOIN people AS b USING (name, src_mobile_number)
WHERE a.mobile_number < b.mobile_number
GROUP BY tenant_a, tenant_b, size_a, size_b
HAVING count(*) * 10 >= (size_a + size_b - count(*)) * 7
"""
