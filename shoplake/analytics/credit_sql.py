"""DuckDB reference SQL for credit ageing, allocating payments to credits in FIFO order."""

from shoplake.functions import duckdb_sql as sql

LEDGER_ENTRIES = f"""(
    SELECT mobile_number, entry_date, customer_id, bill_id, {sql.day("record_date")} AS booked_on,
        {sql.lower("trim(kind, ' ')")} AS side, {sql.number("amount")} AS booked,
        CASE WHEN side = 'credit' THEN booked ELSE 0 END AS credit, booked - credit AS payment
    FROM (SELECT DISTINCT * FROM {sql.latest_backup("udhari_records")})
    WHERE booked_on IS NOT NULL AND booked > 0 AND side IN ('credit', 'payment'))"""

CREDIT_AGEING = f"""
WITH settled AS (
    SELECT *, entry_date - booked_on AS age,
        least(credit, greatest(0,
            sum(credit) OVER (customer ORDER BY booked_on ROWS UNBOUNDED PRECEDING)
            - sum(payment) OVER customer)) AS due
    FROM {LEDGER_ENTRIES}
    WHERE customer_id IS NOT NULL
    WINDOW customer AS (PARTITION BY mobile_number, customer_id))
SELECT {sql.key("customer_id")} AS global_customer_id,
    sum(credit)::DECIMAL(20, 2) AS credited, sum(payment)::DECIMAL(20, 2) AS paid,
    sum(if(age <= 30, due, 0))::DECIMAL(20, 2) AS due_0_30,
    sum(if(age BETWEEN 31 AND 90, due, 0))::DECIMAL(20, 2) AS due_31_90,
    sum(if(age > 90, due, 0))::DECIMAL(20, 2) AS due_over_90,
    greatest(paid - credited, 0)::DECIMAL(20, 2) AS advance
FROM settled
GROUP BY mobile_number, customer_id
"""
