"""DuckDB SQL query for credit sales and their repayment labels."""

from shoplake.functions import duckdb_sql as sql

CREDIT_SALES = f"""
WITH entries AS (
    SELECT {sql.key("bill_id")} AS global_bill_id, entry_date, {sql.day("record_date")} AS booked,
        {sql.number("amount")} AS money, trim({sql.lower("kind")}, ' ') AS side
    FROM (SELECT DISTINCT * FROM {sql.latest_backup("udhari_records")})
    WHERE bill_id IS NOT NULL AND booked IS NOT NULL AND money > 0),
credits AS (
    SELECT global_bill_id, min(booked) AS credit_date, sum(money) AS owed,
        max(entry_date - booked) AS age
    FROM entries WHERE side = 'credit' GROUP BY global_bill_id)
SELECT global_bill_id, credit_date, owed,
    CASE WHEN age >= 60 THEN 'train' WHEN age >= 30 THEN 'test' ELSE 'open' END AS split,
    CASE WHEN age >= 30
        THEN sum(if(side = 'payment' AND booked - credit_date <= 30, money, 0)) >= owed
    END AS repaid
FROM credits JOIN entries USING (global_bill_id)
GROUP BY global_bill_id, credit_date, owed, age
"""
