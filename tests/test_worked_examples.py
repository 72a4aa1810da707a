"""Boundary-case tests for analytics and audit functions, using hand-computed expected rows."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shoplake.analytics import credit, history, sales, stock
from shoplake.reports import backups, keys
from tests.support.builders import DAY_1, DAY_2, DAY_3, silver, uploads
from tests.support.compare import assert_rows_equal

COLUMN_ALIASES = {"shop": "mobile_number", "day": "entry_date"}


@pytest.fixture
def table(spark):
    """Return a factory for silver tables with the given columns; defaults to shop 1 and DAY_1."""

    def build_table(entity, columns, *rows):
        column_names = [COLUMN_ALIASES.get(name, name) for name in columns.split()]
        return silver(spark, entity, [dict(zip(column_names, row)) for row in rows])

    return build_table


def date_at_offset(days):
    return DAY_1 + timedelta(days=days)


def test_credit_ageing_buckets_at_30_and_90_days_and_applies_payments_fifo(table):
    amounts_by_age = {30: "1", 31: "20", 90: "300", 91: "4000"}
    credit_rows = [
        (customer_id, "credit", amount, str(date_at_offset(-age)))
        for customer_id in "ab"
        for age, amount in amounts_by_age.items()
    ]
    extra_rows = [
        ("a", "credit", "1", str(date_at_offset(-30))),
        ("a", "credit", "-5", str(DAY_1)),
        ("b", " Payment ", "4100", "01/01/2025"),
        ("c", "payment", "7", str(DAY_1)),
        ("d", "gift", "7", str(DAY_1)),
    ]
    ledger_df = table(
        "udhari_records",
        "customer_id kind amount record_date",
        *credit_rows,
        *extra_rows,
    )
    assert_rows_equal(
        credit.compute_credit_ageing(ledger_df),
        [
            ("1_a", 4321, 0, 1, 320, 4000, 0),
            ("1_b", 4321, 4100, 1, 220, 0, 0),
            ("1_c", 0, 7, 0, 0, 0, 7),
        ],
    )


def test_bill_changes_detect_reinserts_and_updates_from_null(table):
    bills_df = table(
        "bills",
        "day bill_id total status",
        (DAY_1, "a", "5", "due"),
        (DAY_3, "a", "5", "due"),
        (DAY_1, "b", "40", None),
        (DAY_2, "b", "40", None),
        (DAY_3, "b", "40.00", "paid"),
    )
    assert_rows_equal(
        history.compute_bill_changes(bills_df),
        [
            ("1_a", DAY_1, "insert", None, "5", "due"),
            ("1_a", DAY_2, "delete", None, "5", "due"),
            ("1_a", DAY_3, "insert", None, "5", "due"),
            ("1_b", DAY_1, "insert", None, "40", None),
            ("1_b", DAY_3, "update", "total,status", "40.00", "paid"),
        ],
    )


def test_price_history_ignores_formatting_and_closes_period_when_product_is_missing(
    table,
):
    contiguous_rows = [(DAY_1, "a", "40"), (DAY_2, "a", "40.00"), (DAY_3, "a", "N/A")]
    products_df = table(
        "products",
        "day product_id price",
        *contiguous_rows,
        (DAY_1, "b", "9"),
        (DAY_3, "b", "9"),
    )
    assert_rows_equal(
        history.build_price_history(products_df),
        [
            ("1_a", DAY_1, DAY_3, 40, 2),
            ("1_a", DAY_3, None, None, 1),
            ("1_b", DAY_1, DAY_2, 9, 1),
            ("1_b", DAY_3, None, 9, 1),
        ],
    )


def test_current_customers_use_latest_backup_even_if_all_ids_are_null(table):
    customers_df = table(
        "customers",
        "shop day customer_id name village",
        ("0987", DAY_1, "7", "A", "Z"),
        ("0987", DAY_1, "7", "B", None),
        ("987", DAY_1, "7", "C", None),
        ("987", DAY_2, None, "D", None),
    )
    current_df = history.get_current_customers(customers_df).select(
        "global_customer_id", "name", "village"
    )
    assert_rows_equal(current_df, [("0987_7", "B", None)])


def test_sales_facts_join_within_shop_and_do_not_match_null_keys(table):
    line_item = ("0987", "7", "p", "2")
    facts_df = sales.build_sales_facts(
        table(
            "bill_items",
            "shop bill_id product_id qty",
            line_item,
            line_item,
            ("987", "7", None, "1e3"),
        ),
        table(
            "bills", "shop bill_id customer_id status", ("0987", "7", "c", "cancelled")
        ),
        table(
            "customers",
            "shop customer_id name",
            ("0987", "c", "Own"),
            ("987", "c", "Other"),
        ),
        table(
            "products",
            "shop product_id name",
            ("0987", "p", "Seed"),
            ("987", None, "Urea"),
        ),
    )
    assert_rows_equal(
        facts_df.drop("source_system", "line_no", "bill_date", "amount"),
        [
            ("0987_7", "0987_p", "0987_c", "cancelled", "Own", "Seed", 2),
            ("987_7", "987", None, None, None, None, None),
        ],
    )


def test_revenue_includes_null_status_and_counts_distinct_customers_per_shop(table):
    bills_df = table(
        "bills",
        "shop bill_id customer_id bill_date total status",
        ("0987", "1", "c", "2025-05-31", "10", None),
        ("0987", "2", "c", "01/06/2025", "-3", "Cancelled"),
        ("0987", "3", "c", "2025-06-01", "500", "cancelled"),
        ("987", "1", "c", "2025-06-01", "200", "paid"),
        ("987", "2", "d", "2025-02-30", "900", "paid"),
    )
    assert_rows_equal(
        sales.aggregate_revenue_by_shop_and_month(bills_df),
        [
            ("0987", "2025-05", 1, 10, 1),
            ("0987", "2025-06", 1, -3, 1),
            ("0987", "ALL", 2, 7, 1),
            ("987", "2025-06", 1, 200, 1),
            ("987", "ALL", 1, 200, 1),
            ("ALL", "2025-05", 1, 10, 1),
            ("ALL", "2025-06", 2, 197, 2),
            ("ALL", "ALL", 3, 207, 2),
        ],
    )


def test_top_products_break_ties_by_lexicographic_id(table):
    rows = [("9", "5"), ("10", "8"), ("10", "-3"), ("2", "4"), (None, "99")]
    bill_items_df = table("bill_items", "product_id amount", *rows)
    ranked_df = sales.rank_top_products(
        bill_items_df, table("products", "product_id name", ("9", "Seed")), top=2
    )
    assert_rows_equal(
        ranked_df, [("1", 1, "1_10", None, 5, 2), ("1", 2, "1_9", "Seed", 5, 1)]
    )


def test_bill_total_mismatch_detects_one_paisa_difference(table):
    bills_df = table("bills", "bill_id total", *((bill_id, "10") for bill_id in "abcd"))
    item_rows = [
        ("a", "10.00"),
        ("a", "10.00"),
        ("b", "9.99"),
        ("c", "10"),
        ("c", "Rs 1"),
    ]
    assert_rows_equal(
        sales.find_bill_total_mismatches(
            bills_df, table("bill_items", "bill_id amount", *item_rows)
        ),
        [
            ("1_b", DAY_1, 10, 1, Decimal("9.99"), Decimal("0.01"), "mismatch"),
            ("1_c", DAY_1, 10, 2, 10, 0, "unreadable"),
            ("1_d", DAY_1, 10, 0, None, None, "no_lines"),
        ],
    )


def test_purchase_summary_keeps_customers_without_bills_and_future_dated_bills(table):
    bill_rows = [
        ("1", "a", str(date_at_offset(-9)), "4"),
        ("2", "a", str(DAY_3), "6"),
        ("3", "x", str(DAY_1), "1"),
    ]
    summary_df = sales.summarize_customer_purchases(
        table("customers", "customer_id name", ("a", "A"), ("b", "B")),
        table("bills", "bill_id customer_id bill_date total", *bill_rows),
    )
    assert_rows_equal(
        summary_df,
        [
            ("1_a", "A", 2, 10, date_at_offset(-9), DAY_3, -2),
            ("1_b", "B", 0, 0, None, None, None),
        ],
    )


def test_asof_join_uses_latest_valid_price_on_or_before_bill_date(table):
    bill_dates = {"early": date_at_offset(-1), "same": DAY_2, "late": DAY_3}
    price_rows = [(DAY_1, "p", "10"), (DAY_2, "p", "20"), (DAY_3, "p", "N/A")]
    joined_df = sales.join_list_prices_asof(
        table(
            "bill_items",
            "bill_id product_id rate",
            *((bill_id, "p", "25") for bill_id in bill_dates),
        ),
        table(
            "bills",
            "bill_id bill_date",
            *((bill_id, str(day)) for bill_id, day in bill_dates.items()),
        ),
        table("products", "day product_id price", *price_rows),
    )
    assert_rows_equal(
        joined_df.select("global_bill_id", "price_date", "price_gap"),
        [("1_early", None, None), ("1_same", DAY_2, 5), ("1_late", DAY_2, 5)],
    )


def test_expiring_stock_window_is_0_to_90_days_inclusive(spark):
    csv_body = "".join(
        f"p,{qty},{date_at_offset(days)}\n"
        for days, qty in {-1: 1, 0: 20, 90: 300, 91: 4000}.items()
    )
    uploads_df = uploads(
        spark, {("1", DAY_1, "stock"): f"product_id,qty,expiry_date\n{csv_body}"}
    )
    assert_rows_equal(
        stock.find_expiring_stock(uploads_df),
        [("1_p", DAY_1, 1, 320, date_at_offset(-1))],
    )


def test_null_and_duplicate_keys_are_detected_per_backup(table):
    rows = [("7", "x"), ("7", "x"), ("07", "x"), ("07", None), ("7 ", "x"), (None, "x")]
    bills_df = table(
        "bills",
        "day bill_id note",
        *((DAY_1, *row) for row in rows),
        (DAY_2, "7 ", "y"),
    )
    assert_rows_equal(
        keys.find_null_or_duplicate_keys(bills_df, "bill_id").select(
            "global_key", "row_count", "variant_count", "problem"
        ),
        [("1_7", 2, 1, "repeated"), ("1_07", 2, 2, "conflict"), ("1", 1, 1, "null_id")],
    )


def test_tenant_ids_differing_by_leading_zeros_collide_as_numbers(table):
    rows = [("0987", "a"), ("0987", "a"), ("0987", "b"), ("987", "a"), ("9870", "a")]
    rows += [("0", None), ("00", "a")]
    assert_rows_equal(
        keys.find_numeric_tenant_collisions(table("bills", "shop bill_id", *rows)),
        [
            ("0987", "987", 2, 3, 2, 1),
            ("987", "987", 2, 1, 1, 1),
            ("0", "0", 2, 1, 0, 0),
            ("00", "0", 2, 1, 1, 0),
        ],
    )


def test_orphan_check_requires_parent_in_same_backup(table):
    bill_rows = [
        (DAY_1, "7"),
        (DAY_1, "07"),
        (DAY_1, "07"),
        (DAY_1, None),
        (DAY_2, "7"),
    ]
    customers_df = table("customers", "customer_id", ("7",), ("7",))
    assert_rows_equal(
        keys.count_orphan_rows(
            table("bills", "day customer_id", *bill_rows), customers_df, "customer_id"
        ),
        [("1", DAY_1, 4, 1, 2, 1, False), ("1", DAY_2, 1, 0, 1, 1, True)],
    )


def test_backup_shrinking_to_exactly_80_percent_is_not_flagged(table):
    ids_by_day = {DAY_1: "abcde", DAY_2: "abcd", DAY_3: "aaaabx"}
    bills_df = table(
        "bills",
        "day bill_id",
        *((day, bill_id) for day in ids_by_day for bill_id in ids_by_day[day]),
    )
    assert_rows_equal(
        backups.find_shrunken_backups({"bills": bills_df}),
        [("bills", "1", DAY_3, 3, DAY_2, 4, 0.75)],
    )
    assert_rows_equal(
        backups.compute_row_churn(bills_df),
        [
            ("1", DAY_1, None, 0, 5, 0),
            ("1", DAY_2, DAY_1, 4, 0, 1),
            ("1", DAY_3, DAY_2, 2, 1, 2),
        ],
    )


def test_freshness_marks_shop_stale_at_15_days(table):
    backup_rows = [
        ("0987", DAY_1),
        ("987", DAY_2),
        ("5", DAY_1),
        ("5", date_at_offset(15)),
    ]
    tables = {
        "bills": table("bills", "shop day", *backup_rows),
        "products": table("products", "shop", ("5",)),
    }
    assert_rows_equal(
        backups.compute_freshness(tables),
        [
            ("0987", DAY_1, DAY_1, 1, 0, None, 15, True),
            ("987", DAY_2, DAY_2, 1, 0, None, 14, False),
            ("5", DAY_1, date(2025, 7, 16), 2, 1, DAY_1, 0, False),
        ],
    )


def test_bronze_silver_reconciliation_reports_every_status(spark, table):
    csv_by_shop = {
        "2": "",
        "3": "id\n",
        "4": "id\n1\n",
        "5": "id\n1\n",
        "6": "id\n1\n1\n",
    }
    uploads_df = uploads(
        spark,
        {(shop, DAY_1, "bills"): content for shop, content in csv_by_shop.items()},
    )
    comparison_df = backups.compare_bronze_silver_counts(
        uploads_df, {"bills": table("bills", "shop", *zip("1356"))}
    )
    expected_statuses = (
        "silver_only nothing_to_load stale unloaded same_count different_count"
    )
    assert_rows_equal(
        comparison_df.select("mobile_number", "status"),
        zip("123456", expected_statuses.split()),
    )
