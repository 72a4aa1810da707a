"""End-to-end query tests on small exports, using hand-computed expected rows."""

import pytest

from shoplake.layout import EXPECTED_COLUMNS
from shoplake.queries import discover_queries
from tests.support.builders import DAY_1, DAY_2, DAY_3, at, bronze_path
from tests.support.compare import assert_rows_equal
from tests.support.odd_export import write_export

BILLS_PATH = bronze_path("0987", DAY_1, "bills")
INVALID_PATH_REASONS = {
    "bronze/0987/bills.csv": "outside_tenant_folders",
    "bronze/raw/mobile_number=987/bills.csv": "bad_layout",
    bronze_path("x", DAY_1, "bills"): "bad_tenant",
    bronze_path("987", "2025-02-30", "bills"): "bad_date",
    bronze_path("987", DAY_1, "bills").replace(".csv", ".CSV"): "not_csv",
    bronze_path("987", DAY_1, "Bills"): "unknown_entity",
}
# Rows are (path, upload minute, content). The higher upload ID breaks the tie at minute 61.
UPLOADS = [
    (BILLS_PATH, 61, "overwritten"),
    (BILLS_PATH, 61, "é\n1\n"),
    (bronze_path("0987", DAY_2, "bills"), 59, "é\n1\n"),
    (bronze_path("0987", DAY_3, "bills"), 59, "é\n"),
    (bronze_path("987", DAY_3, "bills"), 60, ""),
    *((path, 0, "x") for path in INVALID_PATH_REASONS),
]


@pytest.fixture
def on_uploads(spark, tmp_path):
    def run_query(query_name, uploads=UPLOADS):
        rows = [
            (upload_id, path, at(minute), content)
            for upload_id, (path, minute, content) in enumerate(uploads)
        ]
        return discover_queries()[query_name](
            spark, write_export(tmp_path, {"bronze_uploads": rows})
        )

    return run_query


@pytest.fixture
def on_files(on_uploads):
    """Return a query runner for consecutive daily files of a single shop and entity."""

    def run_query(query_name, entity, *contents):
        paths = [bronze_path("1", day, entity) for day in (DAY_1, DAY_2, DAY_3)]
        return on_uploads(
            query_name, [(path, 0, content) for path, content in zip(paths, contents)]
        )

    return run_query


@pytest.fixture
def on_silver(spark, tmp_path):
    """Return a query runner for silver rows given as (shop, *values of the named columns)."""

    def run_query(query_name, entity, columns, rows):
        silver_rows = [
            (
                *map(dict(zip(columns.split(), values)).get, EXPECTED_COLUMNS[entity]),
                shop,
                DAY_1,
                shop,
            )
            for shop, *values in rows
        ]
        return discover_queries()[query_name](
            spark, write_export(tmp_path, {f"silver_{entity}": silver_rows})
        )

    return run_query


def test_manifest_keeps_latest_upload_per_well_formed_path(on_uploads):
    assert_rows_equal(
        on_uploads("bronze_manifest").drop("path", "uploaded_at"),
        [
            ("0987", DAY_1, "bills", True, 1, 5, 2),
            ("0987", DAY_2, "bills", True, 2, 5, 1),
            ("0987", DAY_3, "bills", True, 3, 3, 1),
            ("987", DAY_3, "bills", True, 4, 0, 1),
            ("987", DAY_1, "Bills", False, 10, 1, 1),
        ],
    )


def test_files_per_tenant_includes_invalid_paths(on_uploads):
    expected = [("0987", 3, 13, 5, 0), ("987", 5, 4, 1, 1), ("x", 1, 1, 1, 0)]
    assert_rows_equal(on_uploads("files_per_tenant"), expected)


def test_ignored_files_report_first_matching_reason(on_uploads):
    assert_rows_equal(
        on_uploads("ignored_bronze_files").select("path", "reason"),
        INVALID_PATH_REASONS.items(),
    )


def test_missed_day_resets_backup_streak(on_uploads):
    assert_rows_equal(
        on_uploads("tenant_backup_days"),
        [
            ("0987", DAY_1, 1, 1, None, None, 1),
            ("0987", DAY_2, 1, 2, DAY_1, 0, 2),
            ("0987", DAY_3, 1, 3, DAY_2, 0, 3),
            ("987", DAY_1, 1, 1, None, None, 1),
            ("987", DAY_3, 1, 2, DAY_1, 1, 1),
        ],
    )


def test_entity_is_reported_missing_when_file_is_misnamed(on_uploads):
    status_df = on_uploads("entity_file_status")
    assert status_df.count() == 5 * 14
    assert_rows_equal(
        status_df.filter("entity = 'bills'").select("status", "record_count"),
        [("ok", 1), ("ok", 1), ("header_only", 0), ("empty", 0), ("missing", None)],
    )


def test_file_is_unchanged_only_if_identical_to_previous_backup(on_uploads):
    assert_rows_equal(
        on_uploads("unchanged_backup_files"), [("0987", "bills", DAY_2, DAY_1, 5)]
    )


def test_upload_delay_is_measured_from_midnight_and_ties_are_not_out_of_order(
    on_uploads,
):
    assert_rows_equal(
        on_uploads("upload_delay_report").drop("first_upload", "last_upload"),
        [
            ("0987", DAY_1, 2, 1, 2, True),
            ("0987", DAY_2, 1, 0, 0, False),
            ("0987", DAY_3, 1, 0, -1, False),
            ("987", DAY_1, 1, 0, 1, False),
            ("987", DAY_3, 1, 0, 0, False),
        ],
    )


def test_bills_csv_scan_pads_truncates_and_unquotes_rows(on_files):
    content = 'NOTE,bill_id\r\n"a, \\"b\\"", 7,surplus\r\n\r\n"a ""b"""\r,\n'
    parsed_df = on_files("bills_csv_scan", "bills", content).select(
        "bill_id", "note", "total"
    )
    assert_rows_equal(
        parsed_df,
        [(" 7", 'a, "b"', None), (None, '"a ""b"""', None), (None, None, None)],
    )


def test_header_union_lists_extra_customer_columns_by_name(on_files):
    content = "zone,Mobile_Number,crop,crop,\nz,55,,rice,x\n"
    union_df = on_files("customers_header_union", "customers", content)
    assert_rows_equal(
        union_df.select("src_mobile_number", "other_values"),
        [("55", "_c4=x|crop3=rice|zone=z")],
    )


def test_multiline_scan_preserves_quoted_line_breaks(on_files):
    parsed_df = on_files(
        "free_text_multiline_scan", "news", 'news_id,text\n1,"a\r\n\r\nb"\n\n2,\n'
    )
    assert_rows_equal(
        parsed_df.select("record_id", "text", "line_count"),
        [("1", "a\n\nb", 3), ("2", None, None)],
    )


def test_quarantine_line_numbers_count_blank_lines(on_files):
    quarantine_df = on_files(
        "ragged_line_quarantine", "bills", '\na,b\n"1,2",3\n \n1\na,b\n,,\n'
    )
    assert_rows_equal(
        quarantine_df.drop("path"),
        [
            (5, "too_few_fields", 2, 1, "1"),
            (6, "repeated_header", 2, 2, "a,b"),
            (7, "too_many_fields", 2, 3, ",,"),
        ],
    )


def test_header_comparison_ignores_case_and_quotes_but_not_column_order(on_files):
    contents = ("a,b,c\n1\n", '"A",b,C\r\n', "d,b,a\n1\n1\n")
    assert_rows_equal(
        on_files("header_shapes", "bills", *contents).drop("entity"),
        [
            ("a,b,c", 2, 1, 1, DAY_1, DAY_2, True),
            ("d,b,a", 1, 1, 2, DAY_3, DAY_3, False),
        ],
    )
    drift_df = on_files("schema_drift_events", "bills", *contents)
    assert_rows_equal(drift_df, [("1", "bills", DAY_3, DAY_2, "d", "c", True)])


def test_type_inference_threshold_is_95_percent_inclusive(on_silver):
    rows = [("1", "7", "5", "5")] * 18 + [
        ("1", "7", "5", "N/A"),
        ("1", "7", "1e3", "1e3"),
    ]
    profile_df = on_silver("silver_column_profile", "bills", "bill_id total paid", rows)
    assert_rows_equal(
        profile_df.filter("distinct_count > 0").select(
            "column_name", "number_count", "suggested_type"
        ),
        [("bill_id", 20, "string"), ("total", 19, "number"), ("paid", 18, "string")],
    )


def test_bill_reject_reason_is_first_failed_validation(on_silver):
    rows = [
        ("1", None, "never", "1", None),
        ("1", "a", "1899-12-31", "x", None),
        ("1", "b", "31/12/2099", "1,250.00", "x"),
        ("1", "c", "29/02/2024", "1", "1.234"),
        ("1", "d", " 1900-01-01 ", "-1", None),
    ]
    validated_df = on_silver(
        "bills_typed_validation", "bills", "bill_id bill_date total paid", rows
    )
    reasons = ["no_bill_id", "bad_date", "bad_total", "bad_paid", None]
    expected = zip(["1", "1_a", "1_b", "1_c", "1_d"], reasons)
    assert_rows_equal(validated_df.select("global_bill_id", "reject_reason"), expected)


def test_tenants_with_70_percent_customer_overlap_are_near_duplicates(on_silver):
    names_by_shop = {"0987": "abcdefghij", "987": "abcdefg", "5": "abcdwxyz"}
    rows = [(shop, name, "0") for shop in names_by_shop for name in names_by_shop[shop]]
    pairs_df = on_silver(
        "near_copy_tenants", "customers", "name src_mobile_number", rows
    )
    assert_rows_equal(pairs_df, [("0987", "987", 10, 7, 0.7)])


def test_identity_clusters_link_phones_transitively_and_ignore_placeholders(on_silver):
    # The phone numbers are synthetic test data.
    rows = [
        ("987", "a", "+91 55501 00001", "0000000000"),
        ("0987", "a", "5550100001", "5550100002"),
        ("987", "b", "05550100002", None),
        ("987", "c", "550100002", "0000000000"),
    ]
    columns = "customer_id src_mobile_number alt_mobile"
    clusters_df = on_silver("customer_identity_clusters", "customers", columns, rows)
    expected_cluster = [
        (member_id, "0987_a", 3, 2) for member_id in ("987_a", "0987_a", "987_b")
    ]
    assert_rows_equal(clusters_df, [*expected_cluster, ("987_c", "987_c", 1, 1)])


def test_basket_pairs_require_three_baskets_in_same_shop(on_silver):
    baskets = [
        ("0987", "abc"),
        ("0987", "abcc"),
        ("0987", "ab"),
        ("0987", "d"),
        ("987", "ac"),
    ]
    rows = [
        (shop, str(bill_id), item)
        for bill_id, (shop, items) in enumerate(baskets)
        for item in items
    ]
    pairs_df = on_silver("basket_pairs", "bill_items", "bill_id product_id", rows)
    assert_rows_equal(pairs_df, [("0987_a", "0987_b", 3, 3, 3, 4 / 3)])


def test_name_standardization_corrects_typos_and_preserves_pack_sizes(on_silver):
    rows = [("1", " Urea  50"), ("2", "urea 50"), ("3", "ureaa 50"), ("3", "urea 5")]
    standardized_df = on_silver(
        "product_name_standardization", "products", "name", rows
    )
    expected = [
        ("urea 50", 2, "urea 50", 2),
        ("ureaa 50", 1, "urea 50", 2),
        ("urea 5", 1, "urea 5", 1),
    ]
    assert_rows_equal(standardized_df, expected)


def test_category_paths_resolve_roots_and_flag_orphans_and_cycles(on_silver):
    parent_ids = {"r": None, "c": "r", "o": "gone", "l": "l", "t": "l"}
    rows = [
        ("1", category_id, "Seeds" if category_id == "r" else None, parent_id)
        for category_id, parent_id in parent_ids.items()
    ]
    assert_rows_equal(
        on_silver(
            "category_tree_paths", "categories", "category_id name parent_id", rows
        ),
        [
            ("1_r", "ok", "r", 0, "Seeds"),
            ("1_c", "ok", "r", 1, "Seeds > ?"),
            ("1_o", "orphan", None, None, None),
            ("1_l", "cycle", None, None, None),
            ("1_t", "cycle", None, None, None),
        ],
    )
