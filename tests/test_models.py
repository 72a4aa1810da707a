"""Tests for model input correctness, accuracy on held-out data and data leakage.

All names and addresses in these tests are fictitious.
"""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from shoplake.layout import ENTITIES
from shoplake.models.column_matching import match_columns
from shoplake.models.file_classifier import classify_files, misnamed_file_classifier
from shoplake.models.forecast import daily_bills_forecast, forecast_bills
from shoplake.models.forecast_sql import DAILY_BILLS
from shoplake.models.recommendations import product_recommendations
from shoplake.models.recommendations_sql import PURCHASES
from shoplake.models.record_repair import repair_records
from shoplake.models.repayment import (
    credit_repayment_model,
    build_credit_sales,
    with_features,
)
from shoplake.models.repayment_sql import CREDIT_SALES
from shoplake.models.segments import RFM_COLUMNS, customer_segments
from shoplake.models.segments_sql import RFM_METRICS
from shoplake.sources.tables import UPLOADS_SCHEMA
from tests.support import plain
from tests.support.builders import DAY_1, DAY_2, bronze_path, create_df, silver, uploads
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)

# Only this export has enough rows to measure accuracy on.
LARGE_EXPORT = "sf0.1"
parametrize_exports = pytest.mark.parametrize("export", ["odd", LARGE_EXPORT])


@parametrize_exports
def test_segments_have_low_within_cluster_variance(spark, data_dirs, export):
    result_df = customer_segments(spark, data_dirs[export])
    assert_matches_sql(result_df.drop("segment"), RFM_METRICS, data_dirs[export])
    customers = result_df.toPandas()
    assert customers.groupby(list(RFM_COLUMNS)).segment.nunique().max() == 1
    if export == LARGE_EXPORT:
        log_rfm = np.log1p(customers[list(RFM_COLUMNS)].astype(float))
        standardized = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
        residuals = standardized - standardized.groupby(customers.segment).transform(
            "mean"
        )
        assert set(customers.segment) == set(range(5))
        assert (residuals**2).sum().sum() <= 0.4 * (standardized**2).sum().sum()


@parametrize_exports
def test_repayment_model_meets_auc_threshold_on_test_set(spark, data_dirs, export):
    result_df = credit_repayment_model(spark, data_dirs[export])
    assert_matches_sql(result_df.drop("probability"), CREDIT_SALES, data_dirs[export])
    credit_sales = result_df.toPandas()
    assert credit_sales.probability.between(0, 1).all()
    if export == LARGE_EXPORT:
        test_set = credit_sales[credit_sales.split == "test"].astype({"repaid": bool})
        repaid_scores, unpaid_scores = (
            test_set.probability[test_set.repaid == label].to_numpy()
            for label in (True, False)
        )
        assert (repaid_scores[:, None] > unpaid_scores).mean() >= 0.62


def test_repayment_features_ignore_records_on_or_after_sale_date(spark):
    def build_entry(tenant, bill_id, kind, day):
        fields = {
            "bill_id": bill_id,
            "kind": kind,
            "record_date": f"2025-03-{day}",
            "amount": "5",
        }
        return {"mobile_number": tenant, "customer_id": "1", **fields}

    past = [
        ("1", "credit", 10),
        ("1", "payment", 11),
        ("2", "credit", 12),
        ("sale", "credit", 20),
    ]
    future = [("2", "payment", 20), ("3", "credit", 20), ("sale", "payment", 21)]
    ledger = [build_entry("1", *row) for row in past] + [
        build_entry("2", *row) for row in past + future
    ]
    sales_df = with_features(
        build_credit_sales(silver(spark, "udhari_records", ledger))
    )
    without_future, with_future = collect_rows(
        sales_df.where("bill_id = 'sale'").select("predictors")
    )
    assert without_future == with_future


@parametrize_exports
def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs, export):
    series = collect_rows(run_sql(DAILY_BILLS, data_dirs[export]))
    bill_counts = Counter({(shop, day): count for shop, _, day, count in series})
    result_df = daily_bills_forecast(spark, data_dirs[export])
    assert_rows_equal(
        result_df.drop("forecast"),
        [
            (
                shop,
                day,
                *(
                    ("test", bill_counts[shop, day])
                    if day <= backup_date
                    else ("future", None)
                ),
            )
            for shop, backup_date in {row[:2] for row in series}
            for day in (backup_date + timedelta(days=offset) for offset in range(-6, 8))
        ],
    )
    error_reduction, active_shops = Counter(), set()
    for shop, day, split, actual, forecast in collect_rows(result_df):
        assert 0 <= forecast < float("inf")
        if split == "test":
            baseline = bill_counts[shop, day - timedelta(days=7)]
            error_reduction[shop] += (baseline - actual) ** 2 - (forecast - actual) ** 2
            active_shops |= {shop} if actual else set()
    if export == LARGE_EXPORT:
        assert np.mean([error_reduction[shop] > 0 for shop in active_shops]) >= 0.6


def test_backtest_does_not_leak_bills_from_test_week(spark):
    def build_bills(tenant, days):
        return [
            {"mobile_number": tenant, "bill_id": d, "bill_date": f"2025-06-{d}"}
            for d in days
        ]

    rows = build_bills("1", ["10", "24"]) + build_bills("2", ["10", "24", "25", "30"])
    forecasts = forecast_bills(silver(spark, "bills", rows)).toPandas()
    distinct_counts = forecasts.groupby(["split", "bill_date"]).forecast.nunique()
    assert set(distinct_counts["test"]) == {1} and set(distinct_counts["future"]) == {2}


@parametrize_exports
def test_recommendations_exclude_known_purchases_and_beat_random_baseline(
    spark, data_dirs, export
):
    shop_by_customer = {}
    catalog = defaultdict(set)
    purchased = defaultdict(set)
    held_out = {}
    for shop, customer, product, is_held_out in collect_rows(
        run_sql(PURCHASES, data_dirs[export])
    ):
        shop_by_customer[customer] = shop
        if is_held_out:
            held_out[customer] = product
        else:
            catalog[shop].add(product)
            purchased[customer].add(product)
    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(
        collect_rows(product_recommendations(spark, data_dirs[export]))
    ):
        recommendations[customer].append(recommendation)

    hits = baseline_hits = 0
    assert recommendations.keys() <= shop_by_customer.keys()
    for customer, shop in shop_by_customer.items():
        candidates = catalog[shop] - purchased[customer]
        assert len(recommendations[customer]) == min(5, len(candidates))
        if candidates:
            ranks, products, scores, hit_flags = map(
                list, zip(*recommendations[customer])
            )
            assert ranks == list(range(1, len(candidates & set(products)) + 1))
            assert scores == sorted(scores, reverse=True)
            assert hit_flags == [
                product == held_out.get(customer) for product in products
            ]
            hits += sum(hit_flags)
            baseline_hits += (
                (held_out.get(customer) in candidates) * len(products) / len(candidates)
            )
    if export == LARGE_EXPORT:
        assert hits >= 1.3 * baseline_hits


def test_file_classifier_meets_accuracy_threshold_on_test_set(spark, data_dirs):
    predictions = misnamed_file_classifier(spark, data_dirs[LARGE_EXPORT]).toPandas()
    test_set = predictions[predictions.split == "test"]
    assert predictions.path.is_unique and predictions.confidence.between(0, 1).all()
    assert (test_set.predicted_entity == test_set.actual_entity).mean() >= 0.9


def test_files_are_classified_by_content_only(spark):
    labeled = {
        ("1", DAY_1, "bills"): "bill_id,bill_date\n1,2025-06-01\n",
        ("1", DAY_1, "customers"): "customer_id,name\n1,Ana Rao\n",
        ("1", DAY_2, "bills"): "customer_id,name\n2,Ben Das\n",
    }
    misnamed = {
        ("2", DAY_1, "export"): "no,when\n7,2025-06-09\n",
        ("2", DAY_1, "blank"): "\n",
    }
    columns = ["split", "actual_entity", "predicted_entity"]
    assert_rows_equal(
        classify_files(uploads(spark, labeled | misnamed), ENTITIES).select(columns),
        [("test", "bills", "customers"), ("unknown", None, "bills")],
    )
    untrained_df = classify_files(uploads(spark, misnamed), ENTITIES)
    assert_rows_equal(
        untrained_df.select(*columns, "confidence"), [("unknown", None, None, None)]
    )


def test_repairs_each_type_of_malformed_record(spark):
    header = "customer_id,name,address,balance\n"
    valid = '1,Ana,Hill Road,1.50\n2,Ben,"4, Mill Road",2.50\n3,Cem,Lake Road,3.50\n'
    # These malformed records are synthetic test data.
    malformed = (
        "1,Ana,Hill\n2,Ben,4, Mill Road,2.50\n3,Lake Road,3.50\n9,Dev,Bay Road,9.50,,\n"
    )
    files = {
        ("1", DAY_1, "customers"): header + valid,
        ("1", DAY_2, "customers"): header + malformed,
    }
    repaired_df = repair_records(uploads(spark, files), ENTITIES)
    assert_rows_equal(
        repaired_df.select("line_no", "repair", "repaired_line", "restored_columns"),
        [
            (2, "gap_filled", "1,Ana,Hill Road,1.50", "address,balance"),
            (3, "fields_merged", '2,Ben,"4, Mill Road",2.50', None),
            (4, "gap_filled", "3,Cem,Lake Road,3.50", "name"),
            (5, "surplus_dropped", "9,Dev,Bay Road,9.50", None),
        ],
    )


def get_files_uploaded_once(data_dir, entity):
    upload_log = plain.table(data_dir, "bronze_uploads")
    upload_counts = Counter(upload["path"] for upload in upload_log)
    path_pattern = re.compile(bronze_path("[0-9]+", "2025-0[78]-[0-3][0-9]", entity))
    return [
        row
        for row in upload_log
        if upload_counts[row["path"]] == 1 and path_pattern.fullmatch(row["path"])
    ]


def test_restores_records_with_missing_field(spark, data_dirs):
    rng = Random(5)
    original_lines = {}
    files = get_files_uploaded_once(data_dirs[LARGE_EXPORT], "bills")
    for file in files:
        lines = [line for _, line in plain.split_numbered_records(file["content"])] or [
            ""
        ]
        columns, line_idx = plain.fields(lines[0].lower()), rng.randrange(len(lines))
        fields = lines[line_idx].split(",")
        if (
            lines[line_idx] != lines[0]
            and '"' not in lines[line_idx]
            and len(fields) == len(columns)
        ):
            # Simulate corruption by dropping a field other than the ID from one record.
            original_lines[file["path"], line_idx + 1] = lines[line_idx]
            del fields[
                rng.choice([n for n, name in enumerate(columns) if name != "bill_id"])
            ]
            lines[line_idx] = ",".join(fields)
            file["content"] = "\n".join(lines)

    repaired_rows = repair_records(
        create_df(spark, UPLOADS_SCHEMA, files), ENTITIES
    ).collect()
    repaired_lines = {
        (row.path, row.line_no): row.repaired_line for row in repaired_rows
    }
    assert (
        np.mean([repaired_lines[key] == line for key, line in original_lines.items()])
        >= 0.8
    )


def test_renamed_columns_are_matched_by_their_values(spark, data_dirs):
    # Simulate schema drift by applying synthetic column aliases to 20% of the files.
    aliases = {"bill_date": "when", "payment_mode": "how", "status": "state"}
    files = get_files_uploaded_once(data_dirs[LARGE_EXPORT], "bills")
    for file in sorted(files, key=lambda file: file["path"])[: len(files) // 5]:
        for canonical_name, alias in aliases.items():
            file["content"] = file["content"].replace(canonical_name, alias, 1)

    matches_df = match_columns(create_df(spark, UPLOADS_SCHEMA, files), ENTITIES)
    matches_df = matches_df.where(
        matches_df.column_name.isin(*aliases.values(), "counter")
    )
    assert_rows_equal(
        matches_df.where("status != 'empty'")
        .select("matched_column", "column_name")
        .distinct(),
        [*aliases.items(), (None, "counter")],
    )
