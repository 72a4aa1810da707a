"""Predict whether a credit sale is repaid within 30 days.

Features use point-in-time history as of the day before the sale: how promptly this customer, and
the shop's customers overall, settled earlier bills. They are running totals over daily aggregates,
so window size is bounded by the number of days. A logistic regression is trained on older sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from shoplake.analytics.credit import sum_amount_where, get_valid_ledger_entries
from shoplake.functions.keys import global_key
from shoplake.functions.values import MONEY_TYPE, coalesce_zero
from shoplake.layout import DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize
from shoplake.sources.tables import read_silver

TERM_DAYS = 30
MIN_TRAIN_AGE_DAYS = 60
EVENTS = ("opened", "prompt", "lapsed", "settled")
# Weight of the prior, in bills, when smoothing a customer's rates toward the shop's rates.
PRIOR_BILL_COUNT = 2.0
REGULARIZATION = 0.01


def build_credit_sales(ledger_df: DataFrame) -> DataFrame:
    """Return one row per credit bill with its date, amount, customer, `split` and `repaid` label.

    `settled_date` is the first day on which cumulative payments cover cumulative credit.
    """
    is_credit = col("kind") == "credit"
    record_date = col("record_date")
    bill_window = Window.partitionBy(TENANT_COLUMN, "bill_id")
    running_window = bill_window.orderBy(record_date)
    is_paid_off = F.sum("payment").over(running_window) >= F.sum("credit").over(
        running_window
    )
    in_term = datediff(record_date, "credit_date") <= TERM_DAYS
    age = datediff(DATE_COLUMN, "credit_date")
    split = (
        when(age >= MIN_TRAIN_AGE_DAYS, "train")
        .when(age >= TERM_DAYS, "test")
        .otherwise("open")
    )
    return (
        get_valid_ledger_entries(ledger_df)
        .filter(col("bill_id").isNotNull())
        .groupBy(TENANT_COLUMN, DATE_COLUMN, "bill_id", record_date)
        .agg(
            sum_amount_where(is_credit).alias("credit"),
            sum_amount_where(~is_credit).alias("payment"),
            F.max(when(is_credit, col("customer_id"))).alias("debtor"),
        )
        .withColumn(
            "credit_date", F.min(when(col("credit") > 0, record_date)).over(bill_window)
        )
        .withColumn("is_settled", is_paid_off & (record_date >= col("credit_date")))
        .filter(col("credit_date").isNotNull())
        .groupBy(TENANT_COLUMN, DATE_COLUMN, "bill_id", "credit_date")
        .agg(
            F.max(when(record_date == col("credit_date"), col("debtor"))).alias(
                "customer_id"
            ),
            F.max(when(record_date == col("credit_date"), col("credit"))).alias(
                "first_credit"
            ),
            F.sum("credit").cast(MONEY_TYPE).alias("owed"),
            F.sum(when(in_term, col("payment"))).alias("paid_in_term"),
            F.min(when(col("is_settled"), record_date)).alias("settled_date"),
        )
        .withColumn("split", split)
        .withColumn(
            "repaid", when(age >= TERM_DAYS, col("paid_in_term") >= col("owed"))
        )
    )


def _aggregate_credit_history(
    sales_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return, per key and day, a struct `output_col` with event counts from strictly earlier days."""
    due_date = date_add("credit_date", TERM_DAYS)
    is_on_time = coalesce(col("settled_date") <= due_date, lit(False))
    events_df = sales_df.dropna(subset=keys).select(
        *keys,
        col("credit_date").alias("opened"),
        when(is_on_time, col("settled_date")).alias("prompt"),
        when(~is_on_time, due_date).alias("lapsed"),
        col("settled_date").alias("settled"),
    )
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("credit_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = struct(
        *[F.sum(event).over(history_window).alias(event) for event in EVENTS]
    )
    return (
        events_df.unpivot(list(keys), list(EVENTS), "event", "credit_date")
        .dropna()
        .groupBy(*keys, "credit_date")
        .agg(*[count_if(col("event") == event).alias(event) for event in EVENTS])
        .select(*keys, "credit_date", totals.alias(output_col))
    )


def with_features(sales_df: DataFrame) -> DataFrame:
    """Add the `predictors` feature array, using only the sale itself and data from earlier days."""
    customer = {event: coalesce_zero(f"own.{event}") for event in EVENTS}
    shop = {event: coalesce_zero(f"shop.{event}") for event in EVENTS}
    shop_on_time_rate = (shop["prompt"] + 1) / (shop["prompt"] + shop["lapsed"] + 2)
    outcome_count = customer["prompt"] + customer["lapsed"]
    customer_on_time_rate = (
        customer["prompt"] + PRIOR_BILL_COUNT * shop_on_time_rate
    ) / (outcome_count + PRIOR_BILL_COUNT)
    shop_settled_rate = (shop["settled"] + 1) / (shop["opened"] + 2)
    customer_settled_rate = (
        customer["settled"] + PRIOR_BILL_COUNT * shop_settled_rate
    ) / (customer["opened"] + PRIOR_BILL_COUNT)
    predictors = array(
        customer_on_time_rate - shop_on_time_rate,
        customer_settled_rate - shop_settled_rate,
        shop_on_time_rate,
        log1p("first_credit"),
    )
    customer_keys = [TENANT_COLUMN, "customer_id"]
    return (
        sales_df.transform(
            lookup,
            _aggregate_credit_history(sales_df, customer_keys, "own"),
            [*customer_keys, "credit_date"],
        )
        .transform(
            lookup,
            _aggregate_credit_history(sales_df, [TENANT_COLUMN], "shop"),
            [TENANT_COLUMN, "credit_date"],
        )
        .withColumn("predictors", predictors)
        .drop("own", "shop")
    )


def score_credit_sales(ledger_df: DataFrame) -> DataFrame:
    """Return each credit sale with its predicted `probability` of on-time repayment."""
    output_cols = ["global_bill_id", "credit_date", "owed", "split", "repaid"]
    features_df = with_features(materialize(build_credit_sales(ledger_df)))
    sales_df = materialize(
        features_df.withColumn("global_bill_id", global_key("bill_id")).select(
            *output_cols, "predictors"
        )
    )
    train_df = sales_df.filter(col("split") == "train").withColumns(
        {
            "features": array_to_vector(col("predictors")),
            "label": col("repaid").cast("int"),
        }
    )
    total_count, repaid_count = train_df.select(count("*"), count_if("repaid")).first()
    if repaid_count in (0, total_count):
        return sales_df.select(
            *output_cols,
            lit((repaid_count + 1) / (total_count + 2)).alias("probability"),
        )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(train_df)
    log_odds = lit(model.intercept)
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        log_odds += weight * col("predictors")[index]
    return sales_df.select(
        *output_cols, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def credit_repayment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each credit sale is repaid within 30 days."""
    return score_credit_sales(read_silver(spark, data_dir, "udhari_records"))
