"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shoplake.functions.keys import global_key
from shoplake.functions.values import MONEY_TYPE, as_date, as_number
from shoplake.layout import DATE_COLUMN
from shoplake.operators.backups import get_current_rows, parse_and_drop_invalid
from shoplake.scratch import materialize
from shoplake.session import run_concurrently
from shoplake.sources.tables import read_silver

RFM_COLUMNS = ("recency_days", "bill_count", "spend")
NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
# K-means has converged once the centroids move by less than this many standard deviations.
TOLERANCE = 0.01
MIN_STDDEV = 1e-9


def compute_rfm_metrics(bills_df: DataFrame) -> DataFrame:
    """Compute each customer's days since last bill, bill count and total spend, floored at zero."""
    customer_bills_df = get_current_rows(bills_df, "bill_id").filter(
        col("customer_id").isNotNull()
    )
    return (
        parse_and_drop_invalid(customer_bills_df, bill_date=as_date, total=as_number)
        .groupBy(global_key("customer_id"))
        .agg(
            greatest(F.min(datediff(DATE_COLUMN, "bill_date")), lit(0)).alias(
                "recency_days"
            ),
            count("*").alias("bill_count"),
            greatest(F.sum("total"), lit(0)).cast(MONEY_TYPE).alias("spend"),
        )
    )


def segment_customers(
    bills_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers on standardized log RFM metrics. Segment 0 has the highest RFM score."""
    rfm_df = materialize(compute_rfm_metrics(bills_df))
    log_metrics = [log1p(name) for name in RFM_COLUMNS]
    stats = rfm_df.select(
        *[struct(avg(metric), stddev_pop(metric)) for metric in log_metrics]
    ).first()
    if all(mean is None for mean, _ in stats):
        return rfm_df.withColumn("segment", lit(0))

    standardized = [
        (metric - mean) / stddev if stddev > MIN_STDDEV else lit(0.0)
        for metric, (mean, stddev) in zip(log_metrics, stats)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(array(*standardized)))
    models = run_concurrently(
        bills_df.sparkSession,
        lambda seed: KMeans(k=num_segments, seed=seed, tol=TOLERANCE).fit(features_df),
        SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    scores = [
        frequency + monetary - recency
        for recency, frequency, monetary in best_model.clusterCenters()
    ]
    ranked_clusters = sorted(range(len(scores)), key=lambda cluster: -scores[cluster])
    segment = array_position(lit(ranked_clusters), col("prediction")) - 1
    return best_model.transform(features_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the customers of all shops to five RFM segments."""
    return segment_customers(read_silver(spark, data_dir, "bills"))
