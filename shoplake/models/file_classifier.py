"""Predict the entity of a misnamed CSV file from its content alone.

A naive Bayes model is trained on the correctly named files. Its features are the column names and
the patterns of all lines, so it also recognises files with a renamed or missing header.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log1p,
    replace,
    struct,
    transform,
    when,
)

from shoplake.functions import csv
from shoplake.functions.values import value_shape
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.joins import broadcast_if_small, lookup
from shoplake.operators.records import describe_files
from shoplake.operators.uploads import (
    UPLOAD_ORDER,
    get_latest_uploads,
    filter_valid_paths,
)
from shoplake.scratch import materialize
from shoplake.sources.tables import read_entities, read_uploads

# Smoothing: the document frequency assumed for a token never seen in an entity's files.
UNSEEN_TOKEN_PROBABILITY = 0.001


def classify_files(uploads: DataFrame, entities: Collection[str]) -> DataFrame:
    """Predict the entity of `unknown` files and of each tenant's latest files (the `test` split).

    The model is a table of token weights that is joined to the files, so it can be of any size.
    """
    files = _assign_splits(materialize(_tokenize_files(uploads, entities)))
    train_files = files.filter(col("split") == "train").selectExpr(
        "actual_entity AS label", "tokens"
    )
    files_to_predict = files.filter(col("split") != "train")

    label_counts = train_files.groupBy("label").agg(count("*").alias("files"))
    token_weight = log1p(col("count") / col("files") / UNSEEN_TOKEN_PROBABILITY)
    # Decimal sums are order-independent, so identical content always gets the same prediction.
    model = broadcast_if_small(
        train_files.select("label", explode("tokens").alias("token"))
        .groupBy("label", "token")
        .count()
        .transform(lookup, label_counts, ["label"], "inner")
        .select("token", "label", token_weight.cast("decimal(8,6)").alias("evidence"))
    )
    file_window = Window.partitionBy("path")
    predictions = (
        files_to_predict.select("path", explode("tokens").alias("token"))
        .transform(lookup, model, ["token"], "inner")
        .groupBy("path", "label")
        .agg(F.sum("evidence").alias("score"))
        .withColumn("odds", exp(col("score") - F.max("score").over(file_window)))
        .groupBy("path")
        .agg(
            F.max(struct("score", "label"))["label"].alias("predicted_entity"),
            (1 / F.sum(col("odds").cast("decimal(14,12)")).cast("double")).alias(
                "confidence"
            ),
        )
    )
    return files_to_predict.select("path", "split", "actual_entity").join(
        predictions, "path", "left"
    )


def _tokenize_files(uploads: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return the current files that have a header, each with its distinct `tokens`.

    Every file has the token `any`, so even one that shares no other token gets a prediction.
    """
    line_patterns = array_distinct(csv.non_blank_lines(col("shaped")))
    tokens = concat(
        lit(["any"]),
        transform("columns", lambda name: concat(lit("column "), name)),
        transform(line_patterns, lambda pattern: concat(lit("line "), pattern)),
    )
    content_pattern = value_shape(replace("content", lit('"')))
    files = describe_files(
        filter_valid_paths(uploads).withColumn("shaped", content_pattern)
    ).select(
        "path",
        *UPLOAD_ORDER,
        *BACKUP_KEY,
        when(col("entity").isin(*entities), col("entity")).alias("actual_entity"),
        array_distinct(tokens).alias("tokens"),
    )
    return get_latest_uploads(files).filter(col("tokens").isNotNull())


def _assign_splits(files: DataFrame) -> DataFrame:
    is_labelled = col("actual_entity").isNotNull()
    latest_dates = (
        files.filter(is_labelled)
        .groupBy(TENANT_COLUMN)
        .agg(F.max(DATE_COLUMN).alias("test_day"))
    )
    return lookup(files, latest_dates, [TENANT_COLUMN]).withColumn(
        "split",
        when(~is_labelled, "unknown")
        .when(col(DATE_COLUMN) == col("test_day"), "test")
        .otherwise("train"),
    )


def misnamed_file_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the entity of each misnamed bronze file so that its backup can be recovered."""
    return classify_files(read_uploads(spark, data_dir), read_entities(spark, data_dir))
