"""Reports on the contents of bronze CSV files: records, headers and malformed lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    lag,
    lit,
    min_by,
    nullif,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoplake.layout import (
    BACKUP_KEY,
    DATE_COLUMN,
    FILE_KEY,
    FREE_TEXT_ENTITIES,
    RENAMED_TENANT_COLUMN,
    TENANT_COLUMN,
    EXPECTED_COLUMNS,
    primary_id_column,
)
from shoplake.operators.joins import lookup
from shoplake.operators.records import (
    validate_records,
    explode_csv_lines,
    describe_files,
    field_positions,
    named_fields,
    read_columns,
)
from shoplake.operators.uploads import (
    get_current_files,
    get_latest_uploads,
    filter_valid_paths,
)
from shoplake.plans.sandbox import create_sandbox_with_bronze, create_sandbox_lake
from shoplake.sources.bronze import BronzeReader
from shoplake.sources.partitioned import overwrite_table
from shoplake.sources.tables import read_entities, read_uploads


def scan_bills(reader: BronzeReader) -> DataFrame:
    """Read all tenants' bills as string columns, tagged with tenant and backup date."""
    columns = [*EXPECTED_COLUMNS["bills"], "counter"]
    records_df = reader.records(positions=field_positions(columns)).filter(
        col("entity") == "bills"
    )
    return records_df.select(
        col(TENANT_COLUMN).alias("retailer_id"), DATE_COLUMN, *named_fields(columns)
    )


def scan_customers(reader: BronzeReader) -> DataFrame:
    """Read all tenants' customers into the expected schema, with extra columns as `name=value` pairs."""
    output_names = EXPECTED_COLUMNS["customers"]
    source_names = [
        TENANT_COLUMN if name == RENAMED_TENANT_COLUMN else name
        for name in output_names
    ]
    indexed_columns = transform(
        "columns",
        lambda name, position: struct(name.alias("name"), position.alias("position")),
    )
    extra_columns = sort_array(
        F.filter(indexed_columns, lambda column: ~column["name"].isin(source_names))
    )

    def format_key_value(column: Column) -> Column:
        value = get("fields", column["position"])
        return when(value != "", concat(column["name"], lit("="), value))

    other_values = nullif(
        array_join(transform("others", format_key_value), "|"), lit("")
    )
    return (
        reader.records(positions=field_positions(source_names), others=extra_columns)
        .filter(col("entity") == "customers")
        .select(
            *BACKUP_KEY, *named_fields(output_names), other_values.alias("other_values")
        )
    )


def scan_free_text(uploads_df: DataFrame) -> DataFrame:
    """Read messages and news, preserving line breaks inside quoted fields."""
    files_df = get_current_files(uploads_df, FREE_TEXT_ENTITIES)
    id_columns = {entity: primary_id_column(entity) for entity in FREE_TEXT_ENTITIES}
    id_exprs = [
        when(col("entity") == entity, col(name)) for entity, name in id_columns.items()
    ]
    return read_columns(
        files_df, [*id_columns.values(), "text"], FILE_KEY, FREE_TEXT_ENTITIES
    ).select(
        *FILE_KEY,
        coalesce(*id_exprs).alias("record_id"),
        "text",
        (regexp_count("text", lit("\n")) + 1).alias("line_count"),
    )


def find_ragged_lines(uploads_df: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return lines that the silver load would pad or truncate, and repeated headers it would load as data."""
    lines_df = validate_records(
        explode_csv_lines(get_current_files(uploads_df, entities))
    ).select(
        "path",
        "line_no",
        "reason",
        size("columns").alias("expected_fields"),
        size("fields").alias("found_fields"),
        "line",
    )
    return lines_df.filter(col("reason").isNotNull())


def get_current_headers(uploads_df: DataFrame, entities: Collection[str]) -> DataFrame:
    """Return the `columns` and `record_count` of each current bronze file that has a header."""
    files_df = get_latest_uploads(
        describe_files(filter_valid_paths(uploads_df, entities))
    )
    return files_df.filter(col("columns").isNotNull())


def summarize_header_layouts(headers_df: DataFrame) -> DataFrame:
    """Return each entity's distinct header layouts with usage counts, flagging the most common."""
    layouts_df = headers_df.groupBy(
        "entity", array_join("columns", ",").alias("shape")
    ).agg(
        count("*").alias("file_count"),
        count_distinct(TENANT_COLUMN).alias("tenant_count"),
        F.sum("record_count").alias("record_count"),
        F.min(DATE_COLUMN).alias("first_date"),
        F.max(DATE_COLUMN).alias("last_date"),
    )
    frequency_order = struct(-col("file_count"), "shape")
    most_common_df = layouts_df.groupBy("entity").agg(
        min_by("shape", frequency_order).alias("commonest")
    )
    return (
        lookup(layouts_df, most_common_df, ["entity"])
        .withColumn("is_most_common", col("shape") == col("commonest"))
        .drop("commonest")
    )


def detect_schema_drift(headers_df: DataFrame) -> DataFrame:
    """Return files whose columns differ from the previous file for the same tenant and entity."""
    date_window = Window.partitionBy(TENANT_COLUMN, "entity").orderBy(DATE_COLUMN)

    def format_difference(left: str, right: str) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    is_reordered = array_intersect("columns", "before") != array_intersect(
        "before", "columns"
    )
    return (
        headers_df.withColumns(
            {
                "before": lag("columns").over(date_window),
                "previous_date": lag(DATE_COLUMN).over(date_window),
            }
        )
        .filter(col("columns") != col("before"))
        .select(
            TENANT_COLUMN,
            "entity",
            DATE_COLUMN,
            "previous_date",
            format_difference("columns", "before").alias("added"),
            format_difference("before", "columns").alias("removed"),
            is_reordered.alias("reordered"),
        )
    )


def bills_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all bills files from a sandbox bronze directory."""
    return scan_bills(
        BronzeReader(spark, create_sandbox_with_bronze(spark, data_dir, ["bills"]))
    )


def customers_header_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customers files from a sandbox bronze directory and union them by column name."""
    return scan_customers(
        BronzeReader(spark, create_sandbox_with_bronze(spark, data_dir, ["customers"]))
    )


def free_text_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full multiline text of messages and news."""
    return scan_free_text(read_uploads(spark, data_dir))


def ragged_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malformed lines to a quarantine table and return it."""
    malformed_df = find_ragged_lines(
        read_uploads(spark, data_dir), read_entities(spark, data_dir)
    )
    return overwrite_table(
        malformed_df, create_sandbox_lake(spark).report("quarantined_lines")
    )


def header_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV header layouts in use for each entity."""
    uploads_df = read_uploads(spark, data_dir)
    entities = read_entities(spark, data_dir)
    return summarize_header_layouts(get_current_headers(uploads_df, entities))


def schema_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added, removed or reordered in a tenant's files."""
    uploads_df = read_uploads(spark, data_dir)
    entities = read_entities(spark, data_dir)
    return detect_schema_drift(get_current_headers(uploads_df, entities))
