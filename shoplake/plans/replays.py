"""Run the lake jobs end to end on the tables in a data directory.

Each function loads the tables into a sandbox lake, runs a job exactly as in production, and reads
the result back from storage. Use them to test a change against an export of real data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    input_file_name,
    lit,
    substring_index,
    when,
)

from shoplake.functions.keys import source_system
from shoplake.functions.paths import parse_bronze_path
from shoplake.functions.values import literal_array_map, coalesce_zero, quoted
from shoplake.layout import (
    BACKUP_KEY,
    CURATED_ENTITIES,
    DATE_COLUMN,
    GLOBAL_KEYS,
    GOLD_PARTITIONS,
    BUSINESS_KEY_COLUMNS,
    TENANT_COLUMN,
    EXPECTED_COLUMNS,
    Lake,
    primary_id_column,
)
from shoplake.operators.backups import cells, get_source_columns, count_rows_per_backup
from shoplake.operators.joins import union_with_label
from shoplake.operators.records import read_columns
from shoplake.operators.uploads import get_current_files
from shoplake.plans.customer_master import (
    MASTER_VALUE_COLUMNS,
    customer_master,
    to_master_updates,
)
from shoplake.plans.erasure import erase_tenants, build_tenant_inventory
from shoplake.plans.file_audit import read_file_audit
from shoplake.plans.gold import (
    publish_gold,
    register_gold,
    tenant_extract,
    with_global_keys,
)
from shoplake.plans.landing import land_inbox, read_landed, read_quarantine
from shoplake.plans.restore import export_backups, read_exported_members
from shoplake.plans.retention import expire_backups, list_silver_backups
from shoplake.plans.run_log import PipelineRun
from shoplake.plans.sandbox import (
    SANDBOX,
    is_database_available,
    create_sandbox_with_bronze,
    create_sandbox_inbox,
    create_sandbox_lake,
)
from shoplake.plans.silver import import_silver, load_silver, read_silver_zone
from shoplake.plans.snapshots import publish_snapshots
from shoplake.plans.stages import run_stages
from shoplake.plans.verification import compare_zones
from shoplake.scratch import ScratchFolder, materialize
from shoplake.session import job_settings, run_concurrently
from shoplake.sources.archives import Inbox
from shoplake.sources.bronze import restore_bronze
from shoplake.sources.catalog import (
    catalog_partitions,
    read_whole_table,
    scan_whole_table,
)
from shoplake.sources.partitioned import append_backups, list_backup_files
from shoplake.sources.tables import (
    read_archives,
    read_entities,
    read_silver,
    read_silver_tables,
    read_uploads,
)

EXTRACT_DAYS = 30
MASK_BITS = 32


def archive_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all archives into bronze without validation; return one row per landed file."""
    lake = _build_landed_lake(spark, data_dir, validate=False)
    landed = read_landed(spark, lake, validate=False)
    return landed.select("path", "archive_id", "size_bytes", "sha256")


def archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all valid archive members by tenant and date; return one row per landed file."""
    return (
        read_landed(spark, _build_landed_lake(spark, data_dir, validate=True))
        .withColumns(parse_bronze_path("path"))
        .select(
            "path",
            *BACKUP_KEY,
            "entity",
            "archive_id",
            "member",
            "size_bytes",
            "sha256",
        )
    )


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all archives and return the quarantined members and archives."""
    return read_quarantine(spark, _build_landed_lake(spark, data_dir, validate=True))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all known entities into silver; return completeness metrics for each stored backup."""
    lake = create_sandbox_with_bronze(spark, data_dir)
    with PipelineRun(spark, lake) as run:
        load_silver(run)
    return compute_backup_completeness(read_silver_zone(spark, lake))


def silver_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each backup with its own schema; return one row per column of the merged schemas."""
    lake = create_sandbox_with_bronze(spark, data_dir)
    with PipelineRun(spark, lake) as run:
        load_silver(run)
    cells_by_entity = {
        entity: cells(df, BACKUP_KEY)
        for entity, df in read_silver_zone(spark, lake).items()
    }
    has_values = col("filled_count") > 0
    return (
        union_with_label(cells_by_entity, "entity")
        .groupBy("entity", "column_name", TENANT_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled_count"),
            F.min(when(col("value").isNotNull(), col(DATE_COLUMN))).alias("first_date"),
        )
        .groupBy("entity", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("filled_count").alias("filled_count"),
            count_if(has_values).alias("tenant_count"),
            F.min("first_date").alias("first_date"),
        )
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated tables to the default gold database; return the keys of every gold row.

    Falls back to a sandbox database if a live lake has tables in the default one.
    """
    lake = create_sandbox_lake(spark)
    if is_database_available(spark, Lake.gold_database):
        lake = replace(lake, gold_database=Lake.gold_database)
    import_silver(spark, lake, read_silver_tables(spark, data_dir))
    run_stages(spark, lake, stages=["gold"])
    return _read_gold_keys(spark, lake)


def gold_added_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the entities that are not yet curated to gold; return the keys of every gold row."""
    new_entities = tuple(
        name
        for name, is_curated in read_entities(spark, data_dir).items()
        if not is_curated
    )
    lake = create_sandbox_with_bronze(
        spark, data_dir, entities=new_entities, curated=new_entities
    )
    run_stages(spark, lake, stages=["silver", "gold"])
    return _read_gold_keys(spark, lake)


def gold_partition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the gold directories in a new database; return one row per catalog partition."""
    lake = create_sandbox_lake(spark)

    def write_gold_partitions(table: str) -> None:
        df = with_global_keys(read_silver(spark, data_dir, table))
        append_backups(df, lake.gold(table), GOLD_PARTITIONS, gather=True)

    run_concurrently(spark, write_gold_partitions, lake.curated)
    with PipelineRun(spark, lake) as run:
        register_gold(run)
    catalog_names = {table: lake.gold_table(table) for table in lake.curated}
    partitions = union_with_label(
        {
            table: catalog_partitions(spark, name)
            for table, name in catalog_names.items()
        }
    )
    row_counts = (
        _read_catalog_rows(spark, lake, lake.gold_table, sources=())
        .groupBy("table_name", *GOLD_PARTITIONS)
        .agg(count("*").alias("row_count"))
    )
    partition_counts = partitions.join(
        row_counts, ["table_name", *GOLD_PARTITIONS], "left"
    )
    return partition_counts.withColumn("row_count", coalesce_zero("row_count"))


def gold_tenant_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bill items and extract the last 30 days for the tenant with the most rows."""
    bill_items = read_silver(spark, data_dir, "bill_items")
    lake = create_sandbox_lake(spark, curated=("bill_items",))
    with PipelineRun(spark, lake) as run:
        publish_gold(run, {"bill_items": bill_items})
    gold_df = spark.table(lake.gold_table("bill_items"))
    largest_tenant = (
        bill_items.groupBy(TENANT_COLUMN)
        .agg(count("*").alias("row_count"), F.max(DATE_COLUMN).alias(DATE_COLUMN))
        .orderBy(desc("row_count"), TENANT_COLUMN)
        .first()
    )
    if largest_tenant:
        start_date = largest_tenant[DATE_COLUMN] - timedelta(days=EXTRACT_DAYS - 1)
        gold_df = tenant_extract(
            gold_df,
            largest_tenant[TENANT_COLUMN],
            start_date,
            largest_tenant[DATE_COLUMN],
        )
    return gold_df.select(
        *GOLD_PARTITIONS,
        "global_bill_id",
        "global_product_id",
        *get_source_columns(bill_items),
    )


def gold_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, then the snapshots; return one row per snapshot partition."""
    lake = create_sandbox_lake(spark)
    with PipelineRun(spark, lake) as run:
        publish_gold(run, read_silver_tables(spark, data_dir))
        publish_snapshots(run)

    def get_key_and_column_count(table: str, df: DataFrame) -> list[Column]:
        key = col(f"global_{primary_id_column(table)}")
        return [key.alias("key"), lit(len(df.columns)).alias("column_count")]

    return (
        _read_catalog_rows(spark, lake, lake.snapshot_table, get_key_and_column_count)
        .groupBy("table_name", *GOLD_PARTITIONS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("key_count"),
            F.max("column_count").alias("column_count"),
        )
    )


def backup_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the archives; return one row per snapshot partition."""
    lake = create_sandbox_lake(spark, entities=tuple(read_entities(spark, data_dir)))
    run_stages(spark, lake, create_sandbox_inbox(spark, data_dir).uri)

    def get_keys_for_non_null_ids(_: str, df: DataFrame) -> list[Column]:
        return [
            when(
                _column_or_null(df, business_key).isNotNull(),
                _column_or_null(df, global_key),
            ).alias(global_key)
            for business_key, global_key in zip(BUSINESS_KEY_COLUMNS, GLOBAL_KEYS)
        ]

    return (
        _read_catalog_rows(spark, lake, lake.snapshot_table, get_keys_for_non_null_ids)
        .groupBy("table_name", *GOLD_PARTITIONS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("global_customer_id").alias("customer_keys"),
            count_distinct("global_bill_id").alias("bill_keys"),
            count_distinct("global_product_id").alias("product_keys"),
        )
    )


def lake_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into existing silver and republish; return the action taken per backup."""
    lake = create_sandbox_with_bronze(spark, data_dir, entities=CURATED_ENTITIES)
    silver_tables = read_silver_tables(spark, data_dir)
    import_silver(spark, lake, silver_tables)
    run_stages(spark, lake, stages=["silver", "gold", "snapshot"])

    join_keys = ["table_name", *GOLD_PARTITIONS]
    existing_counts = count_rows_per_backup(silver_tables).toDF(
        *join_keys, "rows_before"
    )
    loaded_counts = (
        read_file_audit(spark, lake)
        .filter(col("status") == "ok")
        .select("entity", *BACKUP_KEY, "record_count")
        .toDF(*join_keys, "rows_loaded")
    )
    action = (
        when(col("rows_loaded").isNull(), "kept")
        .when(col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        _read_catalog_rows(
            spark,
            lake,
            lake.snapshot_table,
            lambda table, df: [main_id_column(table, df)],
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("row_count"), count_distinct("id").alias("id_count"))
        .join(existing_counts, join_keys, "left")
        .join(loaded_counts, join_keys, "left")
        .select(*join_keys, action.alias("action"), "row_count", "id_count")
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded bills and refresh gold; report whether each partition was rewritten."""
    lake = _build_lake_with_stale_gold(spark, data_dir, published=["gold"])
    old_files = materialize(list_backup_files(spark, lake.gold("bills")))
    run_stages(spark, lake, stages=["gold"], incremental_gold=True)

    group_keys = ["table_name", *GOLD_PARTITIONS]
    file_name = substring_index(input_file_name(), "/", -1).alias("file_name")
    old_file_flags = old_files.select(
        "file_name", source_system(), DATE_COLUMN, lit(True).alias("is_old")
    )
    gold_df = scan_whole_table(spark, lake.gold_table("bills"))
    return (
        union_with_label({"bills": gold_df.select(*GOLD_PARTITIONS, file_name)})
        .groupBy(*group_keys, "file_name")
        .count()
        .join(old_file_flags, ["file_name", *GOLD_PARTITIONS], "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"), (count("is_old") == 0).alias("rewritten")
        )
    )


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bills, then load new uploads; report which backups are not yet published."""
    return compare_zones(
        spark, _build_lake_with_stale_gold(spark, data_dir, ["gold", "snapshot"])
    )


def customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer master from silver, upsert the uploaded records, and return it."""
    master = customer_master(spark, create_sandbox_lake(spark))
    master.merge(to_master_updates(read_silver(spark, data_dir, "customers"), "silver"))
    customer_files = get_current_files(read_uploads(spark, data_dir), ["customers"])
    uploaded_df = read_columns(
        customer_files, ["customer_id", *MASTER_VALUE_COLUMNS], BACKUP_KEY
    )
    master.merge(to_master_updates(uploaded_df, "bronze"))
    return master.read()


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old backups from a copy of silver; return each backup's row count before and after."""
    working_copy = ScratchFolder(spark, "lake")
    lake = Lake(working_copy.path, entities=CURATED_ENTITIES)
    import_silver(spark, lake, read_silver_tables(spark, data_dir))
    decisions = expire_backups(spark, working_copy, lake.entities)
    remaining = list_silver_backups(spark, lake)
    join_keys = ["table_name", *BACKUP_KEY]
    return decisions.join(
        remaining.toDF(*join_keys, "rows_after"), join_keys, "left"
    ).select(
        *join_keys,
        "decision",
        col("row_count").alias("rows_before"),
        coalesce_zero("rows_after").alias("rows_after"),
    )


def tenant_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase tenants whose number starts with 0 from a copy; return the inventory before and after."""
    working_copy = ScratchFolder(spark, SANDBOX)
    lake = create_sandbox_lake(spark, working_copy)
    Inbox(spark, lake.inbox).deliver(read_archives(spark, data_dir))
    restore_bronze(read_uploads(spark, data_dir), lake)
    import_silver(spark, lake, read_silver_tables(spark, data_dir))
    run_stages(spark, lake, stages=["gold", "snapshot"])

    before_df = materialize(build_tenant_inventory(spark, lake))
    should_erase = col(TENANT_COLUMN).startswith("0")
    erase_tenants(working_copy, lake, before_df.filter(should_erase))
    after_df = build_tenant_inventory(spark, lake).withColumnRenamed(
        "items", "items_after"
    )
    return before_df.join(after_df, ["store", TENANT_COLUMN], "left").select(
        "store",
        TENANT_COLUMN,
        should_erase.alias("erased"),
        col("items").alias("items_before"),
        coalesce_zero("items_after").alias("items_after"),
    )


def shop_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each shop's latest backups as a ZIP and read it back; return one row per member."""
    export_dir = ScratchFolder(spark, "export").path
    export_backups(
        spark, read_silver_tables(spark, data_dir, list(EXPECTED_COLUMNS)), export_dir
    )
    return read_exported_members(spark, export_dir)


def compute_backup_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each silver backup's row count, value count, total value length and populated columns.

    Each row is reduced to a bitmap of its non-null columns, so one aggregation covers all tables.
    """
    columns_by_entity = {
        entity: sorted(get_source_columns(df)) for entity, df in tables.items()
    }
    mask_offsets = range(0, max(map(len, columns_by_entity.values())) + 1, MASK_BITS)

    def build_bitmaps(entity: str) -> DataFrame:
        quoted_columns = [quoted(name) for name in columns_by_entity[entity]]
        bit_exprs = [
            f"nvl2({column}, {1 << i % MASK_BITS}L, 0L)"
            for i, column in enumerate(quoted_columns)
        ]
        mask_exprs = [
            " | ".join(["0L", *bit_exprs[offset : offset + MASK_BITS]])
            for offset in mask_offsets
        ]
        return tables[entity].selectExpr(
            *BACKUP_KEY,
            "retailer_id",
            f"length(concat_ws('', array({', '.join(quoted_columns)}))) AS chars",
            *(
                f"{mask} AS mask_{offset}"
                for offset, mask in zip(mask_offsets, mask_exprs)
            ),
        )

    def is_populated(_: Column, index: Column) -> Column:
        return (
            bit_get(col("masks")[(index / MASK_BITS).cast("int")], index % MASK_BITS)
            == 1
        )

    with job_settings(next(iter(tables.values())).sparkSession):
        bitmaps_df = union_with_label(
            {entity: build_bitmaps(entity) for entity in tables}, "entity"
        )
    mask_columns = [f"mask_{offset}" for offset in mask_offsets]
    populated_columns = F.filter(
        literal_array_map(columns_by_entity)[col("entity")], is_populated
    )
    return (
        bitmaps_df.groupBy("entity", *BACKUP_KEY, "retailer_id")
        .agg(
            count("*").alias("row_count"),
            F.sum(sum(map(bit_count, mask_columns))).alias("value_count"),
            F.sum("chars").alias("value_chars"),
            array(*map(bit_or, mask_columns)).alias("masks"),
        )
        .withColumn("filled_columns", array_join(populated_columns, ","))
        .drop("masks")
    )


def main_id_column(table: str, df: DataFrame) -> Column:
    """Return the table's primary ID aliased as `id`, or null if no source file had that column."""
    return _column_or_null(df, primary_id_column(table)).alias("id")


def _column_or_null(df: DataFrame, column_name: str) -> Column:
    return col(column_name) if column_name in df.columns else lit(None).cast("string")


def _build_landed_lake(spark: SparkSession, data_dir: str, validate: bool) -> Lake:
    lake = create_sandbox_lake(spark)
    with PipelineRun(spark, lake) as run:
        land_inbox(run, create_sandbox_inbox(spark, data_dir), validate)
    return lake


def _build_lake_with_stale_gold(
    spark: SparkSession, data_dir: str, published: Sequence[str]
) -> Lake:
    """Build a lake in which the uploaded bills are loaded into silver after the `published` stages."""
    lake = create_sandbox_with_bronze(
        spark, data_dir, entities=["bills"], curated=("bills",)
    )
    import_silver(spark, lake, read_silver_tables(spark, data_dir, lake.curated))
    run_stages(spark, lake, stages=published)
    run_stages(spark, lake, stages=["silver"])
    return lake


def _read_gold_keys(spark: SparkSession, lake: Lake) -> DataFrame:
    def get_key_columns(_: str, df: DataFrame) -> list[Column]:
        return [_column_or_null(df, key).alias(key) for key in GLOBAL_KEYS]

    return _read_catalog_rows(
        spark, lake, lake.gold_table, get_key_columns, GLOBAL_KEYS
    )


def _read_catalog_rows(
    spark: SparkSession,
    lake: Lake,
    get_catalog_name: Callable[[str], str],
    derive_columns: Callable[[str, DataFrame], Sequence[Column]] = lambda *_: (),
    sources: Sequence[str] = (*BUSINESS_KEY_COLUMNS, *GLOBAL_KEYS),
) -> DataFrame:
    """Union all curated tables, selecting the table name, partition columns and derived columns.

    `derive_columns` may only reference the stored columns in `sources`; no others are read.
    """

    def read_table(table: str) -> DataFrame:
        catalog_name = get_catalog_name(table)
        derived_columns = derive_columns(table, spark.table(catalog_name))
        return read_whole_table(spark, catalog_name, sources).select(
            *GOLD_PARTITIONS, *derived_columns
        )

    return union_with_label(
        dict(zip(lake.curated, run_concurrently(spark, read_table, lake.curated)))
    )
