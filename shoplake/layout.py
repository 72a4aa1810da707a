"""Data lake layout: entities, key columns, zone paths and catalog names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# The CSV files expected in a shop's backup.
ENTITIES = (
    "bills",
    "bill_items",
    "categories",
    "customers",
    "shop_profile",
    "license",
    "messages",
    "news",
    "products",
    "receipt",
    "stock",
    "suppliers",
    "udhari_records",
    "user_sessions",
)
# The entities that are published to gold and as snapshots.
CURATED_ENTITIES = ("customers", "bill_items", "bills", "products")
# The tenant-local ids that get a tenant-scoped `global_` key in gold.
BUSINESS_KEY_COLUMNS = ("customer_id", "bill_id", "product_id")
GLOBAL_KEYS = tuple(f"global_{name}" for name in BUSINESS_KEY_COLUMNS)

# The entities whose text fields contain quoted line breaks.
FREE_TEXT_ENTITIES = ("messages", "news")

# The non-key columns of bills and customers.
BILL_VALUE_COLUMNS = (
    "customer_id",
    "bill_date",
    "total",
    "paid",
    "payment_mode",
    "status",
    "note",
)
CUSTOMER_VALUE_COLUMNS = (
    "name",
    "src_mobile_number",
    "alt_mobile",
    "village",
    "address",
    "balance",
    "segment",
)
# The silver columns that reports and analyses depend on. The load jobs do not require them.
EXPECTED_COLUMNS = {
    "bill_items": (
        "bill_id",
        "product_id",
        "line_no",
        "qty",
        "rate",
        "discount",
        "amount",
        "batch_no",
    ),
    "bills": ("bill_id", *BILL_VALUE_COLUMNS),
    "categories": ("category_id", "name", "parent_id"),
    "customers": ("customer_id", *CUSTOMER_VALUE_COLUMNS),
    "products": (
        "product_id",
        "name",
        "category_id",
        "unit",
        "price",
        "tax_rate",
        "description",
    ),
    "udhari_records": (
        "record_id",
        "customer_id",
        "bill_id",
        "kind",
        "amount",
        "record_date",
        "remark",
    ),
}

# The columns that identify a record within one backup.
RECORD_KEYS = {
    "bills": ("bill_id",),
    "bill_items": ("bill_id", "line_no"),
    "categories": ("category_id",),
    "customers": ("customer_id",),
    "shop_profile": ("shop_name",),
    "license": ("license_id",),
    "messages": ("message_id",),
    "news": ("news_id",),
    "products": ("product_id",),
    "receipt": ("receipt_id",),
    "stock": ("product_id", "batch_no"),
    "suppliers": ("supplier_id",),
    "udhari_records": ("record_id",),
    "user_sessions": ("session_id",),
}

# A tenant is a shop, identified by its phone number. Always a string: 0987 and 987 are distinct.
TENANT_COLUMN = "mobile_number"
DATE_COLUMN = "entry_date"
# A backup is a full dump of one entity for one tenant and date.
BACKUP_KEY = (TENANT_COLUMN, DATE_COLUMN)
FILE_KEY = ("entity", *BACKUP_KEY)
SILVER_METADATA_COLUMNS = ("retailer_id", DATE_COLUMN, TENANT_COLUMN)
# The name of the tenant column in gold and downstream tables.
SOURCE_SYSTEM = "source_system"
GOLD_PARTITIONS = (SOURCE_SYSTEM, DATE_COLUMN)
# A CSV column with the same name as the tenant partition column holds someone else's phone
# number, so it is renamed to avoid a collision.
RENAMED_TENANT_COLUMN = f"src_{TENANT_COLUMN}"

BRONZE_PREFIX = "bronze"
RAW_PREFIX = f"{BRONZE_PREFIX}/raw"
SESSION_CATALOG = "spark_catalog"


def primary_id_column(entity: str) -> str:
    """Return the id column used to count and look up an entity's rows."""
    return RECORD_KEYS[entity][0]


@dataclass(frozen=True)
class Lake:
    """Configuration for a data lake.

    Attributes:
        root: Folder or URI that contains all zones; must be accessible from every executor.
        entities: Entities that are loaded into silver.
        curated: Entities that are published to gold and as snapshots.
        multiline_entities: Entities whose quoted fields may contain line breaks.
        archive_folder: Folder for incoming ZIP files; defaults to `root/inbox`.
        gold_database: Database of the gold tables in the session catalog.
        snapshot_catalog: An Iceberg catalog, or the session catalog for Parquet snapshots.
        snapshot_database: Database that exposes the snapshots to readers.
        snapshot_warehouse: Location of the snapshot files; defaults to `root/iceberg`.
        catalog_options: Iceberg catalog options, such as `catalog-impl` and `io-impl`.
        snapshot_catalog_is_default: Whether readers can omit the catalog from snapshot names.
        kept_snapshot_versions: Number of versions to retain for each Parquet snapshot.
        parallel_tables: Number of tables that a stage processes concurrently.
        files_per_wave: Approximate number of new bronze files per batch of a silver load.
        tenants_per_write: Number of tenants scanned per batch when rebuilding gold.
        whole_file_bytes: Size above which a CSV file is split across multiple tasks.
    """

    root: str
    entities: tuple[str, ...] = ENTITIES
    curated: tuple[str, ...] = CURATED_ENTITIES
    multiline_entities: tuple[str, ...] = ()
    archive_folder: str | None = None
    gold_database: str = "silver_cleaned_db"
    snapshot_catalog: str = SESSION_CATALOG
    snapshot_database: str = "retail_iceberg"
    snapshot_warehouse: str | None = None
    catalog_options: Mapping[str, str] = field(default_factory=dict)
    snapshot_catalog_is_default: bool = False
    kept_snapshot_versions: int = 7
    parallel_tables: int = 8
    files_per_wave: int = 500_000
    tenants_per_write: int = 2_000
    whole_file_bytes: int = 32 << 20

    def path(self, *segments: str) -> str:
        return "/".join((self.root.rstrip("/"), *segments))

    def silver(self, entity: str) -> str:
        return self.path("silver", entity)

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def report(self, name: str) -> str:
        return self.path("reports", name)

    def log(self, name: str) -> str:
        return self.path("logs", name)

    def checkpoint(self, stream_name: str) -> str:
        return self.path("logs", "streams", stream_name)

    @property
    def inbox(self) -> str:
        return self.archive_folder or self.path("inbox")

    @property
    def uses_iceberg(self) -> bool:
        return self.snapshot_catalog != SESSION_CATALOG

    @property
    def warehouse(self) -> str:
        return self.snapshot_warehouse or self.path("iceberg")

    @property
    def gold_namespace(self) -> str:
        return f"{SESSION_CATALOG}.{self.gold_database}"

    @property
    def snapshot_namespace(self) -> str:
        return f"{self.snapshot_catalog}.{self.snapshot_database}"

    def gold_table(self, table: str) -> str:
        return f"{self.gold_namespace}.{table}"

    def snapshot_table(self, table: str) -> str:
        return f"{self.snapshot_namespace}.{table}"
