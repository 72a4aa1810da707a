"""A small export of edge cases: nulls, duplicates, ties, orphan records and corrupt files.

All data, including the names, phone numbers and file corruption, is synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shoplake.layout import CURATED_ENTITIES, ENTITIES, EXPECTED_COLUMNS
from tests.support.builders import at, bronze_path, build_zip

TEXT = pa.string()
ID = pa.int64()
TIME = pa.timestamp("us", "UTC")
METADATA_COLUMNS = {
    "retailer_id": TEXT,
    "entry_date": pa.date32(),
    "mobile_number": TEXT,
}
SCHEMAS = {
    "backup_archives": {
        "archive_id": ID,
        "archive_name": TEXT,
        "received_at": TIME,
        "content": pa.binary(),
    },
    "bronze_uploads": {
        "upload_id": ID,
        "path": TEXT,
        "uploaded_at": TIME,
        "content": TEXT,
    },
    "lake_entities": {"entity": TEXT, "curated": pa.bool_()},
    **{
        f"silver_{name}": dict.fromkeys(columns, TEXT) | METADATA_COLUMNS
        for name, columns in EXPECTED_COLUMNS.items()
    },
}

LONG_TENANT_ID = "12345678901234567890"
BACKUP_DAYS = {
    "0987": ["2025-05-30", "2025-05-31", "2025-06-30", "2025-07-01", "2025-07-20"],
    "987": ["2025-06-15", "2025-07-06"],
    LONG_TENANT_ID: ["2025-07-05"],
    "0": ["2025-07-01"],
    "00": ["2025-05-01"],
}
# Omit these backups so that a tenant's latest backup date differs between tables.
MISSING_BACKUPS = {
    ("bills", "987", "2025-07-06"),
    ("bill_items", "0987", "2025-07-20"),
    ("customers", "0", "2025-07-01"),
    ("products", "0987", "2025-06-30"),
    ("products", LONG_TENANT_ID, "2025-07-05"),
}

IDS = [
    None,
    "",
    "1",
    "1",
    "2",
    "2",
    "3",
    "3",
    "01",
    "1 ",
    "a_b",
    "\uff5e",
    "\U0001d4b3",
]
VALID_NUMBERS = [None, "40", "40.00", " 12.5 ", "80", "-3", "0", "999999999.99"] * 2
INVALID_NUMBERS = [
    "1e3",
    "N/A",
    "1,250.00",
    "1234567890",
    "5\n",
    "\t5",
    "+5",
    "1.234",
    "४०",
]
VALID_DATES = [
    "2025-06-20",
    "19/06/2025",
    " 2025-04-21 ",
    "20/04/2025",
    "2025-07-19",
    "2025-08-01",
] * 2
INVALID_DATES = [
    None,
    "2025-02-30",
    "1899-12-31",
    "2025-6-1",
    "06/19/2025",
    "2025-06-01 10:00",
]
NAMES = [
    None,
    " ",
    "Urea 5 kg",
    "UREA  5 KG ",
    "ure 5 kg",
    "urea 6 kg",
    "बीज",
    "बिज",
    "É",
    "é",
]
PHONES = [
    None,
    "0000000000",
    "12345",
    "5100000001",
    "+00-5100000001",
    "5100000002",
    "5100000003",
]
VALUES_BY_COLUMN = {
    "status": [None, "paid", "paid", "cancelled", "Cancelled"],
    "kind": ["credit", "credit", " CREDIT ", "payment", "Payment", "refund", None],
    "name": NAMES,
    "src_mobile_number": PHONES,
    "alt_mobile": [None] * 20 + PHONES,
    "parent_id": [None, None, "gone", *IDS],
    "bill_date": VALID_DATES + INVALID_DATES,
    "record_date": VALID_DATES + INVALID_DATES,
    **dict.fromkeys(
        ["total", "paid", "qty", "rate", "amount", "price"],
        VALID_NUMBERS + INVALID_NUMBERS,
    ),
}

BILLS_CSV = "bill_id,customer_id,total\n1,7,40\n2,,12.5\n2,,12.5\n"
EDGE_CASE_BILLS_CSV = (
    '\ufeff\r\n \t\r\n"Total",Bill_ID,note,counter\r\n'
    '1,01,"a, b",x\r2,1 ,"say \\"hi\\" \\\\",\n3,,"a ""b"" c",""\n\n'
    '"Total",Bill_ID,note,counter\n,,,\n#4\n5,5,x,y,surplus\n6,6,"never closed, at all'
)
MESSAGES_CSV = 'message_id,text,status\n1,"two\r\n\r\nparts, one",sent\n\n2,,sent\n3,"never\nclosed\n'
STOCK_CSV = (
    "expiry_date,product_id,qty\n2025-07-01,1,2\n01/07/2025,1,2.0\n2025-07-02,1,5\n"
    "2025-09-30,2,1\n2025-10-01,3,1\n2025-07-01,4,-1\n2025-07-01,,1\nsoon,5,1\n"
)
UPLOADS = [
    (bronze_path("0987", "2025-07-01", "bills"), 0, BILLS_CSV),
    (bronze_path("0987", "2025-07-02", "bills"), 30, BILLS_CSV),
    (bronze_path("0987", "2025-07-03", "bills"), 60, "bill_id\n9\n"),
    (bronze_path("0987", "2025-07-03", "bills"), 60, EDGE_CASE_BILLS_CSV),
    (bronze_path("0987", "2025-07-20", "bills"), -90, BILLS_CSV),
    (bronze_path("0987", "2025-07-20", "bills"), 90.001, ""),
    (bronze_path("987", "2025-07-02", "bills"), 5, "bill_id,only_in_a_header\n"),
    (bronze_path("987", "2025-07-02", "Bills"), 5, BILLS_CSV),
    (
        bronze_path("0987", "2025-07-01", "bill_items"),
        1,
        "product_id,bill_id\n1,1\n,1\n",
    ),
    (bronze_path("0987", "2025-07-01", "products"), 2, "name,maker\nUrea,बीज\n"),
    (
        bronze_path("0987", "2025-07-01", "customers"),
        3,
        "customer_id,mobile_number,name\n1,51,A\n",
    ),
    (
        bronze_path("987", "2025-06-15", "customers"),
        4,
        "NAME,customer_id,a.b,,x`y\nB,1,c,d,e\nC\n",
    ),
    (
        bronze_path(LONG_TENANT_ID, "2025-07-02", "customers"),
        6,
        "village,village, name\nP,Q,R\n",
    ),
    (bronze_path("0", "2025-07-01", "customers"), 7, "\ufeff \n\t\n"),
    (bronze_path("0", "2025-07-01", "messages"), 8, MESSAGES_CSV),
    (
        bronze_path("0", "2025-07-01", "news"),
        9,
        'text,news_id\n"a\\"\nb",#1\n5" pipe,2\n',
    ),
    (
        bronze_path("0", "2025-07-01", "stock"),
        10,
        "product_id,entry_date\n1,2020-01-01\n",
    ),
    (bronze_path("987", "2025-06-15", "stock"), 11, "qty\n3\n"),
    (bronze_path("987", "2025-07-02", "stock"), 11, STOCK_CSV),
    (bronze_path("987", "2025-07-03", "stock"), 11, ""),
    (bronze_path("0", "2025-07-01", "license"), 12, "retailer_id\nR1\n"),
    (bronze_path("5", "2025-07-01", "export 1"), 13, "customer_id,name\n1,A\n"),
    (bronze_path("x5", "2025-07-01", "bills"), 14, BILLS_CSV),
    (bronze_path("", "2025-07-01", "bills"), 15, BILLS_CSV),
    (bronze_path("5", "2025-02-30", "bills"), 16, BILLS_CSV),
    (bronze_path("5", "2025-7-1", "bills"), 17, BILLS_CSV),
    (bronze_path("5", "2025-07-01", "old/bills"), 18, BILLS_CSV),
    (bronze_path("5", "2025-07-01", "bills") + ".part", 19, BILLS_CSV),
    (bronze_path("5", "2025-07-01", "bills") + "\n", 20, BILLS_CSV),
    ("bronze/raw/mobile_number=5", 21, BILLS_CSV),
    ("bronze/../escaped.csv", 22, BILLS_CSV),
    ("bronze/raw/_spark_metadata/0", 23, BILLS_CSV),
    ("bronze/_overflow", 24, BILLS_CSV),
    (bronze_path("a:b", "2025-07-01", "50% [1]"), 25, BILLS_CSV),
    ("notes.txt", 400, "not a backup"),
]

FIRST_ARCHIVE = build_zip(
    [
        ("0987/", ""),
        ("0987/11022025/bills.csv", "bill_id\nreplaced within the archive\n"),
        ("./0987//11022025/bills.csv", BILLS_CSV),
        ("0987/1122025/bills.csv", EDGE_CASE_BILLS_CSV),
        ("987/ 172025/customers.csv", b"customer_id,name\n1,\xff\xfe\n,B\n"),
        ("987/01072025/products.csv", "product_id\n1\n"),
        ("../../987/01072025/Bills.csv", BILLS_CSV),
        ("987/3122025/bills.csv", BILLS_CSV),
        ("987/01010000/bills.csv", BILLS_CSV),
        ("987/01072025/bills.CSV", BILLS_CSV),
        ("987/01072025/old/bills.csv", BILLS_CSV),
        ("९८७/01072025/bills.csv", BILLS_CSV),
        ("987", "a file that is named like a folder"),
        ("inner.zip", build_zip({"1/01072025/bills.csv": BILLS_CSV})),
    ]
)
ARCHIVES = [
    (0, FIRST_ARCHIVE),
    (-5, FIRST_ARCHIVE),
    (
        0,
        build_zip(
            {
                "987/172025/products.csv": "",
                f"{LONG_TENANT_ID}/29022024/bill_items.csv": BILLS_CSV,
            }
        ),
    ),
    (9, FIRST_ARCHIVE.replace(b"product_id\n1", b"product_id\n2")),
    (9, FIRST_ARCHIVE[:-30]),
    (9, b"<html>Bad gateway</html>"),
    (9, b""),
    (9, b""),
    (9, build_zip({"only/a/folder/": ""})),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    return {
        "backup_archives": [
            (n, "a.zip", at(t), data) for n, (t, data) in enumerate(ARCHIVES)
        ],
        "bronze_uploads": [
            (n, path, at(t), text) for n, (path, t, text) in enumerate(UPLOADS)
        ],
        **{
            f"silver_{entity}": _generate_silver_rows(entity, rng)
            for entity in EXPECTED_COLUMNS
        },
    }


def _generate_silver_rows(entity: str, rng: Random) -> list[tuple]:
    """Generate random rows, most of which recur across backups and near-identical tenant IDs."""

    def sample_value(column: str) -> str | None:
        return rng.choice(
            VALUES_BY_COLUMN.get(column, IDS if column.endswith("_id") else [None, "x"])
        )

    row_pool = [tuple(map(sample_value, EXPECTED_COLUMNS[entity])) for _ in range(60)]
    rows = []
    for tenant, days in BACKUP_DAYS.items():
        for day in days:
            if (entity, tenant, day) not in MISSING_BACKUPS:
                row_count = rng.choice([5, 50, 60, 60, 70])
                metadata = (tenant, date.fromisoformat(day), tenant)
                rows += [
                    (*values, *metadata)
                    for values in rng.choices(row_pool, k=row_count)
                ]
    return rows


def write_export(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as Parquet with the default entities. Omitted tables are written empty."""
    tables = {
        "lake_entities": [(name, name in CURATED_ENTITIES) for name in ENTITIES],
        **tables,
    }
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)
