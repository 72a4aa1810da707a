"""The lake's terms as DuckDB SQL fragments.

The `*_sql` modules use them to state each query's result a second time, plainly and without
regard to scale. The tests compare the two. Fragments for tables are parenthesised subqueries.
"""

from __future__ import annotations

from collections.abc import Iterable

from shoplake.layout import CURATED_ENTITIES, EXPECTED_COLUMNS, primary_id_column

SILVER_COLUMNS = {
    table: ", ".join(columns) for table, columns in EXPECTED_COLUMNS.items()
}
IS_KNOWN_ENTITY = "entity IN (SELECT entity FROM lake_entities)"
IS_CURATED_ENTITY = f"entity IN {CURATED_ENTITIES}"
UTC_DAY = "make_timestamp(epoch_us(uploaded_at))::DATE"


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *-?[0-9]{{1,9}}(\.[0-9]{{1,2}})? *')
        THEN TRY_CAST({text} AS DECIMAL(20, 2)) END"""


def day(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *(19|20)\d\d-\d\d-\d\d *')
            THEN try_strptime(trim({text}), '%Y-%m-%d')::DATE
        WHEN regexp_full_match({text}, ' *\d\d/\d\d/(19|20)\d\d *')
            THEN try_strptime(trim({text}), '%d/%m/%Y')::DATE END"""


def key(id_column: str, tenant: str = "mobile_number") -> str:
    return f"concat_ws('_', {tenant}, {id_column})"


def lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def union(selects: Iterable[str]) -> str:
    return "(" + " UNION ALL BY NAME ".join(f"({select})" for select in selects) + ")"


def silver(tables: Iterable[str] = CURATED_ENTITIES) -> str:
    """The rows of several silver tables, with their `table_name` and their main `id`."""
    return union(
        f"SELECT '{table}' AS table_name, {primary_id_column(table)} AS id, * FROM silver_{table}"
        for table in tables
    )


def latest_backup(table: str) -> str:
    return f"""(SELECT * FROM silver_{table}
        QUALIFY entry_date = max(entry_date) OVER (PARTITION BY mobile_number))"""


def order_by_columns_desc(table: str) -> str:
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in SILVER_COLUMNS[table].split(", ")
    )


def current(table: str) -> str:
    """The greatest row of each id in each tenant's latest backup."""
    return f"""(SELECT * FROM {latest_backup(table)} WHERE {primary_id_column(table)} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY mobile_number, {primary_id_column(table)} ORDER BY {order_by_columns_desc(table)}) = 1)"""


def latest(uploads: str) -> str:
    return f"""(SELECT * FROM {uploads} QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""


def fields(line: str) -> str:
    """A CSV line's values, with null for the empty ones."""
    return rf"""list_transform(
        regexp_extract_all(',' || {line}, '(?s),("(?:[^"\\]|\\.|"")*"?[^,]*|[^,]*)', 1),
        lambda raw: nullif(CASE
            WHEN regexp_full_match(raw, '(?s)"([^"\\]|\\.)*"')
                THEN regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g')
            WHEN regexp_full_match(raw, '(?s)"([^"\\]|\\.)*\\?')
                THEN regexp_replace(raw[2:], '\\(["\\])', '\1', 'g')
            ELSE raw END, ''))"""


def value(name: str) -> str:
    """The field of a record that stands under the column `name`."""
    return f"fields[list_position(names, '{name}')]"


def with_csv_metadata(files: str, multiline: bool = False) -> str:
    """Files with their `lines`, `header`, column `names` and `record_count`."""
    text = r"regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g')"
    field = r'(?:"(?:[^"\\]|\\.|"")*"?)?[^,\n]*'
    whole_records = (
        rf"regexp_extract_all(chr(10) || {text}, '(?s)\n({field}(?:,{field})*)', 1)"
    )
    lines = whole_records if multiline else f"string_split({text}, chr(10))"
    return rf"""(
        WITH split AS (SELECT * EXCLUDE (content), {lines} AS lines FROM {files}),
        kept AS (
            SELECT *, list_filter(lines, lambda l: regexp_matches(l, '[^ \t]')) AS filled
            FROM split),
        headed AS (SELECT *, {fields(lower("filled[1]"))} AS titles FROM kept)
        SELECT * EXCLUDE (filled, titles), filled[1] AS header,
            greatest(len(filled) - 1, 0) AS record_count,
            list_transform(titles, lambda title, place: CASE
                WHEN title IS NULL THEN '_c' || (place - 1)
                WHEN len(list_filter(titles, lambda t: t = title)) > 1 THEN title || (place - 1)
                ELSE title END) AS names
        FROM headed)"""


def records(described_files: str) -> str:
    """One row per record, with its `line_no`, `line` and `fields`."""
    return rf"""(
        SELECT *, {fields("line")} AS fields
        FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no,
                  unnest(lines) AS line
              FROM {described_files})
        WHERE regexp_matches(line, '[^ \t]')
        QUALIFY line_no > min(line_no) OVER (PARTITION BY upload_id))"""


def unpivot_silver_cells(described_files: str) -> str:
    """One row per `column_name` and `value` of each record; both are null under a tag's name."""
    return f"""(
        SELECT * EXCLUDE (title, field),
            CASE WHEN title = 'mobile_number' THEN 'src_mobile_number'
                 WHEN title NOT IN ('retailer_id', 'entry_date') THEN title END AS column_name,
            CASE WHEN column_name IS NOT NULL THEN field END AS value
        FROM (SELECT entity, mobile_number, entry_date, upload_id, line_no,
                  unnest(names) AS title, unnest(fields[:len(names)]) AS field
              FROM {records(described_files)}))"""


WELL_FORMED_FILES = r"""(
    SELECT * FROM (
        SELECT *, split_part(split_part(path, '/', 3), '=', 2) AS mobile_number,
            TRY_CAST(split_part(split_part(path, '/', 4), '=', 2) AS DATE) AS entry_date,
            split_part(path, '/', 5)[:-5] AS entity
        FROM bronze_uploads
        WHERE regexp_full_match(
            path, 'bronze/raw/mobile_number=\d+/entry_date=\d{4}-\d\d-\d\d/[^/]*\.csv'))
    WHERE entry_date >= DATE '0001-01-01')"""


def files(condition: str = "true", multiline: bool = False) -> str:
    """The described latest upload of each well-formed path that meets `condition`."""
    return with_csv_metadata(
        latest(f"(SELECT * FROM {WELL_FORMED_FILES} WHERE {condition})"), multiline
    )
