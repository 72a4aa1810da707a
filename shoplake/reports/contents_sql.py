"""DuckDB SQL equivalents of the CSV content scans and reports."""

from shoplake.functions import duckdb_sql as sql


def _select_values_sql(column_names: str) -> str:
    return ", ".join(
        f"{sql.value(name)} AS {name}" for name in column_names.split(", ")
    )


BILLS_CSV_SCAN = f"""
SELECT mobile_number AS retailer_id, entry_date, {_select_values_sql(sql.SILVER_COLUMNS["bills"])},
    {_select_values_sql("counter")}
FROM {sql.records(sql.files("entity = 'bills'"))}
"""

CUSTOMERS_HEADER_UNION = f"""
SELECT mobile_number, entry_date, {_select_values_sql("customer_id, name")},
    {sql.value("mobile_number")} AS src_mobile_number,
    {_select_values_sql("alt_mobile, village, address, balance, segment")},
    list_aggregate([
        title || '=' || fields[list_position(names, title)] FOR title IN list_sort(names)
        IF title NOT IN ('customer_id', 'name', 'mobile_number', 'alt_mobile', 'village',
                         'address', 'balance', 'segment')], 'string_agg', '|') AS other_values
FROM {sql.records(sql.files("entity = 'customers'"))}
"""

FREE_TEXT_MULTILINE_SCAN = f"""
SELECT entity, mobile_number, entry_date,
    CASE entity WHEN 'messages' THEN {sql.value("message_id")} ELSE {sql.value("news_id")} END
        AS record_id,
    {_select_values_sql("text")}, len(string_split(text, chr(10)))::INT AS line_count
FROM {sql.records(sql.files("entity IN ('messages', 'news')", multiline=True))}
"""

RAGGED_LINE_QUARANTINE = f"""
SELECT path, line_no,
    CASE WHEN line = header THEN 'repeated_header'
        WHEN len(fields) < len(names) THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
    len(names)::INT AS expected_fields, len(fields)::INT AS found_fields, line
FROM {sql.records(sql.files(sql.IS_KNOWN_ENTITY))}
WHERE line = header OR len(fields) != len(names)
"""

HEADER_SHAPES = f"""
SELECT entity, array_to_string(names, ',') AS shape, count(*) AS file_count,
    count(DISTINCT mobile_number) AS tenant_count, sum(record_count)::BIGINT AS record_count,
    min(entry_date) AS first_date, max(entry_date) AS last_date,
    row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, shape) = 1 AS is_most_common
FROM {sql.files(sql.IS_KNOWN_ENTITY)}
WHERE header IS NOT NULL
GROUP BY entity, shape
"""


def _list_difference_sql(left: str, right: str) -> str:
    difference_sql = (
        f"[name FOR name IN list_sort({left}) IF NOT list_contains({right}, name)]"
    )
    return f"coalesce(array_to_string({difference_sql}, ','), '')"


SCHEMA_DRIFT_EVENTS = f"""
WITH compared AS (
    SELECT *, lag(names) OVER days AS earlier, lag(entry_date) OVER days AS previous_date
    FROM {sql.files(sql.IS_KNOWN_ENTITY)}
    WHERE header IS NOT NULL
    WINDOW days AS (PARTITION BY mobile_number, entity ORDER BY entry_date))
SELECT mobile_number, entity, entry_date, previous_date,
    {_list_difference_sql("names", "earlier")} AS added, {_list_difference_sql("earlier", "names")} AS removed,
    [name FOR name IN names IF list_contains(earlier, name)]
        != [name FOR name IN earlier IF list_contains(names, name)] AS reordered
FROM compared
WHERE names != earlier
"""
