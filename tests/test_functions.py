"""Tests for CSV parsing, naming conventions, value parsing and global keys."""

from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

from pyspark.sql.functions import col, split

from shoplake.functions import csv, paths, values
from shoplake.functions.keys import global_key, local_id, tenant_of
from shoplake.operators.records import (
    explode_line_blocks,
    explode_csv_lines,
    split_into_line_blocks,
    read_columns,
)
from tests.support import plain
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.odd_export import MESSAGES_CSV, EDGE_CASE_BILLS_CSV


def assert_maps_values(spark, column_func, expected):
    """Assert that `column_func` maps each key of `expected` to its value."""
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert_rows_equal(
        input_df.select("text", column_func(col("text"))), expected.items()
    )


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_split_fields_follows_csv_dialect(spark):
    cases = {
        "a, b ,": ["a", " b ", ""],
        '"a,b",""': ["a,b", ""],
        r'"say \"hi\"","c:\\d\e"': ['say "hi"', r"c:\d\e"],
        '"a ""b"" c",d': ['"a ""b"" c"', "d"],
        r'5" pipe,a\"b': ['5" pipe', r"a\"b"],
        ' "a,b"': [' "a', 'b"'],
        'a,"never, closed': ["a", "never, closed"],
    }
    assert_maps_values(spark, csv.split_fields, cases)


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    assert_maps_values(
        spark,
        csv.split_fields,
        {t: plain.fields(t) for t in generate_all_strings('a,"\\', 7)},
    )


def test_join_and_split_fields_round_trip(spark):
    def round_trip(line):
        return csv.split_fields(csv.join_fields(split(line, ";")))

    assert_maps_values(
        spark,
        round_trip,
        {text: text.split(";") for text in generate_all_strings('a;,"\\', 5)},
    )


def test_long_quoted_field_does_not_overflow_stack(spark):
    assert_maps_values(
        spark,
        csv.split_fields,
        {'"' + 'a\\",' * 200_000 + '",b': ['a",' * 200_000, "b"]},
    )


def test_line_numbering_handles_all_line_endings(spark):
    contents = generate_all_strings("a \r\n\ufeff", 5)
    files_df = create_df(spark, "path string, content string", zip(contents, contents))
    expected = [
        (content, records[0][1], line_no, line)
        for content in contents
        for records in [plain.split_numbered_records(content)]
        for line_no, line in records[1:]
    ]
    for lines_df in (
        explode_csv_lines(files_df),
        explode_line_blocks(split_into_line_blocks(files_df, size=2)),
    ):
        assert_rows_equal(
            lines_df.select("path", "header", "line_no", "line"), expected
        )
    assert_maps_values(
        spark,
        csv.has_records,
        {c: len(plain.split_numbered_records(c)) > 1 for c in contents},
    )


def test_duplicate_and_empty_column_names_get_position_suffix(spark):
    cases = {'ID,Phone,phone,," Näme É"': ["id", "phone1", "phone2", "_c3", " näme É"]}
    assert_maps_values(spark, csv.column_names, cases)


def test_read_columns_matches_spark_csv_reader(spark, tmp_path):
    path = tmp_path / "bills.csv"
    path.write_bytes(EDGE_CASE_BILLS_CSV.encode())
    columns = ["total", "bill_id", "note", "counter"]
    expected_df = spark.read.csv(
        str(path), ", ".join(f"{name} string" for name in columns), header=True
    )
    files_df = create_df(spark, "content string", [(EDGE_CASE_BILLS_CSV,)])
    assert_rows_equal(
        read_columns(files_df, columns, keep=[]), collect_rows(expected_df)
    )


def test_quoted_line_breaks_end_record_unless_entity_is_multiline(spark):
    files_df = create_df(
        spark,
        "entity string, content string",
        [("news", MESSAGES_CSV), ("bills", MESSAGES_CSV)],
    )
    lines_df = explode_csv_lines(files_df, multiline=["news"]).select(
        "entity", "line_no"
    )
    multiline_starts = [2, 6, 7]
    single_line_starts = [2, 4, 6, 7, 8]
    assert_rows_equal(
        lines_df,
        [("news", n) for n in multiline_starts]
        + [("bills", n) for n in single_line_starts],
    )


def test_parse_folder_date_matches_standard_library(spark):
    rng = Random(1)
    folders = {
        "1122025",
        "3122025",
        " 172025",
        "29022024",
        "29022025",
        "01010000",
        "172025\n",
    }
    folders |= {
        "".join(rng.choices("00112239 ", k=rng.randint(5, 9))) for _ in range(9000)
    }

    def parse_to_string(folder):
        return paths.parse_folder_date(folder).cast("string")

    expected_dates = {folder: plain.folder_date(folder) for folder in folders}
    assert expected_dates["1122025"] == date(2025, 2, 11)
    assert_maps_values(
        spark,
        parse_to_string,
        {folder: day and str(day) for folder, day in expected_dates.items()},
    )


def test_as_number_parses_only_plain_decimals(spark):
    valid = {
        " -12.5 ": Decimal("-12.5"),
        "007": 7,
        "999999999.99": Decimal("999999999.99"),
    }
    invalid = [
        None,
        "",
        "1e3",
        "Rs 40",
        "1,250",
        "1.",
        ".5",
        "1.234",
        "1234567890",
        "5\n",
        "४",
    ]
    assert_maps_values(spark, values.as_number, valid | dict.fromkeys(invalid))


def test_as_date_parses_only_valid_dates_in_supported_formats(spark):
    valid = {" 2024-02-29 ": date(2024, 2, 29), "01/02/1900": date(1900, 2, 1)}
    invalid = [
        None,
        "2025-02-29",
        "2100-01-01",
        "2025-7-1",
        "13/13/2025",
        "2025-07-01 10:00",
    ]
    assert_maps_values(spark, values.as_date, valid | dict.fromkeys(invalid))


def test_global_key_preserves_tenant_and_id_verbatim(spark):
    ids_df = create_df(
        spark, "mobile_number string, id string", [("09", "7 "), ("9", ""), ("9", None)]
    )
    assert_rows_equal(ids_df.select(global_key("id")), [("09_7 ",), ("9_",), ("9",)])
    assert_maps_values(spark, tenant_of, {"09_a_b": "09"})
    assert_maps_values(spark, local_id, {"09_a_b": "a_b"})
