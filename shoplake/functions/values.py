"""Parse user-entered text into typed values. Invalid input yields null instead of an error."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    floor,
    from_json,
    isnull,
    lit,
    regexp_replace,
    substring,
    transform,
    translate,
    trim,
    unix_seconds,
    when,
    xxhash64,
)

MONEY_TYPE = "decimal(20,2)"
SECONDS_PER_DAY = 86_400

# Accepted formats, matched after trimming spaces. Years range from 1900 to 2099.
NUMBER_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]{1,2})?\z"
YEAR_FIRST_DATE_PATTERN = r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}\z"


def quoted(name: str) -> str:
    """Quote a column name that came from a CSV header and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def as_number(text: Column | str) -> Column:
    """Parse a plain decimal with at most two places; `1e3`, `Rs 40` and `1,250` yield null."""
    trimmed = trim(text)
    return when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(MONEY_TYPE))


def as_date(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd` or `dd/MM/yyyy` date, returning null if it is invalid."""
    trimmed = trim(text)
    reordered = concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(4, 2), trimmed.substr(1, 2)
    )
    return (
        when(trimmed.rlike(YEAR_FIRST_DATE_PATTERN), trimmed)
        .when(trimmed.rlike(DAY_FIRST_DATE_PATTERN), reordered)
        .try_cast("date")
    )


def format_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(date, 1, 7)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, even if `body` references it inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, which multiplies the cost
    of parsing. Spark cannot push a filter below the generator that produces its input.
    """
    return explode(array(value))


def literal_array_map(mapping: Mapping[str, Sequence[str]]) -> Column:
    """Build a literal map from strings to string arrays, such as entity to column names."""
    return from_json(lit(json.dumps(mapping)), "map<string, array<string>>")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole intervals since the epoch, regardless of the session time zone."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of `columns` as two columns, to shuffle instead of the full values.

    Across a trillion distinct rows, the probability of any collision is below 1e-14.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = [col(quoted(name)) for name in columns]
    hash_inputs = [*values, *map(isnull, values)]
    return [xxhash64(lit(salt), *hash_inputs).alias(f"_hash_{salt}") for salt in (1, 2)]


def value_shape(text: Column | str) -> Column:
    """Reduce a string to its format pattern: runs of words become `a` and runs of digits `9`.

    For example, `2025-06-12` becomes `9-9-9`, and `12, Market Road` becomes `9, a`.
    """
    words_masked = regexp_replace(text, r"[\p{L}\p{M}]++(?: ++[\p{L}\p{M}]++)*+", "a")
    return regexp_replace(words_masked, r"[0-9]++", "9")
