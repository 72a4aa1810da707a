"""Text fingerprints for computing paragraph-level diffs, using only built-in functions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraphs. Each paragraph digest is inserted into one cell in each of three subtables.
Subtracting two tables cancels the shared paragraphs, regardless of text length. The difference is
decoded by peeling: a pure cell holds a single digest, and removing that digest from its other cells
can make them pure too. If peeling stalls, the difference exceeded the table's capacity, and the
comparison is retried with larger tables.

Paragraphs are non-blank lines with surrounding whitespace trimmed. They are treated as a set, so
order and duplicates are ignored. Null and empty texts have no paragraphs and compare as equal.
All work is per row, so there is no shuffle, ids may be null or duplicated, and other columns are
ignored. A text of n paragraphs takes O(n log n) time. Empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoplake.functions.values import let
from shoplake.llm.expressions import positions

NUM_HASHES = 3
FINGERPRINT_WIDTH = 8
RETRY_WIDTHS = [FINGERPRINT_WIDTH * 3**exponent for exponent in range(1, 16)]
MAX_PEELING_PASSES = 24
PARAGRAPH_PATTERN = r"\S(?:[^\n]*\S)?"
CELLS_SCHEMA = "array<struct<count: int, digest: long, check: int>>"
LOW_32_BITS_MASK = 2**32 - 1


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and `fingerprint` of each row."""
    return documents.select(
        "doc_id", fingerprint_text(col("text"))["fingerprint"].alias("fingerprint")
    )


def compare_versions(documents: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Diff two text columns, returning `doc_id` and the `compare_fingerprinted_texts` fields."""
    fingerprinted_df = documents.select(
        "doc_id",
        fingerprint_text(col(old_col)).alias("old"),
        fingerprint_text(col(new_col)).alias("new"),
    )
    diff_df = fingerprinted_df.select(
        "doc_id", compare_fingerprinted_texts("old", "new").alias("found")
    )
    return diff_df.select("doc_id", "found.*")


def fingerprint_text(text: Column) -> Column:
    """Return a struct of the paragraph `digests` and the `fingerprint`, a 24-cell IBLT string."""

    def with_fingerprint(digests: Column) -> Column:
        serialized = _write(_table(digests, lit(FINGERPRINT_WIDTH)))
        return struct(digests.alias("digests"), serialized.alias("fingerprint"))

    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(PARAGRAPH_PATTERN), 0)
    return let(
        array_distinct(transform(paragraphs, paragraph_digest)), with_fingerprint
    )


def paragraph_digest(paragraph: Column) -> Column:
    return xxhash64(paragraph)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Decode the symmetric difference of two fingerprints, or return null if it is too large.

    Each entry has a paragraph `digest` and a `count`: 1 if only in the old text, -1 if only in the
    new one. A difference of ten paragraphs decodes about 90% of the time.
    """
    return _peel_table(
        _subtract_tables(_parse_fingerprint(old), _parse_fingerprint(new))
    )


def compare_fingerprinted_texts(old_col: str, new_col: str) -> Column:
    """Diff two `fingerprint_text` columns, retrying with larger tables if decoding fails.

    Returns the sorted `removed` and `added` digests, the number of `cells` needed to decode them,
    and `likeness`, the Jaccard similarity of the two paragraph sets.
    """
    old_digests = col(old_col)["digests"]
    new_digests = col(new_col)["digests"]

    def retry(previous: Column, width: Column) -> Column:
        may_fit = F.abs(size(old_digests) - size(new_digests)) < NUM_HASHES * width
        decoded = _peel_table(
            _subtract_tables(_table(old_digests, width), _table(new_digests, width))
        )
        return when(
            previous["found"].isNull() & may_fit, _attempt(decoded, width)
        ).otherwise(previous)

    def build_result(attempt: Column) -> Column:
        removed = F.filter(attempt["found"], lambda cell: cell["count"] > 0)["digest"]
        added = F.filter(attempt["found"], lambda cell: cell["count"] < 0)["digest"]
        overlap = size(old_digests) - size(removed)
        union_size = size(old_digests) + size(added)
        return struct(
            sort_array(removed).alias("removed"),
            sort_array(added).alias("added"),
            (NUM_HASHES * attempt["width"]).alias("cells"),
            when(union_size == 0, 1.0)
            .otherwise(overlap / union_size)
            .alias("likeness"),
        )

    initial_diff = fingerprint_difference(
        col(old_col)["fingerprint"], col(new_col)["fingerprint"]
    )
    initial_attempt = _attempt(initial_diff, lit(FINGERPRINT_WIDTH))
    return aggregate(lit(RETRY_WIDTHS), initial_attempt, retry, build_result)


def _attempt(decoded: Column, width: Column) -> Column:
    return struct(decoded.alias("found"), width.alias("width"))


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(count.alias("count"), digest.alias("digest"), checksum.alias("check"))


def _combine(cell: Column, other: Column, sign: int) -> Column:
    return _make_cell(
        cell["count"] + sign * other["count"],
        cell["digest"].bitwiseXOR(other["digest"]),
        cell["check"].bitwiseXOR(other["check"]),
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    return zip_with(
        old, new, lambda old_cell, new_cell: _combine(old_cell, new_cell, -1)
    )


def _table(digests: Column, width: Column) -> Column:
    empty_cells = array_repeat(
        _make_cell(lit(0), lit(0).cast("long"), lit(0)), NUM_HASHES * width
    )
    entries = transform(
        digests, lambda digest: _make_cell(lit(1), digest, F.hash(digest))
    )
    inputs = struct(empty_cells.alias("cells"), entries.alias("entries"))
    return let(inputs, lambda args: _update_cells(args["cells"], args["entries"], 1))


def _update_cells(cells: Column, entries: Column, sign: int) -> Column:
    """Insert (`sign` 1) or delete (-1) `entries` in `cells`. Both must be cheap to evaluate.

    Each entry gets one sort key per hash function, with the cell index in the high 32 bits and the
    1-based entry index in the low 32 bits. A sentinel key with zero low bits marks each cell
    boundary, so after sorting, a cell's entries lie between two consecutive sentinels.
    """
    width = (size(cells) / NUM_HASHES).cast("long")

    def make_sort_keys(entry: Column, i: Column) -> Column:
        hashes = [
            xxhash64(entry["digest"], width, lit(subtable))
            for subtable in range(NUM_HASHES)
        ]
        cell_indices = [
            subtable * width + pmod(h, width) for subtable, h in enumerate(hashes)
        ]
        return array(
            *(shiftleft(cell_index, 32) + i + 1 for cell_index in cell_indices)
        )

    def apply_updates(sort_keys: Column) -> Column:
        def apply_entry(cell: Column, i: Column) -> Column:
            return _combine(
                cell, entries[sort_keys[i].bitwiseAND(LOW_32_BITS_MASK) - 1], sign
            )

        def update_all_cells(bounds: Column) -> Column:
            def update_cell(cell: Column, i: Column) -> Column:
                first, last = bounds[i] + 1, bounds[i + 1] - 1
                return when(first > last, cell).otherwise(
                    aggregate(sequence(first, last), cell, apply_entry)
                )

            return transform(cells, update_cell)

        indices = positions(size(sort_keys))
        return let(
            F.filter(indices, lambda i: sort_keys[i].bitwiseAND(LOW_32_BITS_MASK) == 0),
            update_all_cells,
        )

    sentinels = sequence(lit(0), shiftleft(NUM_HASHES * width, 32), lit(2**32))
    return let(
        sort_array(concat(sentinels, flatten(transform(entries, make_sort_keys)))),
        apply_updates,
    )


def _peel_table(table: Column) -> Column:
    """Decode all entries of an IBLT, or return null on failure. Each pass peels all pure cells."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (cell["check"] == F.hash(cell["digest"]))

    def is_empty(cell: Column) -> Column:
        return (cell["count"] == 0) & (cell["digest"] == 0) & (cell["check"] == 0)

    def make_state(cells: Column, decoded: Column) -> Column:
        def with_pure_entries(bound_cells: Column) -> Column:
            pure_entries = _distinct_entries(F.filter(bound_cells, is_pure))
            return struct(
                bound_cells.alias("cells"),
                decoded.alias("found"),
                pure_entries.alias("pure"),
            )

        return let(cells, with_pure_entries)

    def peel_step(state: Column, _: Column) -> Column:
        remaining_cells = _update_cells(state["cells"], state["pure"], -1)
        next_state = make_state(remaining_cells, concat(state["found"], state["pure"]))
        return when(size(state["pure"]) == 0, state).otherwise(next_state)

    return aggregate(
        sequence(lit(1), lit(MAX_PEELING_PASSES)),
        make_state(table, array().cast(CELLS_SCHEMA)),
        peel_step,
        lambda state: when(forall(state["cells"], is_empty), state["found"]),
    )


def _distinct_entries(entries: Column) -> Column:
    """Deduplicate entries by sorting, since `array_distinct` is quadratic for structs."""

    def drop_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["digest"].eqNullSafe(
                get(sorted_entries, i - 1)["digest"]
            ),
        )

    return let(sort_array(entries), drop_adjacent_duplicates)


def _write(table: Column) -> Column:
    def serialize_cell(cell: Column) -> Column:
        checksum = cell["check"].cast("long") + 2**31
        serialized = concat_ws(
            ":", cell["count"], F.hex(cell["digest"]), F.hex(checksum)
        )
        return when(cell["count"] > 0, serialized).otherwise("")

    return array_join(transform(table, serialize_cell), ",")


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        digest, checksum = (conv(fields[i], 16, -10).cast("long") for i in (1, 2))
        parsed = _make_cell(
            fields[0].cast("int"), digest, (checksum - 2**31).cast("int")
        )
        return when(size(fields) > 1, parsed).otherwise(
            _make_cell(lit(0), lit(0), lit(0))
        )

    cells = transform(split(fingerprint, ","), lambda cell: split(cell, ":"))
    return transform(cells, parse_cell)
