"""A Parquet sink for writing to a very large number of new partitions, such as tenant and date.

Spark's writer spends tens of milliseconds on each partition, however small, and commits them all on
the driver. Here each task's rows are sorted by partition and written to hidden staging files. Once
all tasks have succeeded, a second stage commits the files by renaming them. A failed write
therefore exposes no rows, and only one attempt of a retried task is committed.

Shuffling, sorting and transferring data to Python have a fixed cost per value, however short. The
string columns of a row are therefore packed into one value and unpacked just before writing.
"""

from __future__ import annotations

import itertools
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructType

from shoplake.functions.values import quoted
from shoplake.sources.files import run_on_partitions
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.task_io import FileTree, to_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_GROUP_BYTES = 32 << 20
# In files with fewer rows than this, dictionary encoding costs time and saves almost no space.
DICTIONARY_ROWS = 100
WRITTEN_FILES_SCHEMA = "unfinished string, path string, row_count bigint"
# Types that Arrow and Spark write identically, regardless of the session config.
SUPPORTED_TYPES = (StringType, NumericType, BooleanType, DateType)
# Spark's encoding of partition values in directory names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def can_write_with_arrow(df: DataFrame, partition_columns: Sequence[str]) -> bool:
    """Return whether `write_partitions` supports this DataFrame's schema."""
    data_types = [field.dataType for field in df.drop(*partition_columns).schema]
    return bool(data_types) and all(
        isinstance(data_type, SUPPORTED_TYPES) for data_type in data_types
    )


def write_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    max_rows: int,
    rebalance: bool = False,
) -> int:
    """Append `df` to a partitioned table in files of at most `max_rows`, and return the row count.

    With `rebalance`, first shuffle each partition's rows to one task, splitting oversized partitions.
    """
    root = HadoopFolder(df.sparkSession, path).uri
    write_id = uuid.uuid4().hex
    data_schema = df.drop(*partition_columns).schema.toNullable()
    arrow_schema = to_arrow_schema(data_schema).remove_metadata()
    is_string = [field.dataType == StringType() for field in data_schema]
    partition_schema = df.select(*map(quoted, partition_columns)).schema
    is_day = {
        name: field.dataType == DateType()
        for name, field in zip(partition_columns, partition_schema)
    }
    result_schema = StructType.fromDDL(WRITTEN_FILES_SCHEMA)
    arrow_result_schema = to_arrow_schema(result_schema)

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_prefix = f"part-{TaskContext.get().partitionId():05}-{write_id}"
        unpacked = (
            _unpack_batch(batch, len(partition_columns), is_string)
            for batch in filter(len, batches)
        )
        chunks = _split_by_max_rows(
            _split_by_partition(unpacked, is_day, arrow_schema), max_rows
        )
        return to_batches(
            _store(FileTree(root), file_prefix, arrow_schema, chunks),
            arrow_result_schema,
        )

    packed_df = _pack_rows(df, is_day, data_schema.names, is_string)
    if rebalance:
        packed_df = packed_df.hint("rebalance", "folder_hash")
    staged_df = packed_df.sortWithinPartitions("folder_hash").mapInArrow(
        stage_files, result_schema
    )
    committed_df = run_on_partitions(
        staged_df.repartition("path"), partial(_commit_files, root), "row_count bigint"
    )
    return committed_df.agg(F.sum("row_count")).collect()[0][0] or 0


def _pack_rows(
    df: DataFrame,
    is_day: Mapping[str, bool],
    column_names: Sequence[str],
    is_string: Sequence[bool],
) -> DataFrame:
    """Pack rows into a partition hash, concatenated keys and strings, their sizes, and other columns.

    Spark sorts by a single number much faster than by strings. Hash collisions only produce extra
    files, since the partition keys determine where a row is written. Date keys (`is_day`) are passed
    as epoch days, so they are formatted once per partition instead of once per row.
    """
    raw_key_exprs = (
        f"unix_date({quoted(name)})" if is_day[name] else quoted(name)
        for name in is_day
    )
    key_exprs = [f"coalesce(CAST({expr} AS string), '')" for expr in raw_key_exprs]
    string_exprs = [
        *key_exprs,
        *map(quoted, itertools.compress(column_names, is_string)),
    ]
    # Use positional aliases, since the shops' column names may contain any character.
    other_columns = {
        f"c{i}": quoted(name) for i, name in enumerate(column_names) if not is_string[i]
    }
    string_columns = {f"t{i}": expr for i, expr in enumerate(string_exprs)}
    aliased_df = df.selectExpr(
        *(
            f"{expr} AS {alias}"
            for alias, expr in (string_columns | other_columns).items()
        )
    )
    return aliased_df.select(
        xxhash64(*list(string_columns)[: len(key_exprs)]).alias("folder_hash"),
        F.expr(f"CAST(concat_ws('', {', '.join(string_columns)}) AS binary) AS texts"),
        F.expr(
            f"array({', '.join(f'octet_length({alias})' for alias in string_columns)}) AS sizes"
        ),
        *other_columns,
    )


def _unpack_batch(
    batch: pa.RecordBatch, key_count: int, is_string: Sequence[bool]
) -> list[pa.Array]:
    """Unpack a `_pack_rows` batch into partition keys and data columns, in their original order."""
    _, packed_strings, sizes, *other_columns = batch.columns
    # Copy the arrays: unlike a slice, a copy starts at offset zero of its buffers.
    packed_strings = pa.concat_arrays([packed_strings])
    sizes = pa.concat_arrays([sizes.flatten()])
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int32, out=offsets[1:])
    buffers = [sizes.buffers()[0], pa.py_buffer(offsets), packed_strings.buffers()[2]]
    strings = pa.Array.from_buffers(pa.string(), len(sizes), buffers)
    indices = np.arange(len(strings), dtype=np.int32).reshape(len(batch), -1)
    string_columns, other_columns = map(
        strings.take, np.ascontiguousarray(indices.T)
    ), iter(other_columns)
    return [
        next(string_columns if is_packed else other_columns)
        for is_packed in [*[True] * key_count, *is_string]
    ]


def _split_by_partition(
    batches: Iterable[list[pa.Array]], is_day: Mapping[str, bool], schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches at partition boundaries, and drop the partition columns."""
    for columns in batches:
        keys = columns[: len(is_day)]
        data_batch = pa.RecordBatch.from_arrays(columns[len(is_day) :], schema=schema)
        is_boundary = np.any(
            [np.asarray(pc.not_equal(key[1:], key[:-1])) for key in keys], axis=0
        )
        for start, end in itertools.pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1), len(data_batch)]
        ):
            partition_values = (key[start].as_py() for key in keys)
            path_segments = map(
                _format_partition_dir, is_day, is_day.values(), partition_values
            )
            yield "/".join(path_segments), data_batch.slice(start, end - start)


def _format_partition_dir(column: str, is_day: bool, value: str) -> str:
    if is_day and value:
        year, month, day = map(int, str(np.datetime64(int(value), "D")).rsplit("-", 2))
        value = f"{year:{'04' if 0 <= year <= 9999 else '+05'}}-{month:02}-{day:02}"
    return f"{column}={PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or HIVE_DEFAULT_PARTITION}"


def _split_by_max_rows(
    partition_batches: Iterable[tuple[str, pa.RecordBatch]], max_rows: int
) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Split batches at the per-file row limit, adding each file's index within its partition."""
    for partition_dir, group in itertools.groupby(
        partition_batches, key=lambda item: item[0]
    ):
        row_count = 0
        for _, batch in group:
            while len(batch):
                chunk = batch.slice(0, max_rows - row_count % max_rows)
                yield partition_dir, row_count // max_rows, chunk
                batch = batch.slice(len(chunk))
                row_count = row_count + len(chunk)


def _store(
    tree: FileTree,
    file_prefix: str,
    schema: pa.Schema,
    chunks: Iterable[tuple[str, int, pa.RecordBatch]],
) -> Iterator[dict]:
    attempt_id = uuid.uuid4().hex
    chunks_by_file = itertools.groupby(chunks, key=lambda chunk: chunk[:2])
    for file_index, ((partition_dir, _), file_chunks) in enumerate(chunks_by_file):
        staging_path = f"{tree.base}/{partition_dir}/.{attempt_id}-{file_index}.part"
        tree.system.create_dir(f"{tree.base}/{partition_dir}")
        with tree.system.open_output_stream(
            staging_path, None, buffer_size=1 << 16
        ) as sink:
            row_count = _write_batches(
                sink, schema, (batch for *_, batch in file_chunks)
            )
        path = f"{partition_dir}/{file_prefix}-{file_index:03}.parquet"
        yield {"unfinished": staging_path, "path": path, "row_count": row_count}


def _write_batches(
    sink: pa.NativeFile, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> int:
    row_groups = _iter_row_groups(batches)
    row_group, row_count = next(row_groups), 0
    options = {
        "use_dictionary": len(row_group) >= DICTIONARY_ROWS,
        "write_page_checksum": True,
    }
    with pq.ParquetWriter(sink, schema, store_schema=False, **options) as writer:
        while row_group is not None:
            writer.write_table(row_group)
            row_count += len(row_group)
            row_group = next(row_groups, None)
    return row_count


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    row_group, size_bytes = [], 0
    for batch in batches:
        size_bytes += row_group[-1].nbytes if row_group else 0
        if size_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(row_group)
            row_group, size_bytes = [], 0
        row_group.append(batch)
    yield pa.Table.from_batches(row_group)


def _commit_files(root: str, files: Iterator[dict]) -> Iterator[dict]:
    tree = FileTree(root)
    for file in files:
        try:
            tree.publish(file["unfinished"], file["path"])
        except FileNotFoundError:
            # An earlier attempt of this task may have already committed the file.
            if not tree.system.get_file_info(f"{tree.base}/{file['path']}").is_file:
                raise
        yield file
