"""Read ZIP archives of shop backups from DataFrame rows or from files in an inbox folder.

An archive is corrupt if it is not a complete ZIP or if any entry fails its checksum, in which
case all its entries are rejected. A member is a file entry whose name is normalized by dropping
empty, `.` and `..` segments. If several entries have the same name, only the last is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    greatest,
    lit,
    lower,
    regexp_extract,
    sequence,
    sha2,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    xxhash64,
)

from shoplake.operators.balance import repartition_for_parallelism
from shoplake.operators.joins import lookup
from shoplake.scratch import materialize
from shoplake.sources import files, task_io
from shoplake.sources.folders import HadoopFolder

# Archives larger than this are split across multiple tasks.
SLICE_BYTES = 128 << 20
MEMBER_COLUMNS = (
    "entry_no int, member string, size_bytes bigint, sha256 string, error string"
)
# Inbox file names may encode the archive id and the received timestamp, in microseconds.
TIMESTAMPED_NAME_PATTERN = r"(?:\A|/)archive_(-?[0-9]+)_at_(-?[0-9]+)\.zip\z"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def extract_archive_members(
    archives_df: DataFrame, with_text: bool = False, keep: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per member of the archives in the `content` column, with size and SHA-256.

    A corrupt or empty archive yields one row with a null `member`; a corrupt one also sets
    `error`. Member data is returned only if `with_text` is set, as the decoded `content` of CSV
    members. Each row includes `archive_id`, `received_at` and the columns in `keep`.
    """
    input_df = archives_df.select("archive_id", "received_at", *keep, "content")
    schema = (
        f"{input_df.drop('content').schema.toDDL()}, {MEMBER_COLUMNS}, content string"
    )
    return files.run_on_partitions(
        input_df, partial(task_io.index_contents, with_text), schema
    )


class Inbox:
    """A landing folder for incoming `.zip` archives.

    Tasks read the files directly from storage. Archive bytes are never loaded into a row or
    shuffled, so an archive can be of any size, even if it contains the backups of all shops.
    """

    def __init__(self, spark: SparkSession, path: str, slice_bytes: int = SLICE_BYTES):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._slice_bytes = slice_bytes
        self.uri = self._folder.uri

    def deliver(self, archives_df: DataFrame) -> int:
        """Write archives to the inbox, encoding `archive_id` and `received_at` in the file name."""
        file_name = format_string(
            "archive_%s_at_%s.zip", "archive_id", unix_micros("received_at")
        )
        self._folder.create()
        return files.write_files(archives_df.withColumn("path", file_name), self.uri)

    def archives(self) -> DataFrame:
        """List the current files as `archive`, `archive_id`, `received_at` and `size_bytes`.

        Files without a `.zip` extension are listed too, and are treated as corrupt without being
        opened. If they are also hidden, they are assumed to be in-progress writes and skipped.
        """
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no archive folder {self.uri}")
        return _identify_archives(files.list_files(self._spark, self.uri))

    def as_table(self) -> DataFrame:
        """Return the archives with their binary content, in the schema that `deliver` expects."""
        zip_files_df = files.read_files(self._spark, self.uri).filter(
            lower("path").endswith(".zip")
        )
        archives_df = _identify_archives(zip_files_df, "content")
        return archives_df.selectExpr(
            "archive_id", "archive AS archive_name", "received_at", "content"
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Return the `archives` listing as a streaming DataFrame.

        Each path is processed once, so move only complete files into the folder, under new names.
        An empty file triggers a micro-batch but produces no row; use `archives` to find those.
        """
        stream_df = (
            self._spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
            .options(**files.NO_FILE_AGE_LIMIT_OPTIONS)
            .load(self.uri)
        )
        return _identify_archives(files.to_file_listing(stream_df, self._folder))

    def index(self, archives_df: DataFrame, with_text: bool = False) -> DataFrame:
        """Validate the given archives slice by slice, returning rows like `extract_archive_members`.

        Materialize the result and pass it through `drop_corrupt_archives` before using any member.
        """
        index_fn = partial(task_io.index_slices, self.uri, self._slice_bytes, with_text)
        extra_schema = MEMBER_COLUMNS + (", content string" if with_text else "")
        return self._per_slice(archives_df, index_fn, extra_schema)

    def members(self, with_text: bool = False) -> DataFrame:
        """Like `extract_archive_members` for the inbox, without loading archives into rows."""
        return drop_corrupt_archives(
            materialize(self.index(self.archives(), with_text))
        )

    def digests(self) -> DataFrame:
        """Return each `archive_id` with its compressed size (`packed`) and content `digest`."""
        archives_df = self.archives().withColumn("packed", col("size_bytes"))
        digest_fn = partial(task_io.digest_slices, self.uri, self._slice_bytes)
        ordered_digests = sort_array(collect_list(struct("slice", "digest")))["digest"]
        return (
            self._per_slice(archives_df, digest_fn, "digest string")
            .groupBy("archive_id", "packed")
            .agg(sha2(array_join(ordered_digests, ""), 256).alias("digest"))
        )

    def extract(self, members_df: DataFrame, root: str) -> DataFrame:
        """Extract indexed members to their `path` under `root` when the result is evaluated.

        Returns each `path` with its `stored_path`, which differs if storage doesn't allow the name.
        """
        entries_df = members_df.select("archive", "slice", "entry_no", "path")
        sorted_df = repartition_for_parallelism(
            entries_df, "archive", "slice"
        ).sortWithinPartitions("archive", "entry_no")
        extract_fn = partial(
            task_io.extract_members, self.uri, HadoopFolder(self._spark, root).uri
        )
        return files.run_on_partitions(
            sorted_df, extract_fn, "path string, stored_path string"
        )

    def strip(self, archives_df: DataFrame) -> int:
        """Rewrite each `archive` without its listed `tenants`, and return the archive count."""
        rewrite_fn = partial(task_io.strip_archives, self.uri)
        return files.run_on_partitions(
            repartition_for_parallelism(archives_df, "archive"),
            rewrite_fn,
            "archive string",
        ).count()

    def _per_slice(
        self, archives_df: DataFrame, partition_fn: Callable, extra_schema: str
    ) -> DataFrame:
        slice_count = greatest(
            ceil(col("size_bytes") / self._slice_bytes), lit(1)
        ).cast("int")
        slices_df = (
            archives_df.withColumn("slices", slice_count)
            .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
            .drop("size_bytes")
        )
        schema = f"{slices_df.schema.toDDL()}, {extra_schema}"
        return files.run_on_partitions(
            repartition_for_parallelism(slices_df, "archive", "slice"),
            partition_fn,
            schema,
        )


def drop_corrupt_archives(index_df: DataFrame) -> DataFrame:
    """Drop the members of archives with an error in any slice, keeping their error rows."""
    errors_df = index_df.filter(col("error").isNotNull())
    return lookup(
        index_df, errors_df.select("archive"), ["archive"], "left_anti"
    ).unionByName(errors_df)


def _identify_archives(listing_df: DataFrame, *keep: str) -> DataFrame:
    """Parse the archive id and received timestamp from each file name.

    Files without a timestamped name are identified by a hash of path, size and modification time.
    """

    def parse_name_field(group: int) -> Column:
        return regexp_extract("path", TIMESTAMPED_NAME_PATTERN, group).try_cast(
            "bigint"
        )

    modified_ms = unix_millis("modified_at")
    is_hidden = col("path").rlike(r"(?:\A|/)[_.]")
    return listing_df.filter(lower("path").endswith(".zip") | ~is_hidden).select(
        col("path").alias("archive"),
        coalesce(
            parse_name_field(1), xxhash64("path", "size_bytes", modified_ms)
        ).alias("archive_id"),
        timestamp_micros(coalesce(parse_name_field(2), modified_ms * 1000)).alias(
            "received_at"
        ),
        "size_bytes",
        *keep,
    )
