"""Reports on downloaded archives, including a dry run of landing them. Nothing is written to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    nullif,
    octet_length,
    sha2,
    struct,
    when,
)

from shoplake.functions.paths import (
    TENANT_NAME_PATTERN,
    parse_bronze_path,
    depth,
    parse_folder_date,
    segment,
)
from shoplake.functions.values import coalesce_zero
from shoplake.layout import BACKUP_KEY, DATE_COLUMN, TENANT_COLUMN
from shoplake.operators.joins import lookup
from shoplake.operators.members import accepted, route_members, get_latest_members
from shoplake.operators.records import explode_csv_lines
from shoplake.operators.uploads import get_latest_uploads, with_size
from shoplake.scratch import materialize
from shoplake.sources.archives import Inbox, extract_archive_members
from shoplake.sources.tables import open_archives, read_uploads


def member_routes(archives: DataFrame | Inbox) -> DataFrame:
    """Return each archive member's routing verdict and, if accepted, its target bronze path."""
    routed_df = route_members(_members(archives))
    return routed_df.filter(col("member").isNotNull()).select(
        "archive_id",
        "member",
        "verdict",
        col("path").alias("target_path"),
        "size_bytes",
    )


def member_lines(archives: DataFrame | Inbox) -> DataFrame:
    """Return each data line and its header for all accepted members, including superseded ones."""
    members_df = accepted(route_members(_members(archives, with_text=True)))
    lines_df = explode_csv_lines(members_df)
    return lines_df.select("archive_id", "member", "line_no", "header", "line")


def resolve_folder_dates(archives: DataFrame | Inbox) -> DataFrame:
    """Return each distinct folder name directly under a tenant folder, with its parsed date."""
    folder_date = parse_folder_date(col("folder"))
    return (
        _members(archives)
        .filter(
            (depth("member") >= 3) & segment("member", 0).rlike(TENANT_NAME_PATTERN)
        )
        .groupBy(segment("member", 1).alias("folder"))
        .agg(
            count("*").alias("member_count"),
            count_distinct(segment("member", 0)).alias("tenant_count"),
        )
        .select(
            "folder",
            folder_date.cast("string").alias(DATE_COLUMN),
            (folder_date.isNotNull() & col("folder").rlike(r"\A[0-9]{8}\z")).alias(
                "is_standard"
            ),
            "member_count",
            "tenant_count",
        )
    )


def find_superseded_members(archives: DataFrame | Inbox) -> DataFrame:
    """Return accepted members superseded at their bronze path, and whether the newer content matches."""
    candidates_df = materialize(
        accepted(route_members(_members(archives))).select(
            "path", "received_at", "archive_id", "member", "sha256"
        )
    )
    version = struct("archive_id", "member", "sha256")
    latest_df = get_latest_members(candidates_df).select(
        "path", version.alias("winner")
    )
    return (
        lookup(candidates_df, latest_df, ["path"], "inner")
        .filter(version != col("winner"))
        .withColumns(parse_bronze_path("path"))
        .select(
            "archive_id",
            "member",
            *BACKUP_KEY,
            "entity",
            col("winner.archive_id").alias("winner_archive_id"),
            col("winner.member").alias("winner_member"),
            (col("sha256") == col("winner.sha256")).alias("same_content"),
        )
    )


def archive_health(archives: DataFrame | Inbox) -> DataFrame:
    """Return each archive's status, content statistics and the earlier download it duplicates, if any."""
    is_valid = col("verdict") == "accepted"
    if isinstance(archives, Inbox):
        members_df = lookup(archives.members(), archives.digests(), ["archive_id"])
    else:
        archive_cols = [
            octet_length("content").alias("packed"),
            sha2("content", 256).alias("digest"),
        ]
        members_df = extract_archive_members(archives, keep=archive_cols)
    archive_stats_df = materialize(
        route_members(members_df)
        .withColumn(TENANT_COLUMN, when(is_valid, segment("member", 0)))
        .groupBy("archive_id", "received_at", "packed", "digest")
        .agg(
            when(count("error") > 0, "unreadable")
            .when(count("member") == 0, "empty")
            .otherwise("ok")
            .alias("status"),
            count("member").alias("member_count"),
            count_if(is_valid).alias("valid_count"),
            count_distinct(TENANT_COLUMN).alias("tenant_count"),
            coalesce_zero(F.sum("size_bytes")).alias("unpacked_bytes"),
        )
    )
    originals_df = archive_stats_df.groupBy("digest").agg(
        min_by("archive_id", struct("received_at", "archive_id")).alias("original")
    )
    return lookup(archive_stats_df, originals_df, ["digest"]).select(
        "archive_id",
        "status",
        col("packed").cast("bigint").alias("size_bytes"),
        "member_count",
        "valid_count",
        "tenant_count",
        "unpacked_bytes",
        nullif("original", "archive_id").alias("copy_of"),
    )


def preview_landing(archives: DataFrame | Inbox, uploads_df: DataFrame) -> DataFrame:
    """Classify the latest member per path as `new`, `identical` or `changed` relative to bronze."""
    latest_members_df = get_latest_members(
        accepted(route_members(_members(archives)))
    ).select("path", "archive_id", col("size_bytes").alias("archive_bytes"), "sha256")
    bronze_df = get_latest_uploads(
        with_size(uploads_df.withColumn("digest", sha2("content", 256)))
    )
    status = (
        when(col("upload_id").isNull(), "new")
        .when(col("sha256") == col("digest"), "identical")
        .otherwise("changed")
    )
    return latest_members_df.join(bronze_df, "path", "left").select(
        "path",
        "archive_id",
        "archive_bytes",
        "upload_id",
        col("size_bytes").alias("bronze_bytes"),
        status.alias("status"),
    )


def _members(archives: DataFrame | Inbox, with_text: bool = False) -> DataFrame:
    if isinstance(archives, Inbox):
        return archives.members(with_text)
    return extract_archive_members(archives, with_text)


def archive_member_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target path or quarantine reason for every archive member."""
    return member_routes(open_archives(spark, data_dir))


def archive_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines inside the archives without landing them in bronze."""
    return member_lines(open_archives(spark, data_dir))


def backup_folder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each date folder name in the archives is parsed."""
    return resolve_folder_dates(open_archives(spark, data_dir))


def superseded_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backup files superseded by a re-sent copy or one with a differently spelled path."""
    return find_superseded_members(open_archives(spark, data_dir))


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives are corrupt, empty or duplicate downloads."""
    return archive_health(open_archives(spark, data_dir))


def archive_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bronze files would be added or changed by landing the archives."""
    return preview_landing(
        open_archives(spark, data_dir), read_uploads(spark, data_dir)
    )
