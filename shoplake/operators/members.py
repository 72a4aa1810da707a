"""Route archive members to bronze paths and deduplicate members that share a path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from shoplake.functions.paths import member_bronze_path, validate_member_path
from shoplake.layout import BRONZE_PREFIX
from shoplake.operators.backups import get_max_row_per_key

# A total order, so deduplication is deterministic regardless of batching or processing order.
MEMBER_ORDER = ("received_at", "archive_id", "member")


def route_members(members_df: DataFrame, validate: bool = True) -> DataFrame:
    """Add a validation `verdict` to each row, and the bronze `path` to accepted members.

    If `validate` is false, every member is accepted and keeps its name under the bronze prefix.
    Rows that represent a whole archive get `unreadable_archive` or `empty_archive`.
    """
    member = col("member")
    verdict = (
        when(col("error").isNotNull(), "unreadable_archive")
        .when(member.isNull(), "empty_archive")
        .otherwise(validate_member_path(member) if validate else "accepted")
    )
    target_path = (
        member_bronze_path(member)
        if validate
        else concat(lit(f"{BRONZE_PREFIX}/"), member)
    )
    return members_df.withColumn("verdict", verdict).withColumn(
        "path", when(col("verdict") == "accepted", target_path)
    )


def accepted(routed_df: DataFrame) -> DataFrame:
    return routed_df.filter(col("verdict") == "accepted")


def get_latest_members(accepted_df: DataFrame) -> DataFrame:
    """Return the latest accepted member for each bronze path."""
    return get_max_row_per_key(accepted_df, ["path"], by=MEMBER_ORDER)
