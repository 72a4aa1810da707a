"""Run, inspect and maintain a data lake of shop backups."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoplake.layout import TENANT_COLUMN, Lake
from shoplake.plans.compaction import ROWS_PER_FILE, compact
from shoplake.plans.erasure import erasure_plan
from shoplake.plans.file_audit import read_file_audit
from shoplake.plans.gold import UnfinishedTable, read_gold, tenant_extract
from shoplake.plans.landing import land_inbox, read_diversions, read_quarantine
from shoplake.plans.marts import MARTS, publish_marts
from shoplake.plans.restore import export_backups
from shoplake.plans.retention import NUM_RECENT_BACKUPS, report_retention
from shoplake.plans.run_log import PipelineRun, RunFailedError, read_run_log
from shoplake.plans.silver import read_silver_zone
from shoplake.plans.snapshots import (
    expired_versions,
    retry_failed_snapshots,
    roll_back_snapshot,
    version_table,
)
from shoplake.plans.stages import STAGES, attach_lake, run_stages
from shoplake.plans.verification import STATUS_IN_SYNC, compare_zones
from shoplake.queries import discover_queries
from shoplake.session import build_session
from shoplake.sources.archives import Inbox
from shoplake.sources.partitioned import overwrite_table
from shoplake.sources.settings import load_lake
from shoplake.sources.tables import UPLOADS_SCHEMA
from shoplake.streaming import ingest
from shoplake.streaming.batches import read_deliveries
from shoplake.streaming.monitors import MONITORS

Command = Callable[[SparkSession, Lake, Namespace], DataFrame | None]

LOG_READERS = {
    "runs": read_run_log,
    "files": read_file_audit,
    "quarantine": read_quarantine,
    "diversions": read_diversions,
    "bill_states": lambda spark, lake: ingest.bill_states(spark, lake).read(),
}
MAX_DISPLAY_ROWS = 40


class ZoneMismatchError(RuntimeError):
    """Raised when gold or the snapshots are out of sync with silver."""


def _run(spark: SparkSession, lake: Lake, options: Namespace) -> DataFrame:
    """Process new archives through the bronze, silver, gold and snapshot stages."""
    run = run_stages(
        spark,
        lake,
        options.archives,
        options.stages,
        options.incremental_gold,
        options.only_landed,
    )
    return (
        read_run_log(spark, lake).filter(col("run_id") == run.id).orderBy("finished_at")
    )


def _land_raw(spark: SparkSession, lake: Lake, options: Namespace) -> None:
    """Extract archives into the bronze zone as is, without validation."""
    with PipelineRun(spark, lake) as run:
        land_inbox(run, Inbox(spark, options.archives), validate=False)


def _register_tables(spark: SparkSession, lake: Lake, _: Namespace) -> None:
    """Register existing gold tables and snapshots that are missing from the catalog."""
    attach_lake(spark, lake)


def _retry_failed_snapshots(spark: SparkSession, lake: Lake, _: Namespace) -> None:
    """Retry the snapshots whose last publish attempt failed."""
    attach_lake(spark, lake)
    with PipelineRun(spark, lake) as run:
        retry_failed_snapshots(run)


def _roll_back_snapshot(spark: SparkSession, lake: Lake, options: Namespace) -> None:
    """Roll back a Parquet snapshot to its previous version."""
    print(roll_back_snapshot(spark, lake, options.table))


def _verify(spark: SparkSession, lake: Lake, _: Namespace) -> None:
    """Reconcile gold and the snapshots against silver, and fail on any mismatch."""
    attach_lake(spark, lake)
    path = lake.report("zone_differences")
    mismatches_df = overwrite_table(
        compare_zones(spark, lake).filter(col("status") != STATUS_IN_SYNC), path
    )
    if count := mismatches_df.count():
        raise ZoneMismatchError(f"{count} backups differ between the zones; see {path}")


def _refresh_marts(spark: SparkSession, lake: Lake, options: Namespace) -> None:
    """Refresh the data marts, such as the sales table."""
    with PipelineRun(spark, lake) as run:
        publish_marts(run, options.only)


def _extract(spark: SparkSession, lake: Lake, options: Namespace) -> DataFrame:
    """Read one tenant's rows from a gold table for a date range."""
    attach_lake(spark, lake)
    gold_df = read_gold(spark, lake, options.table)
    return tenant_extract(gold_df, options.tenant, options.first_day, options.last_day)


def _compact(spark: SparkSession, lake: Lake, options: Namespace) -> None:
    """Compact the small files of a silver table."""
    compact(spark, lake.silver(options.entity), options.rows_per_file)


def _plan_retention(spark: SparkSession, lake: Lake, options: Namespace) -> DataFrame:
    """List the folders of silver backups that have expired under the retention policy."""
    return report_retention(spark, lake, options.recent).filter(
        col("decision") == "expired"
    )


def _list_expired_snapshots(spark: SparkSession, lake: Lake, _: Namespace) -> None:
    """List the catalog tables and folders of expired snapshot versions."""
    for table in lake.curated:
        for version in expired_versions(spark, lake, table):
            print(*version_table(lake, table, version))


def _plan_erasure(spark: SparkSession, lake: Lake, options: Namespace) -> DataFrame:
    """List the folders and archives that contain data for the given tenants."""
    return erasure_plan(
        spark, lake, spark.createDataFrame(zip(options.tenants), [TENANT_COLUMN])
    )


def _restore(spark: SparkSession, lake: Lake, options: Namespace) -> None:
    """Export the latest backups of all or selected tenants as ZIP files in the source layout."""
    tenant_filter = (
        col(TENANT_COLUMN).isin(options.tenants) if options.tenants else lit(True)
    )
    tables = {
        name: df.filter(tenant_filter)
        for name, df in read_silver_zone(spark, lake).items()
    }
    print(export_backups(spark, tables, options.folder), "archives")


def _stream(spark: SparkSession, lake: Lake, options: Namespace) -> None:
    """Run a streaming job on a folder of archives, or of Parquet files of uploads or bills."""

    def read_stream(schema: str) -> DataFrame:
        return read_deliveries(spark, options.source, schema)

    if options.job == "landing":
        query = ingest.stream_landing(Inbox(spark, options.source), lake, options.every)
    elif options.job == "silver":
        query = ingest.stream_silver(read_stream(UPLOADS_SCHEMA), lake, options.every)
    elif options.job == "bills":
        query = ingest.stream_bill_states(
            read_stream(ingest.BILLS_SCHEMA), lake, options.every
        )
    else:
        query = MONITORS[options.job](spark, lake).start(
            read_stream(UPLOADS_SCHEMA), options.every
        )
    query.awaitTermination()


def _show(spark: SparkSession, lake: Lake, options: Namespace) -> DataFrame:
    """Read one of the lake's logs, the streamed bill states, or a monitor's report."""
    if options.name in LOG_READERS:
        return LOG_READERS[options.name](spark, lake)
    return MONITORS[options.name](spark, lake).report()


def _query(spark: SparkSession, lake: Lake, options: Namespace) -> DataFrame:
    """Run a report, analysis, model or replay against a lake or an export."""
    return discover_queries()[options.name](spark, lake.root)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoplake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, has_result: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("root", help="the folder or URI of the lake")
        subparser.add_argument(
            "--master", help="by default, the one given to spark-submit"
        )
        if has_result:
            subparser.add_argument(
                "--output", help="a new folder for all rows; else the first are shown"
            )
        return subparser

    run_parser = add_command("run", _run, has_result=True)
    run_parser.add_argument(
        "--archives", help="the folder of ZIP files; by default the lake's inbox"
    )
    run_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run_parser.add_argument(
        "--incremental-gold", action="store_true", help="rewrite only what changed"
    )
    run_parser.add_argument(
        "--only-landed", action="store_true", help="don't list all of bronze"
    )

    add_command("land-raw", _land_raw).add_argument(
        "archives", help="the folder of ZIP files"
    )
    add_command("attach", _register_tables)
    add_command("retry", _retry_failed_snapshots)
    add_command("roll-back", _roll_back_snapshot).add_argument("table")
    add_command("verify", _verify)
    add_command("marts", _refresh_marts).add_argument(
        "--only", nargs="+", choices=MARTS, default=list(MARTS)
    )

    extract_parser = add_command("extract", _extract, has_result=True)
    extract_parser.add_argument("table")
    extract_parser.add_argument("tenant")
    extract_parser.add_argument("first_day", type=date.fromisoformat)
    extract_parser.add_argument("last_day", type=date.fromisoformat)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("entity")
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    retention_parser = add_command("retention", _plan_retention, has_result=True)
    retention_parser.add_argument(
        "--recent", type=int, default=NUM_RECENT_BACKUPS, help="backups to keep"
    )

    add_command("expired-snapshots", _list_expired_snapshots)
    add_command("erasure-plan", _plan_erasure, has_result=True).add_argument(
        "tenants", nargs="+"
    )

    restore_parser = add_command("restore", _restore)
    restore_parser.add_argument("folder", help="where the ZIP files go")
    restore_parser.add_argument("--tenants", nargs="+")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=["landing", "silver", "bills", *MONITORS])
    stream_parser.add_argument("source", help="the folder to follow")
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; else it stops when nothing is left"
    )

    add_command("show", _show, has_result=True).add_argument(
        "name", choices=[*LOG_READERS, *MONITORS]
    )

    query_parser = add_command("query", _query, has_result=True)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the command list"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a job or a check failed, otherwise 0."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoplake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result_df = options.command(spark, load_lake(spark, options.root), options)
    except (RunFailedError, UnfinishedTable, ZoneMismatchError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
