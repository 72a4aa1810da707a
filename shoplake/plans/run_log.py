"""Audit log of pipeline runs, with one persisted record per stage and table."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoplake.layout import Lake
from shoplake.scratch import generate_unique_name
from shoplake.session import job_settings, run_concurrently
from shoplake.sources.folders import HadoopFolder
from shoplake.sources.partitioned import read_or_empty

logger = logging.getLogger(__name__)

# Takes a table name and returns the number of rows written, or None.
TableTask = Callable[[str], int | None]

RUN_LOG_SCHEMA = (
    "run_id string, stage string, wave int, table_name string, status string, row_count bigint,"
    " error string, seconds double, finished_at timestamp"
)


@dataclass(frozen=True)
class StepResult:
    """The result of one stage for one table; `status` is `ok` or `failed`.

    A stage that processes its input in batches records one step per batch, numbered by `wave`.
    """

    run_id: str
    stage: str
    wave: int
    table_name: str
    status: str
    row_count: int | None
    error: str | None
    seconds: float
    finished_at: str


class RunFailedError(RuntimeError):
    """Raised when one or more tables failed, after all other tables have finished."""

    def __init__(self, steps: list[StepResult]):
        super().__init__(
            "; ".join(f"{s.stage} {s.table_name}: {s.error}" for s in steps)
        )
        self.steps = steps


class PipelineRun:
    """A single run of one or more stages on a lake.

    A failed table does not block the others. When used as a context manager, the run raises
    `RunFailedError` on exit if any table not listed in `optional` failed. An error outside a
    table task aborts the run and is logged under the stage `run`.
    """

    def __init__(self, spark: SparkSession, lake: Lake, optional: Collection[str] = ()):
        self.spark = spark
        self.lake = lake
        self.id = generate_unique_name()
        self.steps: list[StepResult] = []
        self._optional = optional
        self._started = time.monotonic()

    def __enter__(self) -> PipelineRun:
        return self

    def __exit__(
        self, error_type: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if isinstance(error, Exception):
            self._record("run", 0, "all", self._started, error=summarize_error(error))
        failed_steps = [
            step for step in self.failures() if step.table_name not in self._optional
        ]
        if failed_steps and error is None:
            raise RunFailedError(failed_steps)

    def failures(self) -> list[StepResult]:
        return [step for step in self.steps if step.status == "failed"]

    def each_table(
        self,
        stage: str,
        tables: Iterable[str],
        task: TableTask,
        wave: int = 0,
        setup_seconds: float = 0,
    ) -> None:
        """Run `task` concurrently for all tables, recording each result as it completes.

        `setup_seconds` is the time already spent on shared work; it is added to each table's duration.
        """
        with job_settings(self.spark):
            self.steps += run_concurrently(
                self.spark,
                lambda table: self._attempt(stage, wave, table, task, setup_seconds),
                tables,
                self.lake.parallel_tables,
            )

    def _attempt(
        self, stage: str, wave: int, table: str, task: TableTask, setup_seconds: float
    ) -> StepResult:
        start_time = time.monotonic() - setup_seconds
        try:
            row_count = task(table)
        except Exception as exc:
            logger.exception("Stage %s failed for %s", stage, table)
            return self._record(
                stage, wave, table, start_time, error=summarize_error(exc)
            )
        logger.info("Stage %s finished %s", stage, table)
        return self._record(stage, wave, table, start_time, row_count)

    def _record(
        self,
        stage: str,
        wave: int,
        table: str,
        start_time: float,
        row_count: int | None = None,
        error: str | None = None,
    ) -> StepResult:
        status = "failed" if error else "ok"
        duration = time.monotonic() - start_time
        finished_at = datetime.now(timezone.utc).isoformat()
        step = StepResult(
            self.id,
            stage,
            wave,
            table,
            status,
            row_count,
            error,
            round(duration, 3),
            finished_at,
        )
        log_folder = HadoopFolder(self.spark, self.lake.log("runs"))
        log_folder.write(f"{generate_unique_name()}.json", json.dumps(asdict(step)))
        return step


def read_run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the logged steps of all runs. Run IDs sort by start time."""
    return read_or_empty(spark, lake.log("runs"), RUN_LOG_SCHEMA, "json")


def summarize_error(exc: Exception) -> str:
    """Return the exception type and message. The JVM stack trace is left to the application log."""
    message = str(exc).partition("\n\tat ")[0]
    return f"{type(exc).__name__}: {message}"
