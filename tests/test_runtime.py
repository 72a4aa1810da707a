"""Tests for cluster runtime behavior: shared scratch storage, task retries and job settings."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext

from shoplake.plans.run_log import PipelineRun, read_run_log
from shoplake.scratch import ScratchFolder, materialize, get_shared_folder
from shoplake.session import JOB_SETTINGS, job_settings
from shoplake.sources.files import write_files
from shoplake.sources.partitioned import read_backups, overwrite_backups
from tests.support.builders import create_df, get_file_mtimes
from tests.support.compare import assert_rows_equal


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of an executor")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, lake):
    df = spark.range(30_000).selectExpr(
        "id", "string(id % 2) AS mobile_number", "DATE'2025-07-01' AS entry_date"
    )
    assert overwrite_backups(fail_first_attempt(df), lake.silver("bills")) == 30_000
    assert_rows_equal(
        read_backups(spark, lake.silver("bills")).select("id"), zip(range(30_000))
    )


def test_task_retry_does_not_duplicate_files(spark, tmp_path):
    files_df = spark.range(9).selectExpr(
        "concat('f', id) AS path", "string(id) AS content"
    )
    assert write_files(fail_first_attempt(files_df), str(tmp_path)) == 9
    written_files = {
        name: Path(tmp_path, name).read_text()
        for name in get_file_mtimes(tmp_path, "*")
    }
    assert written_files == {f"f{i}": str(i) for i in range(9)}


def test_run_logs_failures_and_tolerates_only_optional_table_errors(spark, lake):
    with PipelineRun(spark, lake, optional=["news"]) as run:
        run.each_table("silver", ["news", "bills"], {"bills": 5}.__getitem__)
    with pytest.raises(OSError), PipelineRun(spark, lake):
        raise OSError("a made-up storage fault")
    assert_rows_equal(
        read_run_log(spark, lake).select("stage", "table_name", "status"),
        [
            ("silver", "news", "failed"),
            ("silver", "bills", "ok"),
            ("run", "all", "failed"),
        ],
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in name
        for name in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = MagicMock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_scratch_folder_refuses_to_delete_outside_its_root(spark):
    with ScratchFolder(spark, "other") as other_scratch, ScratchFolder(
        spark, "own"
    ) as scratch:
        sibling_path = Path(other_scratch.path.removeprefix("file:"))
        with pytest.raises(Exception, match="does not lie inside"):
            scratch.remove_subfolders(
                create_df(spark, "path string", [(f"../{sibling_path.name}",)])
            )
        assert sibling_path.exists()
    assert not sibling_path.exists()


def test_job_settings_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with job_settings(spark):
        with job_settings(spark):
            pass
        assert JOB_SETTINGS.items() <= spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf
