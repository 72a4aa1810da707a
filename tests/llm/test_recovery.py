"""Fault tolerance of jobs whose tasks fail and are retried, as happens on executor loss."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from shoplake.llm.jaccard_join import drop_near_duplicates
from shoplake.llm.mixing import plan_mix
from shoplake.llm.repeats import remove_duplicate_substrings
from shoplake.scratch import get_shared_folder
from tests.llm.corpora import documents, generate_text
from tests.support.compare import assert_rows_equal, collect_rows

JOBS = {
    "repeats": lambda df: remove_duplicate_substrings(df).drop("spans"),
    "jaccard": drop_near_duplicates,
    "mix": lambda df: plan_mix(df, (5, 2, 1)).usage(),
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_preserve_results_and_temp_tables_are_cleaned_up(spark, name):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of an executor")

    rows = [
        (n, f"{generate_text(n % 20)} end{n % 30}", "en", "abc"[n % 3])
        for n in range(45)
    ]
    df = documents(spark, rows).coalesce(2)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert_rows_equal(JOBS[name](flaky_df), collect_rows(JOBS[name](df)))
    assert not list(Path(get_shared_folder(spark)).glob(f"{name}-*"))
