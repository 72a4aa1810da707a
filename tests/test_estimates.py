"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shoplake.analytics import estimates, estimates_sql
from tests.support.compare import collect_rows, run_sql


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = sorted(collect_rows(run_sql(estimates_sql.EXACT_DISTINCT_KEYS, data_dir)))
    actual = sorted(collect_rows(estimates.approx_distinct_keys(spark, data_dir)))
    assert [row[:-1] for row in actual] == [row[:-1] for row in exact]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, data_dir
):
    totals = dict(collect_rows(run_sql(estimates_sql.SORTED_BILL_TOTALS, data_dir)))
    actual = collect_rows(estimates.approx_bill_total_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (shop, len(t)) for shop, t in totals.items()
    )
    for shop, count, *values in actual:
        assert values == sorted(values)
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            min_rank = bisect_left(totals[shop], value) + 1
            max_rank = bisect_right(totals[shop], value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
