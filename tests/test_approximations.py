"""Tests that approximate results match the exact SQL definitions within their stated error bounds."""

import math

import pytest

from labtrail.definitions import get_definition_sql
from labtrail.reports.queries import approx_distinct_cases, approx_step_gap_quantiles
from labtrail.rules.queries import approx_sectioning_item_time
from tests.compare import run_sql


def get_quantile_bounds(values, quantile: float) -> tuple[float, float]:
    """Return the lower and upper bounds of a quantile, allowing a 1% rank error."""
    sorted_values = sorted(values)
    lower_rank = math.floor((quantile - 0.01) * len(values))
    upper_rank = math.ceil((quantile + 0.01) * len(values))
    return sorted_values[max(1, lower_rank) - 1], sorted_values[upper_rank - 1]


def test_approx_distinct_counts_are_within_tolerance(spark, any_lab):
    exact_rows = run_sql(any_lab, get_definition_sql("station_volumes")).to_pylist()
    approx_by_key = {
        (row.eventcategory, row.month_start): row
        for row in approx_distinct_cases(spark, any_lab).collect()
    }
    assert len(approx_by_key) == len(exact_rows)
    for expected in exact_rows:
        row = approx_by_key[expected["eventcategory"], expected["month_start"]]
        assert row.row_count == expected["row_count"]
        for column in ("cases", "tokens"):
            assert row[column] == pytest.approx(
                expected[column], rel=0.03, abs=1 if expected[column] else 0
            )
