"""Tests that every query runs successfully on empty input tables."""

import inspect

import pytest

from labtrail import catalog

# Reports that return one row per step, column, node or day, regardless of the input.
FIXED_ROW_COUNTS = {
    "accessioning_step_counts": 7,
    "source_quality_report": 15,
    "process_model_discovery": 1,
    "daily_workload_forecast": 140,
}


@pytest.mark.parametrize("name", catalog.queries())
def test_query_runs_on_empty_tables(spark, empty_lab, empty_log_path, name):
    query = catalog.queries()[name]
    query_kwargs = (
        {"log_path": empty_log_path}
        if "log_path" in inspect.signature(query).parameters
        else {}
    )
    assert len(
        query(spark, empty_lab, **query_kwargs).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
