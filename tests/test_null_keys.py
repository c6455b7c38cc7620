"""Tests that null join keys do not cause data skew."""

import pytest

from labtrail.operators.joins import lookup
from tests.plans import (
    LARGE_INPUT_CONF,
    get_largest_partition_fraction,
    count_shuffled_rows,
)


@pytest.fixture
def sides(spark, settings):
    """Return both join inputs. Half of the left rows have a null key, too few to trigger AQE skew join splitting."""
    settings(
        LARGE_INPUT_CONF
        | {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m"}
    )
    left_df = spark.range(0, 24_000, 1, 24).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id) AS key"
    )
    return left_df, spark.range(12_000).selectExpr(
        "nullif(id, 0) AS key", "id AS owner"
    )


@pytest.mark.parametrize(("how", "kept"), [("left", 24_000), ("left_anti", 18_000)])
def test_null_keys_do_not_skew_partitions(sides, how, kept):
    joined_df = lookup(*sides, ["key"], how)
    assert (joined_df.count(), joined_df.filter("key IS NULL").count()) == (
        kept,
        12_000,
    )
    assert get_largest_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_null_keys_are_filtered_before_shuffle(sides, how, settings):
    assert lookup(*sides, ["key"], how).count() == 6_000
    assert max(count_shuffled_rows(lookup(*sides, ["key"], how), settings)) == 12_000
