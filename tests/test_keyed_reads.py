"""Tests for reading a keyed table after multiple upserts."""

from labtrail.sinks.tables import KeyedTable
from tests.lab import rows_of
from tests.plans import get_shuffle_write_metrics


def test_read_does_not_shuffle_unmodified_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(
        spark.range(0, 10_000, 1, 1).selectExpr("id", "sha2(string(id), 512) AS text"),
        "first",
    )
    table.upsert(
        spark.range(2).selectExpr("id", "'new' AS text", "id = 0 AS gone"),
        "second",
        "gone",
    )
    assert (table.read().count(), rows_of(table.read().filter("id < 2"))) == (
        9_999,
        [(1, "new")],
    )
    assert (
        sum(size for _, size in get_shuffle_write_metrics(spark, table.read().collect))
        < 20 * 10_000
    )
