"""Tests for atomic commits, exactly-once table writes, and cleanup that deletes only working directories."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labtrail import workspace
from labtrail.sinks.commits import CommitLog
from labtrail.sinks.tables import AppendTable, CountedTable, KeyedTable
from tests.lab import rows_of


class TestCommits:
    def test_rejects_commit_based_on_stale_version(self, spark, tmp_path):
        commit_log = CommitLog(spark, str(tmp_path))
        base_commit = commit_log.latest()
        commit_log.commit(base_commit, [], "quicker", {})
        with pytest.raises(RuntimeError, match="another run"):
            commit_log.commit(base_commit, [], "slower", {})

    def test_labels_support_special_characters(self, spark, tmp_path):
        table = AppendTable(spark, str(tmp_path))
        table.append(spark.range(1), "2024/07 *[a]: ø")
        assert table.has("2024/07 *[a]: ø")
        assert not table.has("*")


class TestTables:
    def test_append_is_idempotent_per_label_and_rejects_schema_changes(
        self, spark, tmp_path
    ):
        table = AppendTable(spark, str(tmp_path))
        for label in ("a", "b", "a"):
            table.append(spark.range(1), label)
        assert rows_of(table.read()) == [(0,), (0,)]
        with pytest.raises(ValueError, match="columns"):
            table.append(spark.range(1).selectExpr("string(id) AS id"), "c")

    def test_negative_counts_retract_rows(self, spark, tmp_path):
        table = CountedTable(spark, str(tmp_path))
        schema = "text string, bucket int, copies bigint"
        table.append(
            spark.createDataFrame(
                [("a", 0, 3), (None, 0, 1), ("b", 1, 1), ("c", 1, 2)], schema
            ),
            "first",
        )
        table.append(
            spark.createDataFrame([("a", 0, -1), (None, 0, -1)], schema), "second"
        )
        assert rows_of(table.read(), "text") == [("a",), ("a",), ("b",), ("c",), ("c",)]

    def test_upserts_and_deletions_survive_compaction(self, spark, tmp_path):
        table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2), {}
        batches = [[(key, 0, False) for key in [None, *range(2000)]]]
        batches += [
            [(1, 1, True), (None, 1, False)],
            [(2, None, False)],
            [(3, 3, True)],
            [(3, 4, False)],
        ]
        for batch_id, batch in enumerate(batches):
            table.upsert(
                spark.createDataFrame(batch, "key int, value int, gone boolean"),
                f"batch-{batch_id}",
                "gone",
            )
            expected |= {key: value for key, value, _ in batch}
            expected = {
                key: value
                for key, value in expected.items()
                if (key, value, True) not in batch
            }
            assert dict(rows_of(table.read())) == expected
            assert len(table.commits.latest().parts) <= 2
        table.compact()
        assert dict(rows_of(table.read())) == expected
        assert table.stored().count() == len(expected)

    def test_merge_aggregates_new_and_existing_rows(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        for label, rows in [
            ("a", [(1, 1), (1, 2), (None, 5)]),
            ("b", [(None, 5), (2, 7)]),
            ("b", [(1, 100)]),
        ]:
            table.merge(
                spark.createDataFrame(rows, "key int, total bigint"),
                [F.sum("total").alias("total")],
                label,
            )
        assert rows_of(table.read()) == [(None, 10), (1, 3), (2, 7)]


class TestWorkspace:
    def test_intermediate_tables_remain_in_checkpoint_directory_until_cleanup(
        self, spark
    ):
        checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
        retained_df = workspace.materialize(spark.range(3), "kept")
        with workspace.cleaning_up(spark):
            stage = workspace.MaterializedStage(
                spark.range(4), "passing", F.sum("id").alias("total")
            )
            assert stage.measures == {"total": 6}
            assert len(list(checkpoint_dir.glob("labtrail-passing-*"))) == 1
        assert not list(checkpoint_dir.glob("labtrail-passing-*"))
        assert retained_df.count() == 3

    def test_discard_rejects_non_workspace_directory(self, spark, tmp_path):
        with pytest.raises(ValueError, match="not a working folder"):
            workspace.discard(spark, str(tmp_path))
        assert tmp_path.exists()
