"""Tests for the time-ordered log, case lookups and the pseudonymized research release."""

import hmac
from dataclasses import astuple
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labtrail.schemas import EVENT_LOG, UNSIGNED_ID
from labtrail.sinks import queries
from labtrail.sinks.log import TIME_ORDER, head, write_log
from labtrail.sinks.lookups import MAX_CASE_ID, look_up_cases
from labtrail.sinks.release import pseudonym, write_release
from labtrail.sinks.timeline import read_timeline, write_timeline
from tests.compare import assert_same_rows
from tests.lab import make_dataframe, make_event_log, rows_of, utc_after

# Dummy secret, used only in these tests.
SECRET = "correct horse battery staple"


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


class TestTimeline:
    def test_rows_are_sorted_by_time_across_files(
        self, spark, messy_log, tmp_path, settings
    ):
        settings(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": 12,
            }
        )
        files = sorted(
            Path(write_timeline(messy_log, str(tmp_path / "log"))).glob("*.parquet")
        )
        stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(files) > 1
        assert stored_rows == sorted(
            stored_rows,
            key=lambda row: [(row[name] is not None, row[name]) for name in TIME_ORDER],
        )

        timeline_df = read_timeline(spark, str(tmp_path / "log"))
        ordered_rows = timeline_df.orderBy("row_no").toArrow().to_pylist()
        assert ordered_rows == [
            {"row_no": row_no} | row for row_no, row in enumerate(stored_rows, 1)
        ]
        assert [row for row in stored_rows if row["happened_at"]][:20] == head(
            messy_log
        ).toArrow().to_pylist()
        assert_same_rows(timeline_df.drop("row_no"), messy_log)

    def test_overwrite_removes_previous_output_files(self, spark, tmp_path):
        output_dir = tmp_path / "log"
        previous_files = read_file_contents(
            Path(write_timeline(make_event_log(spark, [[20, 30]]), str(output_dir)))
        )
        write_timeline(make_event_log(spark, [[85]]), str(output_dir))
        assert pq.read_table(output_dir)["event_name"].to_pylist() == [85]
        assert not [
            file for file in previous_files if "parquet" in file.name and file.exists()
        ]


class TestLookups:
    @pytest.fixture
    def log(self, spark):
        rows = [
            (1, 30, utc_after(9)),
            (1, 20, utc_after(0)),
            (1, 20, utc_after(0)),
            (1, 85, None),
            (2, 40, utc_after(5)),
            (None, 60, utc_after(1)),
        ]
        return make_dataframe(
            spark,
            [
                {"requisitionid": case_id, "event_name": activity, "happened_at": ts}
                for case_id, activity, ts in rows
            ],
            EVENT_LOG,
        )

    def test_each_lookup_returns_time_ordered_events_and_reports_latency(
        self, spark, log, tmp_path
    ):
        original_contents = read_file_contents(
            Path(write_log(log, str(tmp_path / "log")))
        )
        results_df, report = look_up_cases(
            spark, str(tmp_path / "log"), [2, MAX_CASE_ID, 1, None, 2]
        )
        actual = [(row.request_no, row.event_name) for row in results_df.collect()]
        assert actual == [(1, 40), (3, 85), (3, 20), (3, 20), (3, 30), (5, 40)]
        assert [lookup.events for lookup in report] == [1, 0, 4, 0, 1]
        assert all(lookup.seconds > 0 for lookup in report)
        assert read_file_contents(tmp_path / "log") == original_contents

    def test_handles_max_unsigned_id_and_empty_request_list(self, spark, log, tmp_path):
        unsigned_df = log.withColumn(
            "requisitionid", F.lit(str(MAX_CASE_ID)).cast(UNSIGNED_ID)
        )
        path = write_log(unsigned_df, str(tmp_path / "log"))
        assert [
            lookup.events
            for lookup in look_up_cases(spark, path, [MAX_CASE_ID, MAX_CASE_ID - 1])[1]
        ] == [6, 0]
        assert look_up_cases(spark, path, [])[0].count() == 0


class TestRelease:
    @pytest.fixture
    def log(self, spark):
        """Return a log where cases 1 and 2 follow 20>30, case 3 follows 30>20, and 4 and 5 have only a start event."""
        rows = [
            (1, 20, 1, -59.5, 7),
            (1, 20, 2, 0, 7),
            *[(1, 30, 2, 120, None)] * 2,
            (1, 40, 2, None, 7),
            (2, 30, 2, 500, 7),
            (2, 20, 2, 500, 8),
            (3, 30, 2, 0, 7),
            (3, 20, 2, 1, 7),
            *[(case_id, 20, 1, 0, 7) for case_id in (4, 5)],
            (None, 30, 2, 0, 7),
            (None, 20, 2, 1, 7),
        ]
        events = [
            {
                "requisitionid": case_id,
                "token_id": case_id,
                "token_type": 0,
                "event_name": activity,
                "event_type": event_type,
            }
            | {
                "happened_at": None if offset is None else utc_after(offset),
                "username": user,
            }
            for case_id, activity, event_type, offset, user in rows
        ]
        return make_dataframe(spark, events, EVENT_LOG)

    @staticmethod
    def alias(column: str, value: int | None, secret: str = SECRET) -> str | None:
        return (
            value
            and hmac.new(
                secret.encode(), f"{column}:{value}".encode(), "sha256"
            ).hexdigest()[:32]
        )

    def test_frequent_variants_are_released_with_hmac_pseudonyms(
        self, spark, log, tmp_path
    ):
        assert astuple(write_release(log, str(tmp_path / "out"), SECRET, k=2)) == (
            2,
            6,
            3,
            7,
        )
        events = [
            (1, 7, 20, 1, 0),
            (1, 7, 20, 2, 0),
            *[(1, None, 30, 2, 2)] * 2,
            (2, 7, 30, 2, 0),
            (2, 8, 20, 2, 0),
        ]
        expected = [
            (
                self.alias("requisitionid", case_id),
                self.alias("token_id", case_id),
                self.alias("username", user),
            )
            + ("20>30", activity, event_type, 0, minutes)
            for case_id, user, activity, event_type, minutes in events
        ]
        assert sorted(
            rows_of(spark.read.parquet(str(tmp_path / "out"))), key=str
        ) == sorted(expected, key=str)
        assert not any(
            SECRET.encode() in content
            for content in read_file_contents(tmp_path).values()
        )

    def test_new_release_overwrites_previous_release(self, spark, log, tmp_path):
        write_release(log, str(tmp_path / "out"), SECRET, k=1)
        assert astuple(write_release(log, str(tmp_path / "out"), SECRET, k=3)) == (
            0,
            0,
            5,
            13,
        )
        assert pq.read_table(tmp_path / "out").num_rows == 0

    @pytest.mark.parametrize("secret", ["x", "å" * 32, "long" * 50])
    def test_secret_of_any_length_does_not_leak_into_query_plan(
        self, spark, secret, capsys
    ):
        pseudonyms_df = spark.range(1, 2).select(pseudonym(spark, "id", secret))
        assert rows_of(pseudonyms_df) == [(self.alias("id", 1, secret),)]
        pseudonyms_df.explain("extended")
        assert "0x" not in capsys.readouterr().out

    @pytest.mark.parametrize("secret, k", [("", 5), (SECRET, 0)])
    def test_rejects_empty_secret_or_zero_k(self, log, tmp_path, secret, k):
        with pytest.raises(ValueError):
            write_release(log, str(tmp_path / "out"), secret, k)
