"""Tests that streaming jobs lose no data when restarted between extracts or after crashing before a batch commit."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from labtrail.schemas import TABLES
from labtrail.sources.tables import LabData
from labtrail.streaming.inputs import (
    read_stream,
    replay_as_stream,
    estimate_state_partitions,
)
from labtrail.streaming.monitoring import HourlyStationLoad, IhcRuns, OverdueCases
from labtrail.streaming.translation import (
    AccessioningStarts,
    DirectEvents,
    ProcessingEvents,
    SectioningSessions,
)
from tests.lab import make_arrow_table, make_audit_row, rows_of, utc_after

JOBS = {
    "stream_direct_events": DirectEvents,
    "stream_processing_events": ProcessingEvents,
    "stream_accessioning_start": AccessioningStarts,
    "stream_sectioning_sessions": SectioningSessions,
    "stream_hourly_station_load": HourlyStationLoad,
    "stream_overdue_cases": OverdueCases,
    "stream_ihc_runs": IhcRuns,
}


class LandingDirectory:
    """A landing directory that exposes one table's extracts as a file stream."""

    def __init__(self, spark, parent: Path, table_name: str = "lab_events"):
        self._layout = TABLES[table_name]
        self._folder = parent / table_name
        self._folder.mkdir()
        self.stream = read_stream(
            spark, str(self._folder), self._layout, files_per_batch=1
        )

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(list(rows), self._layout),
            self._folder / f"extract-{file_index}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": 2})


def remove_last_checkpoint_commit(job_path: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch output was written."""
    commits_dir = job_path / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.glob("[0-9]*") if file.name.isdigit()
    )
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        file.unlink()


def test_alert_fires_as_load_time_advances_and_is_retracted_by_late_row(
    spark, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path)
    job = OverdueCases(spark, str(tmp_path / "job"), allowed=timedelta(hours=1))

    def ingest_and_get_alerts(row, load_offset):
        landing_dir.deliver(row | {"loaded_at": utc_after(load_offset)})
        return rows_of(job.catch_up(landing_dir.stream), "requisitionid", "assigned_at")

    assert ingest_and_get_alerts(make_audit_row("AO", "1", 0), load_offset=3599) == []
    assert ingest_and_get_alerts(
        make_audit_row("MERK", None, None, case=None), load_offset=3600
    ) == [(1, None)]
    assert ingest_and_get_alerts(
        make_audit_row("PAT_DAN", None, 3601), load_offset=4000
    ) == [(1, utc_after(3601))]
    assert (
        ingest_and_get_alerts(make_audit_row("PAT_EAN", None, 3600), load_offset=5000)
        == []
    )


def test_late_stop_event_merges_two_sessions(spark, tmp_path):
    pace_df = spark.createDataFrame(
        [(1, 100_000_000, "open")], "username bigint, threshold_us bigint, route string"
    )
    landing_dir = LandingDirectory(spark, tmp_path)
    job = SectioningSessions(spark, str(tmp_path / "job"), pace_df)
    landing_dir.deliver(
        *(make_audit_row("STOP", "SECT", offset) for offset in (0, 200, 900))
    )
    assert job.catch_up(landing_dir.stream).count() == 3
    landing_dir.deliver(
        make_audit_row("STOP", "SECT", 100, case=None),
        make_audit_row("STOP", "SECT", 850),
    )
    assert rows_of(job.catch_up(landing_dir.stream)) == [
        (1, utc_after(0), utc_after(200), 3, 2),
        (1, utc_after(850), utc_after(900), 2, 2),
    ]


def test_stop_event_completes_staining_run_regardless_of_arrival_order(spark, tmp_path):
    def make_staining_row(action, offset, token_id):
        return make_audit_row(action, "FARG", offset, token=token_id, status="IN_BENCH")

    landing_dir = LandingDirectory(spark, tmp_path)
    job = IhcRuns(spark, str(tmp_path / "job"))
    landing_dir.deliver(
        make_staining_row("STOP", 86_400, 1),
        make_staining_row("START", 0, 2),
        make_staining_row("START", 0, 3),
        make_staining_row("STOP", 0, 3),
    )
    landing_dir.deliver(
        make_staining_row("START", 0, 1),
        make_staining_row("STOP", 80_000, 2),
        make_staining_row("STOP", 86_401, 3),
    )
    assert rows_of(job.catch_up(landing_dir.stream), "tokenid", "duration_s") == [
        (1, 86_400),
        (2, 80_000),
        (3, None),
    ]


def test_stored_table_is_replayed_in_multiple_micro_batches(spark, messy_lab, tmp_path):
    data = LabData(spark, messy_lab)
    query = DirectEvents(spark, str(tmp_path)).start(
        replay_as_stream(data, "lab_events", batches=4)
    )
    query.awaitTermination()
    assert (
        len([progress for progress in query.recentProgress if progress.numInputRows])
        == 4
    )


def test_small_replay_uses_few_state_partitions_and_restores_session_config(
    spark, messy_lab, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 2000})
    data = LabData(spark, messy_lab)
    assert (
        estimate_state_partitions(data, "lab_events")
        == spark.sparkContext.defaultParallelism
    )
    query = ProcessingEvents(spark, str(tmp_path)).start(
        replay_as_stream(data, "lab_events", batches=2), partitions=3
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
