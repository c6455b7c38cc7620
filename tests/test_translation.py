"""Tests for the batch jobs: written output, row ordering and error handling."""

import logging
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labtrail.plans import queries, translation
from labtrail.plans.single_case import translate_case
from labtrail.plans.translation import run_accessioning, run_translation, translate
from labtrail.rules.accessioning import MANUAL
from labtrail.schemas import EVENT_LOG, SchemaError
from labtrail.sinks.log import get_case_history, get_case_events, head, read_log
from labtrail.sources.tables import LabData
from tests.compare import assert_same_rows
from tests.lab import make_audit_row, rows_of, utc_after, write_lab_tables


def translate_lab(spark, lab_dir, output_path, **options):
    data = LabData(spark, lab_dir)
    return run_translation(
        spark,
        data.path("lab_events"),
        data.path("case_access"),
        str(output_path),
        **options,
    )


def sort_nulls_first(values):
    return sorted(values, key=lambda value: (value is not None, value))


def test_log_is_clustered_by_case(spark, messy_lab, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = sorted(Path(translate_lab(spark, messy_lab, tmp_path)).glob("*.parquet"))
    case_ids = [
        case_id
        for file in files
        for case_id in pq.read_table(file)["requisitionid"].to_pylist()
    ]
    assert len(files) > 1
    assert case_ids == sort_nulls_first(case_ids)
    assert dict(read_log(spark, str(tmp_path)).dtypes) == EVENT_LOG


def test_run_overwrites_output_and_warns_without_sectioning_events(
    spark, tmp_path, caplog
):
    for offset_s in (1, 2):
        lab_dir = write_lab_tables(
            tmp_path / f"lab-{offset_s}",
            lab_events=[make_audit_row("AO", "1", offset_s)],
        )
        with caplog.at_level(logging.WARNING):
            translate_lab(spark, lab_dir, tmp_path / "log", zone="UTC")
    assert rows_of(
        spark.read.parquet(str(tmp_path / "log")), "event_name", "happened_at"
    ) == [(20, utc_after(3602))]
    assert pq.read_table(tmp_path / "log")["happened_at"].to_pylist() == [
        utc_after(3602)
    ]
    assert caplog.text.count("no sectioning event") == 2


def test_invalid_input_schema_raises_before_writing_output(spark, tmp_path):
    lab_dir = write_lab_tables(
        tmp_path / "lab", lab_events=[make_audit_row("AO", "1", 0)]
    )
    table = pq.read_table(f"{lab_dir}/lab_events.parquet").drop_columns(
        ["status", "eventdate"]
    )
    pq.write_table(
        table.append_column("eventdate", [["today"]]), f"{lab_dir}/lab_events.parquet"
    )
    with pytest.raises(
        SchemaError,
        match=r"eventdate is string, not date; column status \(string\) is missing",
    ):
        translate_lab(spark, lab_dir, tmp_path / "log")
    assert not (tmp_path / "log").exists()


def test_output_is_independent_of_row_order_join_strategy_and_session_time_zone(
    spark, messy_lab, messy_log, settings
):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    data = LabData(spark, messy_lab)
    events_df, access_df = (
        df.repartition(5).sortWithinPartitions(F.rand(1))
        for df in (data.events(), data.access())
    )
    assert_same_rows(translate(events_df, access_df), messy_log)


@pytest.mark.parametrize("is_manual", [False, True])
def test_single_case_translation_matches_full_log(spark, any_lab, is_manual):
    data = LabData(spark, any_lab)
    events_df = data.events()
    access_df = data.access()
    log_df = translation.get_materialized_log(data, None)
    cases_df = events_df.groupBy("requisitionid").agg(
        F.expr(f"count_if({MANUAL}) > 0 AS manual"), F.expr("count(*) AS size")
    )
    for case in (
        cases_df.filter(f"manual = {is_manual}")
        .dropna()
        .orderBy(F.desc("size"), "requisitionid")
        .take(2)
    ):
        assert_same_rows(
            translate_case(events_df, access_df, case[0]),
            get_case_events(log_df, case[0]),
        )


def test_run_cleans_up_intermediate_tables(spark, messy_lab, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    translate_lab(spark, messy_lab, tmp_path)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_stored_log_is_read_only_when_log_path_is_given(spark, tmp_path):
    lab_dir = write_lab_tables(tmp_path, lab_events=[make_audit_row("AO", "1", 1)])
    stale_log_path = translate_lab(spark, lab_dir, tmp_path / "event_log.parquet")
    write_lab_tables(tmp_path, lab_events=[make_audit_row("AO", "1", 2)])
    assert rows_of(queries.event_log_preview(spark, lab_dir), "happened_at") == [
        (utc_after(2),)
    ]
    assert rows_of(
        queries.event_log_preview(spark, lab_dir, log_path=stale_log_path),
        "happened_at",
    ) == [(utc_after(1),)]


def test_source_paths_accept_glob_patterns(spark, messy_lab, messy_log):
    log_df = translation.translate_files(
        spark, f"{messy_lab}/lab_*.parquet", f"{messy_lab}/case_*.parquet"
    )
    assert_same_rows(log_df, messy_log)


def test_accessioning_output_is_sorted_by_timestamp(spark, messy_lab):
    data = LabData(spark, messy_lab)
    timestamps = run_accessioning(
        spark, data.path("lab_events"), data.path("case_access")
    ).toArrow()["happened_at"]
    assert timestamps.to_pylist() == sort_nulls_first(timestamps.to_pylist())


def test_head_and_case_history_are_sorted_by_timestamp(messy_log):
    log_df = messy_log
    head_timestamps = head(log_df, 30).toArrow()["happened_at"].to_pylist()
    assert (
        head_timestamps == [ts for (ts,) in rows_of(log_df, "happened_at") if ts][:30]
    )
    history_timestamps = (
        get_case_history(log_df, 0).toArrow()["happened_at"].to_pylist()
    )
    assert history_timestamps == sort_nulls_first(history_timestamps)
    assert history_timestamps[0] is None


def test_case_lookup_supports_full_uint64_range(spark):
    max_uint64 = 2**64 - 1
    rows = [
        (Decimal(max_uint64), utc_after(0)),
        (Decimal(max_uint64 - 1), utc_after(0)),
        (None, utc_after(0)),
    ]
    log_df = spark.createDataFrame(
        rows, "requisitionid decimal(20,0), happened_at timestamp"
    )
    assert rows_of(get_case_history(log_df, max_uint64), "requisitionid") == [
        (max_uint64,)
    ]
    assert get_case_history(log_df, 5).count() == 0
    signed_log_df = spark.createDataFrame(
        [(-1, utc_after(0))], "requisitionid bigint, happened_at timestamp"
    )
    assert get_case_history(signed_log_df, max_uint64).count() == 0
