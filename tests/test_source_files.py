"""Tests for source export conversion and the end-to-end pipeline from exports to a stored event log."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labtrail import schemas
from labtrail.plans import end_to_end, translation
from labtrail.sinks.log import read_log
from labtrail.sources.convert import convert_file, convert_files
from tests.lab import (
    make_audit_row,
    generate_messy_tables,
    opening,
    rows_of,
    write_source_export,
)


def test_conversion_preserves_time_and_id_precision(spark, tmp_path):
    source_data = {
        "id": pa.array([2**64 - 1, 0, None], pa.uint64()),
        "small": pa.array([2**32 - 1, 0, None], pa.uint32()),
        "signed at": pa.array([86_399_999_999_999, 0, None], pa.time64("ns")),
        "micros": pa.array([1, 0, None], pa.time64("us")),
        "millis": pa.array([1, 0, None], pa.time32("ms")),
        "day": pa.array([date(2024, 2, 29), date(1900, 1, 1), None]),
        "text": [' "Ø"\n', "", None],
    }
    pq.write_table(pa.table(source_data), tmp_path / "export.parquet")
    output_dir = convert_file(
        spark, str(tmp_path / "export.parquet"), str(tmp_path / "converted")
    )
    assert rows_of(spark.read.parquet(output_dir)) == [
        (None,) * 7,
        (0, 0, "0", "0", "0", date(1900, 1, 1), ""),
        (
            2**64 - 1,
            2**32 - 1,
            "86399999999999",
            "1000",
            "1000000",
            date(2024, 2, 29),
            ' "Ø"\n',
        ),
    ]


@pytest.mark.parametrize(
    ("table", "layout", "column"),
    [
        ("lab_events", schemas.AUDIT_TRAIL, "eventid"),
        ("case_access", schemas.CASE_ACCESS, "requisitionid"),
    ],
)
def test_converted_files_are_clustered(
    spark, tmp_path, settings, table, layout, column
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_path = write_source_export(
        generate_messy_tables(seed=2, size=500)[table],
        layout,
        tmp_path / "export.parquet",
    )
    files = Path(convert_file(spark, export_path, str(tmp_path / "converted"))).glob(
        "*.parquet"
    )
    values_per_file = [set(pq.read_table(file)[column].to_pylist()) for file in files]
    assert len(values_per_file) > 1
    assert sum(map(len, values_per_file)) == len(set().union(*values_per_file))


def test_conversion_overwrites_existing_output(spark, tmp_path):
    for case_id in (1, 2):
        export_path = write_source_export(
            [opening(0, case=case_id)],
            schemas.CASE_ACCESS,
            tmp_path / f"{case_id}.parquet",
            id_offset=0,
        )
        convert_files(spark, [(export_path, str(tmp_path / "converted"))])
    assert rows_of(
        spark.read.parquet(str(tmp_path / "converted")), "requisitionid"
    ) == [(2,)]
    assert pq.read_table(tmp_path / "converted")["requisitionid"].to_pylist() == [2]


@pytest.mark.parametrize(
    "target", ["exports", "exports/access", "exports/access/converted"]
)
def test_rejects_overlapping_source_and_target_paths(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps"):
        convert_files(
            spark,
            [
                ("events", f"{tmp_path}/{target}"),
                (f"file://{tmp_path}/exports/access", "other"),
            ],
        )


def test_rejects_duplicate_target_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="target of its own"):
        convert_files(
            spark, [("events", f"{tmp_path}/out"), ("access", f"{tmp_path}/out/")]
        )


def test_converted_schema_is_validated_before_translation(spark, tmp_path):
    incomplete_schema = {
        name: dtype for name, dtype in schemas.AUDIT_TRAIL.items() if name != "tokenid"
    }
    events_path = write_source_export(
        [make_audit_row("AO", "1", 0)], incomplete_schema, tmp_path / "events.parquet"
    )
    access_path = write_source_export(
        [], schemas.CASE_ACCESS, tmp_path / "access.parquet"
    )
    with pytest.raises(schemas.SchemaError, match="tokenid"):
        end_to_end.run_end_to_end(
            spark, events_path, access_path, str(tmp_path / "output")
        )
    assert not (tmp_path / "output" / "log").exists()


def test_rules_receive_bigint_ids_and_log_preserves_full_uint64_range(
    spark, tmp_path, monkeypatch
):
    case_ids = [-(2**63), -1, 0, 2**63 - 1]
    rows = [make_audit_row("AO", "1", 10, case=case_id) for case_id in case_ids]
    events_path = write_source_export(
        rows, schemas.AUDIT_TRAIL, tmp_path / "events.parquet"
    )
    access_path = write_source_export(
        [], schemas.CASE_ACCESS, tmp_path / "access.parquet"
    )
    original_translate = translation.translate
    observed_dtypes = set()

    def translate_spy(*source_dfs):
        observed_dtypes.update(dict(df.dtypes)["requisitionid"] for df in source_dfs)
        return original_translate(*source_dfs)

    monkeypatch.setattr(translation, "translate", translate_spy)
    log_df = read_log(
        spark,
        end_to_end.run_end_to_end(
            spark, events_path, access_path, str(tmp_path / "output")
        ),
    )
    assert rows_of(log_df, "requisitionid", "token_id") == [
        (case_id + 2**63,) * 2 for case_id in case_ids
    ]
    assert observed_dtypes == {"bigint"}
