"""Tests for the partitioning and file layout of events in the object-centric export."""

from pyspark.sql import functions as F

from labtrail.operators import copies
from labtrail.schemas import TABLES
from labtrail.sinks import objects
from tests.compare import assert_same_rows
from tests.lab import make_dataframe, make_event_log
from tests.plans import LARGE_INPUT_CONF, count_shuffled_rows


def test_short_case_events_are_colocated_in_one_file(spark, tmp_path, settings):
    settings(LARGE_INPUT_CONF)
    tokens_df, codes_df = (
        make_dataframe(spark, [], TABLES[name])
        for name in ("specimen_tokens", "activity_codes")
    )
    objects.export_objects(
        make_event_log(spark, [[20, 30, 40, 50]] * 50),
        tokens_df,
        codes_df,
        str(tmp_path),
    )
    links_df = objects.read_objects_export(spark, str(tmp_path))["event_object"]
    assert (
        links_df.count(),
        links_df.select("ocel_object_id", "_metadata.file_name").distinct().count(),
    ) == (200, 50)


def test_duplicates_are_preaggregated_before_single_shuffle(spark, settings):
    df = spark.range(0, 9000, 1, 1).selectExpr(
        "nullif(id % 3, 0) AS key", "CAST(id % 2 AS decimal(20, 0)) AS item"
    )
    assert_same_rows(
        copies.collapse_duplicates_partitioned(df, F.xxhash64("key")),
        copies.collapse_duplicates(df),
    )
    assert count_shuffled_rows(
        copies.collapse_duplicates_partitioned(df, F.xxhash64("key")), settings
    ) == [6]
