"""Tests for the Bloom filters used to select rows for a large key set without a shuffle."""

from pyspark.sql import functions as F

from labtrail.operators import sieves
from labtrail.plans import incremental
from labtrail.plans.translation import translate
from labtrail.sources.tables import LabData
from tests.compare import assert_same_rows
from tests.plans import LARGE_INPUT_CONF, count_shuffled_rows


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "WORDS", 8)
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key")
    key_hash = F.xxhash64("key")
    bloom_filter = sieves.build_bloom_filter(
        df.filter("key IS NULL OR key < 100"), key_hash
    )
    matched_keys = [
        row.key for row in sieves.passing(df, bloom_filter, key_hash).collect()
    ]
    rejected_keys = [
        row.key
        for row in sieves.filter_definite_misses(df, bloom_filter, key_hash).collect()
    ]
    assert {None, *range(1, 100)} < set(matched_keys)
    assert (
        len(matched_keys) < 500
        and len(matched_keys + rejected_keys)
        == len({*matched_keys, *rejected_keys})
        == 2000
    )


def test_history_lookup_for_affected_keys_avoids_shuffle(spark, settings):
    settings(LARGE_INPUT_CONF)
    history_df = spark.range(3000).selectExpr(
        "'case' AS scope", "id % 1000 AS key", "int(id % 10) AS bucket"
    )
    affected_keys = incremental.Keys(history_df.filter("key < 20"))
    assert affected_keys.rows_of(history_df).count() == 60
    assert count_shuffled_rows(affected_keys.rows_of(history_df), settings) == []


def test_reprocessing_false_positive_keys_does_not_change_result(
    spark, messy_lab, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieves, "WORDS", 4)
    data = LabData(spark, messy_lab)
    log = incremental.IncrementalLog(spark, str(tmp_path))
    is_late = F.expr("pmod(xxhash64(eventtime), 20) = 0")
    for label, batch_filter in (("first", ~is_late), ("late", is_late)):
        log.apply(
            label,
            data.events().filter(batch_filter),
            data.access().filter(batch_filter),
        )
    assert_same_rows(log.read(), translate(data.events(), data.access()))
