"""Scalability tests for query plans: predicate pushdown, scan and shuffle counts, and partition skew from hot keys."""

import re

import pytest
from pyspark.sql import functions as F

from labtrail.mining import maps
from labtrail.operators import copies
from labtrail.operators.joins import lookup
from labtrail.operators.queueing import with_service_start
from labtrail.operators.sequences import (
    as_of_join,
    with_previous,
    with_running_aggregates,
)
from labtrail.plans import incremental
from labtrail.plans import queries as plans
from labtrail.plans.single_case import translate_case
from labtrail.plans.translation import (
    BLOCK_PICK_RULES,
    CASE_PICK_RULES,
    build_stateless_events,
    translate,
)
from labtrail.reports.custody import build_custody_periods
from labtrail.rules import accessioning, grossing, queries, sectioning
from labtrail.rules.forms import apply_pick_rules
from labtrail.sinks.log import get_case_history, read_log, write_log
from labtrail.sinks.tables import BucketedTable, CountedTable
from labtrail.sources.tables import LabData
from tests.plans import (
    LARGE_INPUT_CONF,
    get_largest_partition_fraction,
    count_operators,
    get_explain_plan,
    count_scanned_rows,
    count_shuffled_rows,
    count_lab_events_scans,
)

NUM_ROWS = 240_000


class TestPlans:
    @pytest.fixture
    def data(self, spark, sample_lab):
        return LabData(spark, sample_lab)

    def test_translation_is_lazy_and_stays_in_the_jvm(self, spark, data, capsys):
        events_df = data.events()
        access_df = data.access()
        jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
        plan = get_explain_plan(translate(events_df, access_df), capsys)
        assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
        )

    def test_rules_of_same_type_share_one_scan(self, data, capsys):
        row_rules_plan = get_explain_plan(build_stateless_events(data.events()), capsys)
        assert (
            count_operators(row_rules_plan, "Scan"),
            count_operators(row_rules_plan, "Exchange"),
        ) == (1, 0)
        pick_rules_plan = get_explain_plan(
            apply_pick_rules(data.events(), CASE_PICK_RULES + BLOCK_PICK_RULES), capsys
        )
        assert (
            count_operators(pick_rules_plan, "Scan"),
            count_operators(pick_rules_plan, "Exchange"),
        ) == (1, 1)

    def test_case_access_is_matched_without_a_join(self, data, capsys):
        for rule in (accessioning.opened_starts, grossing.starts):
            assert "Join" not in get_explain_plan(
                rule(data.events(), data.access()), capsys
            )

    def test_rule_uses_predicate_pushdown_and_column_pruning(
        self, spark, sample_lab, capsys
    ):
        plan = get_explain_plan(queries.container_retrieved(spark, sample_lab), capsys)
        assert "EqualTo(eventid,DELA)" in plan
        columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
        assert sorted(columns) == [
            "eventdate",
            "eventid",
            "eventtime",
            "requisitionid",
            "username",
        ]

    def test_translation_scans_audit_trail_three_times(self, spark, sample_lab):
        assert (
            count_lab_events_scans(spark, lambda: plans.event_log(spark, sample_lab))
            == 3
        )

    def test_change_detection_scans_audit_trail_twice(self, spark, messy_lab):
        assert (
            count_lab_events_scans(
                spark, lambda: plans.event_log_changes(spark, messy_lab).collect()
            )
            == 2
        )

    def test_quick_sectioning_skips_sessionization(self, spark, sample_lab, capsys):
        assert (
            count_operators(
                get_explain_plan(queries.sectioning_quick(spark, sample_lab), capsys),
                "Window",
            )
            == 0
        )

    def test_case_lookup_scans_small_fraction_of_log(
        self, spark, messy_log, tmp_path, settings
    ):
        settings(LARGE_INPUT_CONF)
        stored_df = read_log(spark, write_log(messy_log, str(tmp_path)))
        assert (
            0
            < count_scanned_rows(
                get_case_history(stored_df, 7), str(tmp_path), settings
            )
            < messy_log.count() / 5
        )

    def test_single_case_load_prunes_unrelated_buckets(
        self, spark, data, tmp_path, settings
    ):
        settings(LARGE_INPUT_CONF | {"parquet.page.row.count.limit": 100})
        audit_table = BucketedTable(spark, str(tmp_path))
        audit_table.append(incremental.scope_audit_trail(data.events()), "history")
        case_id = (
            data.events()
            .where("eventid = 'PAT_DAN'")
            .agg(F.max("requisitionid"))
            .first()[0]
        )
        batch_df = incremental.scope_audit_trail(
            data.events().where(f"requisitionid = {case_id} AND eventid = 'PAT_DAN'")
        )
        affected_df = incremental.Keys(batch_df).rows_of(audit_table.read())
        assert (
            0
            < count_scanned_rows(affected_df, str(tmp_path), settings)
            < audit_table.read().count() / 50
        )

    def test_counted_table_read_shuffles_only_buckets_with_retractions(
        self, spark, tmp_path, settings
    ):
        table = CountedTable(spark, str(tmp_path))
        table.append(
            spark.range(1000).selectExpr(
                "id", "int(id % 100) AS bucket", "1L AS copies"
            ),
            "first",
        )
        table.append(
            spark.range(1).selectExpr("id", "0 AS bucket", "-1L AS copies"), "second"
        )
        assert 0 < max(count_shuffled_rows(table.read(), settings)) <= 11

    def test_single_case_translation_scans_twice_and_shuffles_few_rows(
        self, spark, data, settings
    ):
        events_df = data.events()
        access_df = data.access()
        case_id = (
            events_df.where("eventid = 'PAT_DAN'")
            .agg(F.max("requisitionid"))
            .first()[0]
        )
        assert (
            count_lab_events_scans(
                spark, lambda: translate_case(events_df, access_df, case_id).collect()
            )
            == 2
        )
        case_shuffle_counts = count_shuffled_rows(
            translate_case(events_df, access_df, case_id), settings
        )
        assert (
            sum(case_shuffle_counts)
            < sum(count_shuffled_rows(translate(events_df, access_df), settings)) / 5
        )

    def test_running_totals_shuffle_input_once(self, spark, settings):
        settings(LARGE_INPUT_CONF)
        df = spark.range(20_000).selectExpr(
            "id % 2 AS key", "timestamp_seconds(id) AS at"
        )
        *other_counts, largest_count = sorted(
            count_shuffled_rows(
                with_running_aggregates(df, ["key"], ["at"], {"n": ("sum", "1")}),
                settings,
            )
        )
        assert largest_count == 20_000 and sum(other_counts) < 200

    def test_as_of_join_scans_input_once(self, data, settings):
        left_df = (
            data.events()
            .where("happened_at IS NOT NULL")
            .select("requisitionid", "happened_at")
        )
        right_df = data.access().selectExpr("requisitionid", "happened_at AS opened_at")
        result_df = as_of_join(
            left_df, right_df, ["requisitionid"], "happened_at", "opened_at"
        )
        assert (
            count_scanned_rows(result_df, "lab_events", settings)
            == data.events().count()
        )


class TestHotKeys:
    @pytest.fixture
    def rows(self, spark, settings):
        """Generate a year of skewed STOP events, a third of which share the same case, block and user."""
        settings(LARGE_INPUT_CONF)
        skewed_key_expr = "IF(id % 3 = 0, 0, id % 5003)"
        return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
            *(
                f"{skewed_key_expr} AS {name}"
                for name in ("requisitionid", "tokenid", "username")
            ),
            f"timestamp_seconds(1704067200 + pmod(xxhash64(id), {365 * 86_400})) AS happened_at",
            "'SECT' AS eventcategory",
            "'STOP' AS eventid",
            "'SNHIST' AS status",
            "'W' AS workstation",
            "60 AS event_name",
        )

    def test_sequence_operators_avoid_partition_skew(self, rows):
        keys = ["requisitionid"]
        order_columns = ["happened_at"]
        right_df = rows.selectExpr("requisitionid", "happened_at AS marked_at")
        result_dfs = [
            with_previous(rows, keys, order_columns).where("previous IS NOT NULL"),
            with_running_aggregates(
                rows, keys, order_columns, {"place": ("sum", "1")}
            ).where("place > 0"),
            as_of_join(
                rows.select(*keys, *order_columns),
                right_df,
                keys,
                "happened_at",
                "marked_at",
            ).where("marked_at IS NOT NULL"),
            maps.transitions(rows, keys),
        ]
        assert [get_largest_partition_fraction(df) < 0.12 for df in result_dfs] == [
            True
        ] * len(result_dfs)

    def test_join_to_aggregate_on_same_key_avoids_partition_skew(self, rows):
        counts_df = rows.groupBy("requisitionid").count()
        assert (
            get_largest_partition_fraction(
                lookup(rows, counts_df, ["requisitionid"]).where(
                    "unix_seconds(happened_at) > count"
                )
            )
            < 0.12
        )

    def test_queueing_and_custody_periods_avoid_partition_skew(self, rows):
        visits_df = rows.selectExpr(
            "requisitionid", "unix_seconds(happened_at) AS arrival", "100 AS work"
        ).distinct()
        scheduled_df = with_service_start(
            visits_df, ["requisitionid"], ["arrival"], F.expr("arrival div 3600")
        )
        assignments_df = rows.withColumns(
            {"eventid": F.lit("PAT_DAN"), "info": F.expr("string(second(happened_at))")}
        )
        assert get_largest_partition_fraction(scheduled_df.where("turn > 0")) < 0.12
        assert (
            get_largest_partition_fraction(build_custody_periods(assignments_df)) < 0.12
        )

    def test_sectioning_avoids_partition_skew(self, rows):
        assert (
            get_largest_partition_fraction(sectioning.build_estimated_events(rows))
            < 0.12
        )

    def test_expanding_heavily_duplicated_row_avoids_partition_skew(self, rows):
        duplicated_df = rows.withColumn(
            "happened_at", F.expr("IF(username = 0, NULL, happened_at)")
        )
        assert (
            get_largest_partition_fraction(
                copies.expand_duplicates(
                    copies.collapse_duplicates(duplicated_df), batch=1000
                )
            )
            < 0.12
        )

    def test_largest_case_is_written_by_multiple_tasks(self, spark, rows, tmp_path):
        stored_df = spark.read.parquet(write_log(rows, str(tmp_path)))
        assert (
            max(
                row["count"]
                for row in stored_df.groupBy(F.input_file_name()).count().collect()
            )
            < 0.12 * NUM_ROWS
        )
