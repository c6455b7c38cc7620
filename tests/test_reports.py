"""Tests for slide traces, queues, shifts and multi-user duplicates, using hand-computed examples."""

from collections import defaultdict
from datetime import timedelta

from labtrail.mining import queries, queues, slides
from labtrail.quality.inputs import find_multi_user_duplicates
from labtrail.reports.staff import infer_shifts
from labtrail.schemas import EVENT_LOG, TABLES
from tests.lab import (
    make_audit_row,
    make_dataframe,
    generate_messy_tables,
    rows_of,
    trail,
    utc_after,
)


def test_restained_slide_inherits_from_block_and_cyclic_slide_only_from_case(spark):
    token_rows = [(10, 1, None), (20, 2, 10), (30, 3, 20), (31, 3, 30), (32, 3, 32)]
    tokens = [
        {"tokenid": token_id, "token_type": token_type, "parent_tokenid": parent_id}
        for token_id, token_type, parent_id in token_rows
    ]
    event_rows = [
        (0, 1, 20, 0),
        (2, 20, 60, 10),
        (2, 20, 60, 25),
        (3, 30, 70, 20),
        (3, 31, 71, 40),
        (0, 1, 80, 30),
    ]
    events = [
        {
            "token_type": token_type,
            "token_id": token_id,
            "event_name": activity,
            "event_type": 2,
            "happened_at": utc_after(offset),
        }
        for token_type, token_id, activity, offset in event_rows
    ]
    tokens_df = make_dataframe(
        spark,
        [token | {"requisitionid": 1} for token in tokens],
        TABLES["specimen_tokens"],
    )
    actual = rows_of(
        slides.build_slide_traces(make_dataframe(spark, events, EVENT_LOG), tokens_df),
        "slide_id",
        "seq_no",
        "event_name",
    )
    traces = {
        target_id: [
            activity for slide_id, _, activity in actual if slide_id == target_id
        ]
        for target_id in (30, 31, 32)
    }
    assert traces == {30: [20, 60, 70, 80], 31: [20, 60, 80, 71], 32: [20, 80]}


def test_slide_journeys_match_reference_traversal(spark, messy_lab, messy_log):
    tokens_by_id = {
        token["tokenid"]: token
        for token in generate_messy_tables(seed=1)["specimen_tokens"]
    }
    completed_df = messy_log.filter(
        "event_type IN (0, 2) AND happened_at IS NOT NULL AND token_id IS NOT NULL"
    )
    histories, expected = defaultdict(dict), []
    for ts, activity, *token_key in rows_of(
        completed_df, "happened_at", "event_name", "token_type", "token_id"
    ):
        histories[tuple(token_key)].setdefault(activity, ts)
    for slide in (token for token in tokens_by_id.values() if token["token_type"] == 3):
        ancestor = slide
        for _ in tokens_by_id:
            ancestor = (
                tokens_by_id.get(ancestor["parent_tokenid"])
                if ancestor and ancestor["token_type"] == 3
                else ancestor
            )
        block_id = (
            ancestor["tokenid"] if ancestor and ancestor["token_type"] == 2 else None
        )
        lineage_keys = [
            (0, slide["requisitionid"]),
            (2, block_id),
            (3, slide["tokenid"]),
        ]
        steps = sorted(
            (ts, activity, token_key)
            for token_key in lineage_keys
            for activity, ts in histories[token_key].items()
        )
        expected += [
            (slide["tokenid"], seq_no, activity, ts, *token_key)
            for seq_no, (ts, activity, token_key) in enumerate(steps, 1)
        ]
    assert expected
    assert rows_of(queries.slide_journeys(spark, messy_lab)) == expected


def test_daily_queues_track_items_across_case_block_and_slide_levels(spark):
    # Blocks 20 and 21 and slides 30 and 31 belong to case 1. Block 21 and slide 31 have no events.
    token_rows = [(20, 2, None), (21, 2, None), (30, 3, 20), (31, 3, 20)]
    columns = ("tokenid", "token_type", "parent_tokenid")
    tokens = [
        dict(zip(columns, row, strict=True), requisitionid=1) for row in token_rows
    ]
    # Rows are (token type, token ID, activity, day). Block 20 skips coordination, and slide 30 is not scanned.
    event_rows = [
        (0, 1, 20, 0),
        (0, 1, 30, 0),
        (2, 20, 40, 1),
        (2, 20, 50, 2),
        (2, 20, 60, 2),
        (0, 1, 80, 5),
    ]
    event_rows += [(3, 30, 71, 3), (3, 30, 71, 3)]
    events = [
        {
            "token_type": token_type,
            "token_id": token_id,
            "event_name": activity,
            "event_type": 2,
            "happened_at": utc_after(day * 86_400),
        }
        for token_type, token_id, activity, day in event_rows
    ]
    queues_df = queues.daily_queues(
        make_dataframe(spark, events, EVENT_LOG),
        make_dataframe(spark, tokens, TABLES["specimen_tokens"]),
    )
    queue_lengths = defaultdict(list)
    for station, _, queue_length in rows_of(
        queues_df, "station", "work_date", "waiting"
    ):
        queue_lengths[station].append(queue_length)
    assert queue_lengths == {
        "grossing": [0, 0, 0, 0, 0, 0],
        "processing": [2, 1, 1, 1, 1, 1],
        "embedding": [1, 0, 0, 0, 0],
        "sectioning": [0, 0, 0, 0],
        "staining": [2, 1, 1, 1],
        "scanning": [1, 1, 1],
        "assignment": [1, 1, 0],
    }


def test_served_counts_match_distinct_tokens_per_station(spark, messy_lab, messy_log):
    served_counts = dict(
        rows_of(
            queries.station_queues_daily(spark, messy_lab)
            .groupBy("station")
            .sum("served")
        )
    )
    event_rows = rows_of(
        messy_log.dropna(subset=["token_id", "happened_at"]), "event_name", "token_id"
    )
    stations = {
        name: activities
        for name, activities in queues.STATIONS.items()
        if name != "accessioning"
    }
    assert served_counts == {
        name: len(
            {token_id for activity, token_id in event_rows if activity in activities}
        )
        for name, activities in stations.items()
    }


def test_shift_ends_only_when_gap_exceeds_rest_threshold(spark):
    audit_rows = [
        make_audit_row("STOP", "SECT", offset)
        for offset in (0, 0, 30, 3630, 7231, None)
    ] + [make_audit_row("AO", "1", 5, user=None)]
    shifts_df = infer_shifts(trail(spark, *audit_rows), rest=timedelta(hours=1))
    assert rows_of(
        shifts_df, "shift_no", "first_at", "last_at", "bookings", "busy_minutes"
    ) == [
        (0, utc_after(0), utc_after(3630), 4, 2),
        (1, utc_after(7231), utc_after(7231), 1, 1),
    ]


def test_multi_user_duplicates_ignore_redelivered_rows_and_null_users(spark):
    audit_rows = [
        make_audit_row("STOP", "KOORD", 0, token=5, user=user) for user in (1, 1, None)
    ]
    audit_rows += [
        make_audit_row("STOP", "KOORD", 0, token=6, user=user) for user in (1, 2, 2)
    ]
    duplicates_df = find_multi_user_duplicates(trail(spark, *audit_rows))
    assert rows_of(
        duplicates_df, "tokenid", "row_count", "lowest_user", "highest_user"
    ) == [(6, 3, 1, 2)]
