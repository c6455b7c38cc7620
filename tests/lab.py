"""Builders for small laboratory test datasets. All cases, people and texts are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from labtrail.codes import Activity
from labtrail.functions.times import DAY_NS
from labtrail.schemas import EVENT_LOG, ID_COLUMNS, TABLES, Layout
from labtrail.sources.tables import with_happened_at

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A winter morning, when the laboratory's local time is UTC+1.
BASE_TIME = datetime(2024, 1, 15, 9)
BASE_TIME_UTC = datetime(2024, 1, 15, 8, tzinfo=UTC)


def utc_after(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after `BASE_TIME`."""
    return BASE_TIME_UTC + timedelta(seconds=seconds)


def make_datetime_columns(at: float | datetime | None) -> dict:
    """Build the date and time columns from a local time, or from an offset in seconds after `BASE_TIME`."""
    if at is None:
        return {"loaded_at": BASE_TIME_UTC}
    local_time = at if isinstance(at, datetime) else BASE_TIME + timedelta(seconds=at)
    since_midnight = local_time - datetime.combine(
        local_time.date(), datetime.min.time()
    )
    nanos = since_midnight // timedelta(microseconds=1) * 1000
    return {
        "eventdate": local_time.date(),
        "eventtime": nanos,
        "loaded_at": local_time.replace(tzinfo=UTC),
    }


def make_audit_row(
    eventid, category, at, *, case=1, token=None, user=1, **columns
) -> dict:
    ids = {"requisitionid": case, "tokenid": token, "username": user}
    return (
        {"eventid": eventid, "eventcategory": category}
        | ids
        | make_datetime_columns(at)
        | columns
    )


def opening(at, *, case=1, user=1, **columns) -> dict:
    return (
        {"requisitionid": case, "username": user} | make_datetime_columns(at) | columns
    )


def make_arrow_table(rows: list[dict], schema: Layout) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()])
    )


def make_dataframe(spark: SparkSession, rows: list[dict], schema: Layout) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def trail(spark: SparkSession, *rows: dict) -> DataFrame:
    return with_happened_at(make_dataframe(spark, list(rows), TABLES["lab_events"]))


def openings(spark: SparkSession, *rows: dict) -> DataFrame:
    return with_happened_at(make_dataframe(spark, list(rows), TABLES["case_access"]))


def make_event_log(spark: SparkSession, traces: list[list[int]]) -> DataFrame:
    """Build an event log with one case per trace, numbered from 0, and events 30 minutes apart."""
    events = [
        {
            "requisitionid": case,
            "event_name": activity,
            "event_type": 2,
            "happened_at": utc_after(1800 * position),
        }
        for case, activities in enumerate(traces)
        for position, activity in enumerate(activities)
    ]
    return make_dataframe(spark, events, EVENT_LOG)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_lab_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all lab tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_source_export(
    rows: list[dict], schema: Layout, path: Path, id_offset: int = 2**63
) -> str:
    """Write rows in the source system's format, with a nanosecond time of day and unsigned ids."""
    table = make_arrow_table(rows, schema)
    columns = {}
    for name in schema:
        values = table[name].to_pylist()
        if name in ID_COLUMNS:
            columns[name] = pa.array(
                [None if value is None else value + id_offset for value in values],
                pa.uint64(),
            )
        elif name == "eventtime":
            valid_times = [
                value if value is not None and 0 <= value < DAY_NS else None
                for value in values
            ]
            columns[name] = pa.array(valid_times, pa.time64("ns"))
        else:
            columns[name] = table[name]
    pq.write_table(pa.table(columns), path, row_group_size=500)
    return str(path)


def activity_codes() -> list[dict]:
    return [
        {"event_name": int(code), "activity": code.name.capitalize().replace("_", ", ")}
        for code in Activity
    ]


# Audit row templates: the eventid, category, info and status values to sample. Some are misspelt on purpose.
_EVENT_TEMPLATES = [
    (["AO", "ERF", "ERF", "ao"], ["1", "2", "2"], [None], [None]),
    (["RE", "RE", "RETT", "SIGN"], ["934"], ["MAKRO", "NYMAKRO", "makro"], [None]),
    (
        ["ARCH", "DELA"],
        ["LAGER"],
        ["A B 1 RESTMAT", "x\nA B 22 RESTMATERIALE", "B 1 RESTMAT", "A  B 1 RESTMAT"],
        [""],
    ),
    (["PAT_DAN", "PAT_EAN"], ["FORDEL", "SKAN"], ["P1", "P2", "p1", ' "P1"'], [None]),
    (
        ["START", "START", "STOP"],
        ["FREM"],
        [None],
        ["12,5 timer", "4,1 timer", "0 timer", "9timer", "99999999 timer"],
    ),
    (["START", "STOP", "AO"], ["DEKAL", "KOORD", "SKAN", " SKAN"], [None], [None]),
    (
        ["START", "STOP", "PAUSE"],
        ["STØP", "IN_ATEK2_HBE", "STOP"],
        [None],
        ["STØP", "AUTO", ""],
    ),
    (
        ["START", "STOP"],
        ["FARG"],
        [None],
        ["IN-TTHIST", "FARGE", "IN_DAKO_HBE", "IN_BENCH", "IN_BENCH"],
    ),
    (
        ["STOP", "STOP", "START"],
        ["SECT"],
        [None],
        ["SNHIST", "SNHISTSTOR", "SNIMM", "SNNYRE", "SNNEVRO", "SNMOLP"],
    ),
]

# Times near both DST transitions, a month end and the year end.
_BOUNDARY_TIMES = [
    datetime(2024, 3, 31),
    datetime(2024, 6, 30, 22),
    datetime(2024, 10, 27),
    datetime(2024, 12, 31, 22),
]


def generate_messy_tables(seed: int, size: int = 2500) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with many ties, duplicates, nulls, hot keys and late-arriving rows."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_key(upper_bound: int) -> int | None:
        return maybe_null(0 if rng.random() < 0.3 else rng.randrange(-2, upper_bound))

    def random_times() -> dict:
        minutes = rng.choice([0, 0, 1440, 2880]) + 10 * rng.randrange(24)
        columns = make_datetime_columns(
            rng.choice(_BOUNDARY_TIMES)
            + timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
        )
        columns["loaded_at"] += timedelta(hours=rng.choice([-3, 0, 0, 30, 2400]))
        nanos = rng.choice(
            [columns["eventtime"]] * 20
            + [columns["eventtime"] + 999, -1, 86_400 * 10**9, None]
        )
        return columns | {
            "eventtime": nanos,
            "eventdate": maybe_null(columns["eventdate"]),
        }

    def random_audit_row() -> dict:
        eventid, category, info, status = (
            maybe_null(rng.choice(values)) for values in rng.choice(_EVENT_TEMPLATES)
        )
        devices = {
            "machine": maybe_null(rng.choice("MN")),
            "workstation": maybe_null(rng.choice(["W", "Å", "w "])),
        }
        ids = {"case": random_key(120), "token": random_key(60), "user": random_key(25)}
        return (
            make_audit_row(
                eventid, category, None, **ids, **devices, info=info, status=status
            )
            | random_times()
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        sampled = rng.choices(rows[: len(rows) // 5], k=len(rows) // 5)
        return rows + [
            row | {"loaded_at": row["loaded_at"] + timedelta(days=rng.choice([0, 200]))}
            for row in sampled
        ]

    # Bursts of technician activity starting on the same morning, at paces above and below every threshold.
    bursts = [
        make_audit_row(
            "STOP",
            "SECT",
            rng.randrange(12) * pace,
            case=random_key(120),
            token=random_key(60),
            user=100 + user,
            status=status,
        )
        for user, (pace, status) in enumerate(
            (pace, s) for pace in (7, 45, 400, 5000) for s in ("SNHIST", None)
        )
        for _ in range(12)
    ]
    valid_ids = ["7", " 007 ", str(2**64 - 1), "7", "8", "9", str(2**63)]
    all_ids = [*valid_ids, str(2**64), "-1", "+1", "1.0", "1\n", "٣", " ", None]
    dates = ["2024-10-27"] * 6 + [
        " 2024-03-31 ",
        "1999-12-31",
        "1899-12-31",
        "2024-02-30",
        "2024-3-7",
        "",
        None,
    ]
    times = ["02:30:00", "9000000000999", "0", " 23:59:59"] * 2 + [
        "24:00:00",
        "86400000000000",
        "9:05",
        "1e3",
        None,
    ]
    return {
        "lab_events": add_duplicates([random_audit_row() for _ in range(size)])
        + bursts,
        "case_access": add_duplicates(
            [
                opening(None, case=random_key(130), user=random_key(28))
                | random_times()
                for _ in range(size // 2)
            ]
        ),
        "site_feed": [
            random_audit_row()
            | {
                "line_id": line,
                "eventdate": rng.choice(dates),
                "eventtime": rng.choice(times),
            }
            | {
                name: rng.choice(rng.choice([valid_ids, all_ids]))
                for name in ("requisitionid", "tokenid", "username")
            }
            for line in range(size // 2)
        ],
        "requisitions": [
            {
                "requisitionid": case,
                "received_on": maybe_null(
                    date(2024, 1, 1) + timedelta(days=rng.randrange(366))
                ),
                "specimen_type": maybe_null(rng.choice(["skin", "bone", "Skin"])),
                "priority": (
                    maybe_null(rng.choice(["routine", " Urgent ", "urgent"]))
                    if case
                    else "urgent"
                ),
                "requester": maybe_null(rng.choice("ABC")),
                "related_requisitionid": rng.choice(
                    [None, case, case + 1, case + 1, case + 1, random_key(130)]
                ),
            }
            for case in range(110)
        ],
        "specimen_tokens": [
            {
                "tokenid": token,
                "requisitionid": random_key(120),
                "token_type": maybe_null(rng.choice([1, 2, 3, 3])),
                "parent_tokenid": rng.choice([token + 1, token + 1, random_key(70)]),
            }
            for token in range(55)
        ],
        "activity_codes": activity_codes(),
        "activity_rules": [
            {
                "rule_id": rule_id,
                "earlier_name": earlier,
                "later_name": later,
                "max_wait_hours": hours,
            }
            for rule_id, (earlier, later, hours) in enumerate(
                [(20, 30, 24), (30, 30, 0), (40, 85, None), (60, 85, 1)]
            )
        ],
    }
