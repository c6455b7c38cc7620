"""Queue lengths per station: the items that are ready for it but have not been served yet.

Work passes from a case to its blocks, from a block to its slides, and back to the case. An item
therefore enters its first queue after a step of its parent, which is looked up in `specimen_tokens`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE, Activity, Token
from labtrail.mining.slides import resolve_slide_lineage
from labtrail.mining.traces import COMPLETED_CONDITION
from labtrail.operators.balances import compute_daily_balance
from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage

# Interchangeable activities share a station, since it is not known which one a waiting item will get.
STATIONS = {
    "accessioning": [Activity.ACCESSIONING],
    "grossing": [Activity.GROSSING],
    "decalcification": [Activity.DECALCIFICATION],
    "processing": [Activity.PROCESSING],
    "embedding": [Activity.MANUAL_EMBEDDING, Activity.AUTOMATIC_EMBEDDING],
    "coordination": [Activity.COORDINATION],
    "sectioning": [Activity.SECTIONING],
    "staining": [
        Activity.AUTOMATIC_STAINING,
        Activity.MANUAL_STAINING,
        Activity.IHC_STAINING,
    ],
    "scanning": [Activity.SCANNING],
    "assignment": [Activity.FIRST_ASSIGNMENT],
}

# Only some items need these, so an item is not known to have waited for one until it is served.
OPTIONAL_STATIONS = ("decalcification",)


def daily_queues(
    log: DataFrame, specimen_tokens: DataFrame, timezone: str = LAB_TIMEZONE
) -> DataFrame:
    """Count the items that ``joined``, were ``served`` and were left ``waiting`` per station and day, until the log ends.

    An item joins when its previous step first completes, and is served at its first event at the
    station. A case is ready for assignment once one of its slides is stained. An item that was served
    before it was ready, or without a known previous step, joins when it is served. An unserved item
    that appears at a later station is treated as having skipped this one; otherwise it stays in the queue.
    """
    last_start_sql = f"max(unix_micros(greatest({', '.join(f'{station}_began' for station in STATIONS)}))) AS last_us"
    station_times = MaterializedStage(
        _aggregate_station_times(log), "histories", F.expr(last_start_sql)
    )
    case_times, block_times, slide_times = (
        station_times.rows.filter(f"token_type = {token_type}")
        for token_type in (Token.CASE, Token.BLOCK, Token.SLIDE)
    )

    def with_release_time(
        items: DataFrame, join_key: str, upstream_times: DataFrame, station: str
    ) -> DataFrame:
        return lookup(
            items,
            upstream_times.selectExpr(
                f"token_id AS {join_key}", f"{station}_done AS released_at"
            ),
            [join_key],
            "left",
        )

    blocks = specimen_tokens.filter(f"token_type = {Token.BLOCK}").selectExpr(
        "tokenid AS token_id", "requisitionid"
    )
    blocks = with_release_time(blocks, "requisitionid", case_times, "grossing").join(
        block_times, "token_id", "full"
    )
    slides = resolve_slide_lineage(specimen_tokens).withColumnRenamed(
        "slide_id", "token_id"
    )
    slides = with_release_time(slides, "block_id", block_times, "sectioning").join(
        slide_times, "token_id", "full"
    )
    first_staining = (
        slide_times.join(
            specimen_tokens.selectExpr("tokenid AS token_id", "requisitionid"),
            "token_id",
        )
        .groupBy(F.col("requisitionid").alias("token_id"))
        .agg(F.expr("min(staining_done) AS staining_done"))
    )
    intervals = [
        _compute_queue_intervals(
            case_times.selectExpr("*", "accessioning_done AS released_at"),
            ["grossing"],
            beyond="assignment",
        ),
        _compute_queue_intervals(
            blocks,
            [
                "decalcification",
                "processing",
                "embedding",
                "coordination",
                "sectioning",
            ],
        ),
        _compute_queue_intervals(slides, ["staining", "scanning"]),
        _compute_queue_intervals(
            with_release_time(case_times, "token_id", first_staining, "staining"),
            ["assignment"],
        ),
    ]
    end_time = F.timestamp_micros(F.lit(station_times.measures["last_us"]).cast("long"))
    daily_balance = compute_daily_balance(
        reduce(DataFrame.unionByName, intervals),
        ["station"],
        "joined_at",
        "served_at",
        timezone,
        end_time,
    )
    return daily_balance.selectExpr(
        "station", "work_date", "came AS joined", "went AS served", "stayed AS waiting"
    )


def _aggregate_station_times(log: DataFrame) -> DataFrame:
    """Return one row per item, with its first start and first completion time at each station."""
    agg_exprs = []
    for station, activities in STATIONS.items():
        at_station = f"event_name IN ({', '.join(map(str, activities))})"
        start_sql, end_sql = (
            f"min(IF({condition}, happened_at, NULL))"
            for condition in (at_station, f"{at_station} AND {COMPLETED_CONDITION}")
        )
        agg_exprs += [
            F.expr(f"{start_sql} AS {station}_began"),
            F.expr(f"nvl({end_sql}, {start_sql}) AS {station}_done"),
        ]
    return (
        log.filter("token_id IS NOT NULL AND happened_at IS NOT NULL")
        .groupBy("token_type", "token_id")
        .agg(*agg_exprs)
    )


def _compute_queue_intervals(
    items: DataFrame, route: list[str], beyond: str | None = None
) -> DataFrame:
    """Return each item's queue intervals along a ``route`` that it may enter at ``released_at``."""
    stack_args = []
    for index, station in enumerate(route):
        upstream_cols = [
            *(f"{name}_done" for name in reversed(route[:index])),
            "released_at",
        ]
        required_offset = next(
            (
                offset
                for offset, name in enumerate(reversed(route[:index]))
                if name not in OPTIONAL_STATIONS
            ),
            index,
        )
        remaining_cols = [f"{name}_began" for name in (*route[index:], beyond) if name]
        is_pending = f"coalesce({', '.join(remaining_cols)}) IS NULL AND {station not in OPTIONAL_STATIONS}"
        waiting_since = f"IF({is_pending}, coalesce({', '.join(upstream_cols[: required_offset + 1])}), NULL)"
        joined_at = f"IF({station}_began IS NULL, {waiting_since}, least(coalesce({', '.join(upstream_cols)}), {station}_began))"
        stack_args.append(f"'{station}', {joined_at}, {station}_began")
    stack_sql = f"stack({len(route)}, {', '.join(stack_args)}) AS (station, joined_at, served_at)"
    return items.selectExpr(stack_sql).filter("joined_at IS NOT NULL")
