"""Station and instrument metrics: batches, load, rework and time between stations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE, Token
from labtrail.functions.times import to_local_date, to_local_month, seconds_between
from labtrail.operators.joins import lookup
from labtrail.operators.sequences import (
    as_of_join,
    with_previous,
    with_running_aggregates,
)
from labtrail.operators.sessions import (
    assign_session_numbers,
    aggregate_time_buckets,
    with_time_bucket,
)
from labtrail.rules import embedding, processing, sectioning, slides

# Predicates for audit rows that mark one pass of an item through a station.
STATION_PASS_CONDITIONS = (
    processing.STARTED,
    embedding.COORDINATION.where,
    sectioning.STOPPED,
    slides.SCANNING.where,
)

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_rework_rates(events: DataFrame, timezone: str = LAB_TIMEZONE) -> DataFrame:
    """Compute the number and fraction of items with repeat passes, by station and month of first pass."""
    return (
        events.filter(
            " OR ".join(f"({condition})" for condition in STATION_PASS_CONDITIONS)
        )
        .filter("tokenid IS NOT NULL AND happened_at IS NOT NULL")
        .groupBy("eventcategory", "tokenid")
        .agg(
            F.expr("count(DISTINCT happened_at) AS passes"),
            F.expr("min(happened_at) AS first_at"),
        )
        .groupBy(
            "eventcategory", to_local_month("first_at", timezone).alias("month_start")
        )
        .agg(
            F.expr("count(*) AS items"),
            F.expr("count_if(passes > 1) AS reworked"),
            F.expr("sum(passes - 1) AS extra_passes"),
        )
        .selectExpr("*", "reworked / items AS rework_rate")
    )


def infer_processor_runs(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize each tissue processor's start events into batches, splitting on gaps longer than ``max_gap``."""
    max_gap_us = max_gap // timedelta(microseconds=1)
    valid_starts = events.filter(
        f"{processing.STARTED} AND machine IS NOT NULL AND happened_at IS NOT NULL"
    )
    bucketed_starts = with_time_bucket(valid_starts, max_gap_us)
    runs = assign_session_numbers(
        aggregate_time_buckets(bucketed_starts, ["machine"]), ["machine"], max_gap_us
    )
    return (
        lookup(
            bucketed_starts,
            runs.select("machine", "cell", "session_no"),
            ["machine", "cell"],
        )
        .groupBy("machine", "session_no")
        .agg(
            F.expr("min(happened_at) AS first_at"),
            F.expr("max(happened_at) AS last_at"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT tokenid) AS blocks"),
            F.expr("count(DISTINCT requisitionid) AS cases"),
        )
        .drop("session_no")
    )


def compute_peak_processing_load(
    events: DataFrame, timezone: str = LAB_TIMEZONE
) -> DataFrame:
    """Compute the daily peak number of blocks processed concurrently, using a running total of starts and ends."""
    load_deltas = (
        processing.runs(events)
        .filter("ends_at > started_at")
        .selectExpr("stack(2, started_at, 1, ends_at, -1) AS (at, change)")
        .groupBy("at")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS started"))
    )
    peak_expr = "min(struct(-load AS lightness, at))"
    return (
        with_running_aggregates(load_deltas, [], ["at"], {"load": ("sum", "change")})
        .filter("started > 0")
        .groupBy(to_local_date("at", timezone).alias("work_date"))
        .agg(
            F.expr("sum(started) AS started"),
            F.expr("max(load) AS peak_load"),
            F.expr(f"{peak_expr}.at AS peak_at"),
        )
    )


def compute_cut_to_stain_waits(
    events: DataFrame, specimen_tokens: DataFrame
) -> DataFrame:
    """As-of join each stained slide to the latest preceding cut of its parent block and compute the wait."""
    stained_slides = (
        events.filter(
            f"{slides.AT_STAINING} AND eventid = 'STOP' AND happened_at IS NOT NULL"
        )
        .groupBy("tokenid")
        .agg(F.expr("min(happened_at) AS stained_at"))
        .join(specimen_tokens.filter(f"token_type = {Token.SLIDE}"), "tokenid")
        .selectExpr("tokenid AS slide_id", "parent_tokenid", "stained_at")
    )
    cuts = events.filter(sectioning.STOPPED).selectExpr(
        "tokenid AS parent_tokenid", "happened_at AS cut_at"
    )
    joined = as_of_join(
        stained_slides, cuts, ["parent_tokenid"], "stained_at", "cut_at"
    )
    return joined.withColumn("wait_s", seconds_between("cut_at", "stained_at"))


def estimate_arrival_gap_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the time items take to reach each station from the previous one."""
    order_columns = ["happened_at", "eventcategory"]
    return (
        with_previous(
            events.select("tokenid", *order_columns).dropna().distinct(),
            ["tokenid"],
            order_columns,
        )
        .filter("previous.eventcategory != eventcategory")
        .withColumn("gap", seconds_between("previous.happened_at", "happened_at"))
        .groupBy("eventcategory")
        .agg(
            F.expr("count(*) AS gaps"),
            F.expr(
                f"percentile_approx(gap, array(0.5, 0.9, 0.95), {QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "eventcategory",
            "gaps",
            "found[0] AS p50_s",
            "found[1] AS p90_s",
            "found[2] AS p95_s",
        )
    )


def estimate_station_volumes(events: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cases and items per station, by month and overall.

    Overall totals have a null month and are computed by merging the monthly sketches, avoiding a second scan.
    """
    dtypes = dict(events.dtypes)
    id_exprs = {
        name: name if dtypes[name] == "bigint" else f"string({name})"
        for name in ("requisitionid", "tokenid")
    }
    return (
        events.filter("eventdate IS NOT NULL")
        .groupBy("eventcategory", F.expr("trunc(eventdate, 'month') AS month"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg({id_exprs['requisitionid']}, {SKETCH_BITS}) AS cases"
            ),
            F.expr(f"hll_sketch_agg({id_exprs['tokenid']}, {SKETCH_BITS}) AS tokens"),
        )
        .selectExpr("*", "explode(array(month, NULL)) AS month_start")
        .groupBy("eventcategory", "month_start")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in ("cases", "tokens")
            ),
        )
    )
