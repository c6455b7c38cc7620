"""Station capacity for each hour of the week, and the resulting queueing delays.

Times here are wall-clock hours since a Monday midnight, so that the same hourly profile applies to every week.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE
from labtrail.functions.times import HOUR_US
from labtrail.operators.queueing import with_service_start
from labtrail.operators.sequences import slice_length_us

WEEK_HOURS = 168

# Hours are rounded to a few milliseconds, so that items of one rack stay tied despite floating-point error.
HOUR_DECIMALS = 6

# A station is assumed to be at full capacity on a day whose volume only this fraction of its working days exceed.
BUSY_DAY_FRACTION = 0.1

_MONDAY_TO_EPOCH_HOURS = 72


def clock_hours(timestamp_col: str, timezone: str = LAB_TIMEZONE) -> Column:
    """Convert a timestamp to wall-clock hours since a Monday midnight."""
    return F.round(
        F.unix_micros(F.from_utc_timestamp(timestamp_col, timezone)) / HOUR_US
        + _MONDAY_TO_EPOCH_HOURS,
        HOUR_DECIMALS,
    )


class Rosters:
    """Capacity in items for each hour of the week, keyed by station number."""

    def __init__(self, rates: Mapping[int, Sequence[float]]):
        self.rates = rates
        weekly_profiles = (
            rates.get(station, [0] * WEEK_HOURS)
            for station in range(max(rates, default=0) + 1)
        )
        totals = " ".join(
            str(total)
            for profile in weekly_profiles
            for total in accumulate(profile, initial=0)
        )
        self._totals = F.split(F.lit(totals), " ").cast("array<double>")

    def with_waits(
        self, visits: DataFrame, queue_keys: Sequence[str], tiebreakers: Sequence[str]
    ) -> DataFrame:
        """Add ``wait``: the hours from ``ready`` until station ``stage_no`` is open and has done all earlier ``work``.

        The ``queue_keys`` columns identify independent queues, and ``tiebreakers`` order simultaneous visits.
        """
        time_slice = F.floor(
            F.col("ready") * (HOUR_US / slice_length_us(visits.sparkSession))
        )
        # Queues in one time slice often hold the same cases, so co-locating them improves shuffle compression.
        arrivals = self._with_arrival(visits.repartition(time_slice))
        scheduled = self._with_start(
            with_service_start(
                arrivals,
                queue_keys,
                ["ready", *tiebreakers],
                time_slice,
                drop=["arrival"],
            )
        )
        return scheduled.selectExpr(
            *visits.columns, "IF(work > 0, greatest(start - ready, 0), 0) AS wait"
        )

    def _with_arrival(self, visits: DataFrame) -> DataFrame:
        """Add ``arrival``, the station's cumulative capacity in items at the time ``ready``."""
        whole_hours = F.floor("ready")
        hour = F.pmod(whole_hours, WEEK_HOURS)
        partial_hour_capacity = (F.col("ready") - whole_hours) * (
            self._by(hour + 1) - self._by(hour)
        )
        whole_weeks_capacity = F.floor(whole_hours / WEEK_HOURS) * self._by(WEEK_HOURS)
        return visits.withColumn(
            "arrival", whole_weeks_capacity + self._by(hour) + partial_hour_capacity
        )

    def _with_start(self, visits: DataFrame) -> DataFrame:
        """Add ``start``, the time at which cumulative capacity has reached ``turn`` and the station is open."""
        weekly_capacity = self._by(WEEK_HOURS)
        hour = F.col("_hour")
        remainder = F.col("_rest")

        def bisect(lower_bound: Column, step: Column) -> Column:
            can_advance = (lower_bound + step < WEEK_HOURS) & (
                self._by(lower_bound + step) <= remainder
            )
            return F.when(can_advance, lower_bound + step).otherwise(lower_bound)

        # The epsilon stops rounding error from moving a start at opening time back to the previous closing time.
        weeks = F.try_divide("turn", weekly_capacity) + 1e-11
        hour_fraction = F.try_divide(
            remainder - self._by(hour), self._by(hour + 1) - self._by(hour)
        )
        return (
            visits.withColumn("_rest", (weeks - F.floor(weeks)) * weekly_capacity)
            .withColumn(
                "_hour",
                F.aggregate(F.lit([128, 64, 32, 16, 8, 4, 2, 1]), F.lit(0), bisect),
            )
            .withColumn("start", F.floor(weeks) * WEEK_HOURS + hour + hour_fraction)
        )

    def _by(self, hour: Column | int) -> Column:
        """Return the cumulative capacity of a row's station from the start of the week to the start of ``hour``."""
        return F.get(
            self._totals, (F.col("stage_no") * (WEEK_HOURS + 1) + hour).cast("int")
        )


def learn_rosters(completed_work: DataFrame, timezone: str = LAB_TIMEZONE) -> Rosters:
    """Estimate the roster of each ``stage_no`` from its item completion times, ``reached_at``.

    The weekly profile is built from all completed work, and is scaled so that its peak day matches the
    station's volume on a busy day. One count per station and hour of the week is collected to the driver.
    """
    hourly_counts = completed_work.groupBy(
        "stage_no", F.floor(clock_hours("reached_at", timezone)).alias("hour")
    ).count()
    daily_counts = hourly_counts.groupBy("stage_no", F.floor(F.col("hour") / 24)).agg(
        F.sum("count").alias("items")
    )
    daily_capacity = dict(
        daily_counts.groupBy("stage_no")
        .agg(F.percentile("items", 1 - BUSY_DAY_FRACTION))
        .collect()
    )
    weekly_profiles = {station: [0] * WEEK_HOURS for station in daily_capacity}
    for station, hour, item_count in (
        hourly_counts.groupBy("stage_no", F.pmod("hour", WEEK_HOURS))
        .sum("count")
        .collect()
    ):
        weekly_profiles[station][hour] = item_count
    rates = {}
    for station, profile in weekly_profiles.items():
        peak_day_total = max(
            sum(profile[day_start : day_start + 24])
            for day_start in range(0, WEEK_HOURS, 24)
        )
        rates[station] = [
            item_count * daily_capacity[station] / peak_day_total
            for item_count in profile
        ]
    return Rosters(rates)
