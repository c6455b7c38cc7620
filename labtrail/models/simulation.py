"""What-if simulation of laboratory turnaround under different case volumes, staffing or instrument capacity.

The laboratory is modelled as a series of stations, each a FIFO queue with a weekly roster
(`labtrail.models.capacity`). Arrivals, routes and durations come from completed cases. At each station on
its critical path, a case queues with its items and then incurs a *residual time*: the part of its observed
duration that queueing does not explain, such as fixation, instrument run time or transport. A case that was
faster than its modelled queue, as urgent cases are, has a negative residual that reduces its simulated wait.

There is no time-stepping loop. All scenarios are processed in one DataFrame, station by station, and each queue
is solved with running aggregates (`labtrail.operators.queueing`), so it is distributed like any other query.

The baseline scenario reproduces the observed times by construction, which does not validate the other
scenarios. Capacity is estimated from a station's throughput on busy days, with no overtime to clear a backlog.
Work on incomplete cases and work after assignment are excluded from both load and capacity.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE
from labtrail.models.capacity import (
    HOUR_DECIMALS,
    WEEK_HOURS,
    clock_hours,
    learn_rosters,
)
from labtrail.operators.joins import lookup
from labtrail.operators.quantiles import describe
from labtrail.reports.critical_path import Station, build_critical_path_stages
from labtrail.sources.tables import get_case_attributes
from labtrail.workspace import materialize

# Extra volume is simulated by replicating observed cases, shifted by up to this many whole weeks either way.
MAX_SHIFT_WEEKS = 2

WAIT_COLUMNS = [f"{station.name.lower()}_wait_hours" for station in Station]

# Composite key that uniquely identifies a simulated case.
_REPLAY_KEY = ["scenario_no", "copy_no", "requisitionid"]


@dataclass(frozen=True)
class Scenario:
    """Scaling factors for case volume and per-station capacity."""

    name: str
    volume: float = 1.0
    capacity: Mapping[Station, float] = field(default_factory=dict)

    def __post_init__(self):
        if min([self.volume, *self.capacity.values()]) <= 0:
            raise ValueError(f"the factors of scenario {self.name} must be above zero")


SCENARIOS = (
    Scenario("unchanged"),
    Scenario("20% fewer cases", volume=0.8),
    Scenario("25% more cases", volume=1.25),
    Scenario(
        "25% more cases and capacity",
        volume=1.25,
        capacity=dict.fromkeys(Station, 1.25),
    ),
    Scenario("25% fewer staff in sectioning", capacity={Station.SECTIONING: 0.75}),
    Scenario("25% more staff in sectioning", capacity={Station.SECTIONING: 1.25}),
    Scenario("25% fewer scanners", capacity={Station.SCANNING: 0.75}),
    Scenario("50% more processors", capacity={Station.PROCESSING: 1.5}),
)


class LaboratorySimulator:
    """Simulator with rosters and routes derived from `labtrail.reports.critical_path.materialize_completed_work`."""

    def __init__(
        self,
        cases: DataFrame,
        work: DataFrame,
        specimen_tokens: DataFrame,
        zone: str = LAB_TIMEZONE,
    ):
        self.rosters = learn_rosters(work, zone)
        keys = ["requisitionid", "stage_no"]
        times = clock_hours("ready_at", zone).alias("ready"), clock_hours(
            "reached_at", zone
        ).alias("done")
        item_counts = work.groupBy(*keys).agg(F.expr("double(count(*)) AS work"))
        visits = (
            build_critical_path_stages(cases, work, specimen_tokens)
            .select(*keys, *times)
            .join(item_counts, keys)
        )
        metrics = {"items": "work", "own": "greatest(done - ready, 0) - wait"}
        station_aggs = [
            F.expr(f"sum(IF(stage_no = {station}, {expr}, 0)) AS {name}_{station}")
            for station in Station
            for name, expr in metrics.items()
        ]
        routes = self.rosters.with_waits(
            visits, ["stage_no"], ["requisitionid"]
        ).groupBy("requisitionid")
        arrivals = cases.select(
            "requisitionid",
            "turnaround_hours",
            clock_hours("accessioned_at", zone).alias("came"),
        )
        self._cases = materialize(
            arrivals.join(routes.agg(*station_aggs), "requisitionid"), "cases"
        )

    def run(
        self, scenarios: Sequence[Scenario] = SCENARIOS, seed: int = 0
    ) -> DataFrame:
        """Return one row per ``scenario`` and simulated case, with turnaround ``hours`` and per-station waits.

        Each row references the observed case it was copied from. Scenarios with the same volume use the
        same cases, so differences between them are not sampling noise.
        """
        if not scenarios or len({scenario.name for scenario in scenarios}) < len(
            scenarios
        ):
            raise ValueError("give at least one scenario, and each its own name")
        df, wait_dfs = self._arrivals(scenarios, seed), []
        for station, wait_col in zip(Station, WAIT_COLUMNS, strict=True):
            df = self._through(station, df, scenarios)
            wait_dfs.append(df.select(*_REPLAY_KEY, F.col("waited").alias(wait_col)))
        case_results = (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                wait_dfs,
                df.drop("waited"),
            )
            .repartition("requisitionid")
            .groupBy(*_REPLAY_KEY)
            .agg(
                F.max("ready").alias("ready"),
                *(F.expr(f"nvl(max({name}), 0) AS {name}") for name in WAIT_COLUMNS),
            )
        )
        return case_results.join(self._cases, "requisitionid").select(
            F.lit([scenario.name for scenario in scenarios])[
                F.col("scenario_no")
            ].alias("scenario"),
            *(
                "requisitionid",
                "copy_no",
                F.col("turnaround_hours").alias("observed_hours"),
            ),
            *(
                (F.col("ready") - _shifted_arrival_time(seed)).alias("hours"),
                *WAIT_COLUMNS,
            ),
        )

    def _arrivals(self, scenarios: Sequence[Scenario], seed: int) -> DataFrame:
        """Replicate cases by each scenario's volume factor, treating the fractional part as a probability."""
        uniform = F.pmod(F.xxhash64("requisitionid", F.lit(seed)), 2**32) / 2**32
        return (
            self._cases.withColumn(
                "scenario_no", F.explode(F.lit(list(range(len(scenarios)))))
            )
            .withColumn(
                "copies",
                F.floor(
                    _lookup_by_scenario([scenario.volume for scenario in scenarios])
                    + uniform
                ),
            )
            .filter("copies > 0")
            .withColumn("copy_no", F.expr("explode(sequence(0, int(copies) - 1))"))
            .select(*_REPLAY_KEY, _shifted_arrival_time(seed).alias("ready"))
        )

    def _through(
        self, station: Station, df: DataFrame, scenarios: Sequence[Scenario]
    ) -> DataFrame:
        """Compute each row's wait at a station (``waited``) and its arrival time at the next (``ready``).

        Only this station's route columns are joined in, and earlier wait columns are not carried forward.
        """
        demand = self._cases.selectExpr(
            "requisitionid", f"items_{station} AS items", f"own_{station} AS own"
        )
        work = F.col("items") / _lookup_by_scenario(
            [scenario.capacity.get(station, 1) for scenario in scenarios]
        )
        queued = df.join(demand, "requisitionid").select(
            *_REPLAY_KEY,
            "ready",
            "own",
            work.alias("work"),
            F.lit(int(station)).alias("stage_no"),
        )
        return (
            self.rosters.with_waits(
                queued, ["scenario_no"], ["requisitionid", "copy_no"]
            )
            .withColumn("waited", F.expr("greatest(wait + least(own, 0), 0)"))
            .selectExpr(
                *_REPLAY_KEY,
                "waited",
                f"round(ready + waited + greatest(own, 0), {HOUR_DECIMALS}) AS ready",
            )
        )


def compare_scenarios(simulated: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Summarise turnaround and mean station waits from `LaboratorySimulator.run` by scenario and priority.

    ``observed_mean_hours`` is the actual mean turnaround of the same cases.
    """
    keys = ["scenario", "priority"]
    percentiles = {"median_hours": 50, "p90_hours": 90}
    cases = materialize(
        lookup(simulated, get_case_attributes(requisitions), ["requisitionid"], "left"),
        "simulated",
    )
    means = cases.groupBy(*keys).agg(
        *(F.avg(name).alias(name) for name in ("observed_hours", *WAIT_COLUMNS))
    )
    return lookup(
        describe(cases, keys, "hours", percentiles), means, keys, nulls_match=True
    ).selectExpr(
        *(
            *keys,
            "row_count AS cases",
            "observed_hours AS observed_mean_hours",
            "mean AS mean_hours",
        ),
        *(*percentiles, *WAIT_COLUMNS),
    )


def _shifted_arrival_time(seed: int) -> Column:
    weeks = (
        F.pmod(
            F.xxhash64("requisitionid", "copy_no", F.lit(seed)), 2 * MAX_SHIFT_WEEKS + 1
        )
        - MAX_SHIFT_WEEKS
    )
    return F.col("came") + F.when(F.col("copy_no") > 0, weeks * WEEK_HOURS).otherwise(0)


def _lookup_by_scenario(factors: Sequence[float]) -> Column:
    return F.lit([float(factor) for factor in factors])[F.col("scenario_no")]
