"""Expected remaining time of a case, with routes modelled as a Markov chain per specimen type."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_remaining_hours(steps: DataFrame) -> DataFrame:
    """Return the visit count and expected remaining hours for each specimen type and activity.

    ``steps`` comes from `labtrail.mining.traces.build_route_steps`. Spark aggregates it to transition counts,
    which gives each specimen type a system of at most one equation per activity, solved within a single task.
    """

    def solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        states = transitions.groupby("event_name")[["cases", "hours"]].sum()
        non_terminal = transitions.dropna(subset="next_name")
        transition_matrix = np.zeros((len(states), len(states)))
        transition_matrix[
            states.index.get_indexer(non_terminal.event_name),
            states.index.get_indexer(non_terminal.next_name),
        ] = non_terminal.cases
        transition_matrix /= states[["cases"]].to_numpy()
        hours = (states.hours / states.cases).to_numpy()
        # Repeated squaring: each iteration doubles the transitions covered. Nothing is subtracted, so zeros stay exact.
        for _ in range(64):
            hours = hours + transition_matrix @ hours
            transition_matrix = transition_matrix @ transition_matrix
        estimates = states.assign(
            specimen_type=transitions.specimen_type.iloc[0], remaining_hours=hours
        )
        return estimates.drop(columns="hours").reset_index()

    return (
        steps.groupBy("specimen_type", "event_name", "next_name")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("coalesce(sum(hours_to_next), 0) AS hours"),
        )
        .groupBy("specimen_type")
        .applyInPandas(
            solve_markov_chain,
            "specimen_type string, event_name int, cases bigint, remaining_hours double",
        )
    )
