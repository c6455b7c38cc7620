"""Predict the next activity of a running case from its route so far."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import Activity
from labtrail.models.contexts import ContextTable, expand_to_levels, features
from labtrail.workspace import materialize

FEATURE_LEVELS = (
    ("event_name",),
    ("event_name", "specimen_type"),
    ("visited",),
    ("event_name", "visited"),
    ("event_name", "visited", "specimen_type"),
)

# Smoothing pseudo-count: a context only approaches full weight once its count is well above this.
PRIOR_TRANSITIONS = 5


@dataclass(frozen=True)
class NextActivityModel:
    """Scores activities by a weighted sum of per-context transition probabilities, doubling the weight at each level.

    A route contains each activity once, so those that a case has already visited are ranked last.
    """

    contexts: ContextTable

    @classmethod
    def fit(cls, transitions: DataFrame) -> NextActivityModel:
        """Fit on the rows of `labtrail.mining.traces.build_route_steps` that have a successor, in one aggregation."""
        shares_sql = ", ".join(
            f"count_if(next_name = {activity}) / (count(*) + {PRIOR_TRANSITIONS})"
            for activity in Activity
        )
        context_stats = (
            expand_to_levels(transitions, FEATURE_LEVELS, "next_name")
            .groupBy("level", *features(FEATURE_LEVELS))
            .agg(F.expr(f"array({shares_sql}) AS learned"))
        )
        return cls(
            ContextTable(FEATURE_LEVELS, materialize(context_stats, "successors"))
        )

    def predict(self, steps: DataFrame) -> DataFrame:
        """Add ``predicted_next``. Ties are broken by the smallest activity code."""

        def build_sort_key(index: int, activity: Activity) -> str:
            score_sql = " + ".join(
                f"{2**level_index} * coalesce(learned_{level_index}[{index}], 0)"
                for level_index in range(len(FEATURE_LEVELS))
            )
            return f"struct(getbit(visited, {index}) AS barred, -({score_sql}) AS against, {activity} AS activity)"

        prediction_sql = f"least({', '.join(build_sort_key(*entry) for entry in enumerate(Activity))}).activity"
        return self.contexts.attach(steps).selectExpr(
            *steps.columns, f"{prediction_sql} AS predicted_next"
        )
