"""Statistics at several levels of granularity, for models that back off from rare contexts to common ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage

# For each level, from the coarsest to the finest, the feature columns that make up a context.
Levels = Sequence[Sequence[str]]


def features(levels: Levels) -> list[str]:
    return list(dict.fromkeys(name for level in levels for name in level))


def expand_to_levels(examples: DataFrame, levels: Levels, label_col: str) -> DataFrame:
    """Explode each example into one row per ``level``, with the features that the level ignores set to null."""
    feature_cols = features(levels)
    context_structs = (
        f"struct({level_index} AS level, {', '.join(f'IF({name in level}, {name}, NULL) AS {name}' for name in feature_cols)})"
        for level_index, level in enumerate(levels)
    )
    return examples.selectExpr(
        f"inline(array({', '.join(context_structs)}))", label_col
    )


@dataclass(frozen=True)
class ContextTable:
    """The ``learned`` statistics for every context of every ``level``, stored as a regular DataFrame."""

    levels: Levels
    table: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``learned_0``, ``learned_1`` and so on, each null where the context was not seen in training."""
        for level_index, level in enumerate(self.levels):
            level_stats = self.table.filter(f"level = {level_index}").selectExpr(
                *level, f"learned AS learned_{level_index}"
            )
            df = lookup(df, level_stats, level, "left", nulls_match=True)
        return df


@dataclass(frozen=True)
class ShrinkageEstimator:
    """Estimates a statistic per context, shrinking it towards the coarser level more strongly for small samples.

    ``prior`` is the weight of the coarser level, as a pseudo-count of examples. Training is one
    aggregation, and unseen or null feature values need no special handling.
    """

    contexts: ContextTable
    overall: float
    prior: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        levels: Levels,
        label_col: str,
        statistic: str,
        prior: float,
    ) -> ShrinkageEstimator:
        """Fit ``statistic``, a SQL aggregate of ``label_col``, per context. Without examples every estimate is 0."""
        context_stats = (
            expand_to_levels(examples, levels, label_col)
            .groupBy("level", *features(levels))
            .agg(
                F.expr(
                    f"struct(double({statistic}) AS value, count(*) AS size) AS learned"
                )
            )
        )
        stage = MaterializedStage(
            context_stats,
            "model",
            F.expr("sum(learned.value * learned.size) / sum(learned.size) AS overall"),
        )
        return cls(
            ContextTable(levels, stage.rows), stage.measures["overall"] or 0.0, prior
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimate for each row as ``output_col``."""
        estimate = f"{self.overall!r}D"
        for level_index in range(len(self.contexts.levels)):
            size, value = (
                f"coalesce(learned_{level_index}.{field}, 0)"
                for field in ("size", "value")
            )
            estimate = f"({size} * {value} + {self.prior} * {estimate}) / ({size} + {self.prior})"
        return self.contexts.attach(df).selectExpr(
            *df.columns, f"{estimate} AS {output_col}"
        )
