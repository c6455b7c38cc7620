"""End-to-end process traces per slide.

The log changes granularity twice, from the case to its blocks and from a block to its slides. Grouping
by case interleaves parallel items, and grouping by item splits the history at each change. Here
a slide inherits the events of the block it was cut from and of its case, which gives one continuous
trace from accessioning to assignment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtrail.codes import Token
from labtrail.mining.traces import COMPLETED_CONDITION
from labtrail.operators.chains import resolve_roots
from labtrail.operators.joins import lookup

_ITEM_KEY = ["token_type", "token_id"]


def resolve_slide_lineage(specimen_tokens: DataFrame) -> DataFrame:
    """Map each slide to its case and, if known, its source block, following any number of restainings."""
    is_slide = F.col("token_type") == Token.SLIDE.value
    edges = specimen_tokens.select(
        "tokenid", F.when(is_slide, F.col("parent_tokenid"))
    ).toDF("node", "parent")
    blocks = specimen_tokens.filter(f"token_type = {Token.BLOCK}").selectExpr(
        "tokenid AS anchor", "tokenid AS block_id"
    )
    slides = specimen_tokens.filter(is_slide).join(
        resolve_roots(edges), F.col("tokenid") == F.col("node")
    )
    return lookup(slides, blocks, ["anchor"], "left").selectExpr(
        "tokenid AS slide_id", "block_id", "requisitionid"
    )


def build_slide_traces(log: DataFrame, specimen_tokens: DataFrame) -> DataFrame:
    """Return one row per slide and activity performed on it, its block or its case, numbered by first completion.

    Each item's history is aggregated into one short array before the join, and each window partition
    has at most one row per activity, so large cases do not cause skew.
    """
    histories = (
        log.filter(COMPLETED_CONDITION)
        .groupBy(*_ITEM_KEY, "event_name")
        .agg(F.min("happened_at").alias("happened_at"))
        .groupBy(*_ITEM_KEY)
        .agg(F.collect_list(F.struct("event_name", "happened_at")).alias("history"))
    )
    stack_sql = f"stack(3, {Token.CASE}, requisitionid, {Token.BLOCK}, block_id, {Token.SLIDE}, slide_id)"
    lineage = resolve_slide_lineage(specimen_tokens).selectExpr(
        "slide_id", f"{stack_sql} AS (token_type, token_id)"
    )
    slide_window = Window.partitionBy("slide_id").orderBy("happened_at", "event_name")
    return (
        lookup(lineage, histories, _ITEM_KEY)
        .select("slide_id", *_ITEM_KEY, F.inline("history"))
        .select(
            "slide_id",
            F.row_number().over(slide_window).alias("seq_no"),
            "event_name",
            "happened_at",
            *_ITEM_KEY,
        )
    )
