"""Export the event log as an object-centric log: four Parquet tables modelled on OCEL 2.0.

A flat log requires a single case notion. Here each event references both its case and its block
or slide, and items are linked to each other, so tools can trace any object type.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.codes import Token
from labtrail.functions.times import period_index
from labtrail.operators import copies
from labtrail.operators.joins import lookup
from labtrail.operators.sequences import slice_length_us
from labtrail.outputs import replacing
from labtrail.packing import write_compacted
from labtrail.sinks.exports import activity_label, transition
from labtrail.workspace import MaterializedStage

logger = logging.getLogger(__name__)

TABLES = ("event", "event_object", "object_object", "object")

# Number of time slices over which a case's events share a partition: two days, or less on a large cluster.
SLICES_PER_GROUP = 48


@dataclass(frozen=True)
class ObjectExport:
    """The export location and counts of the records that the format cannot represent."""

    folder: str
    untimed_events: int
    untyped_items: int


def export_objects(
    log: DataFrame, specimen_tokens: DataFrame, activity_codes: DataFrame, path: str
) -> ObjectExport:
    """Write the `TABLES`, overwriting any existing export.

    Events with no timestamp and relations of items with an unknown type are excluded and counted.
    Events are deduplicated, with the number of occurrences in ``copies``. Each event ID is a hash
    of the event's values, so it is stable across exports.
    """
    untimed_count = F.expr("sum(IF(happened_at IS NULL, copies, 0)) AS untimed")
    events = MaterializedStage(
        _cluster_by_object(log), "events", untimed_count, packed=True
    )
    timed_events = events.rows.filter("happened_at IS NOT NULL").withColumn(
        "ocel_id", _event_id(log.columns)
    )
    relations = {
        "event_object": _build_event_object_table(timed_events),
        "object_object": _build_item_relations(specimen_tokens),
    }
    with replacing(log.sparkSession, path) as output_dir:
        write_compacted(
            _build_event_table(timed_events, activity_codes), f"{output_dir}/event"
        )
        for name, df in relations.items():
            write_compacted(df, f"{output_dir}/{name}")
        written_relations = {
            name: log.sparkSession.read.parquet(f"{output_dir}/{name}")
            for name in relations
        }
        write_compacted(
            _build_object_table(**written_relations), f"{output_dir}/object"
        )
    events.discard()
    untyped_count = specimen_tokens.filter(
        _object_id(F.col("token_type"), "tokenid").isNull()
    ).count()
    export = ObjectExport(path, events.measures["untimed"] or 0, untyped_count)
    if export.untimed_events or untyped_count:
        logger.warning(
            "left out %d events without a time and %d items without a type",
            export.untimed_events,
            untyped_count,
        )
    return export


def read_objects_export(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the exported tables into a dict keyed by table name."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in TABLES}


def summarise_objects(tables: dict[str, DataFrame]) -> DataFrame:
    """For each exported object, count the events that reference it and the items that belong to or derive from it."""
    reference_counts = (
        tables["event_object"]
        .selectExpr("ocel_object_id AS ocel_id", "'event' AS kind")
        .unionByName(
            tables["object_object"].selectExpr(
                "ocel_target_id AS ocel_id", "ocel_qualifier AS kind"
            )
        )
        .groupBy("ocel_id")
        .agg(
            F.expr("count_if(kind = 'event') AS events"),
            F.expr("count_if(kind = 'belongs to') AS items"),
            F.expr("count_if(kind = 'made from') AS derived_items"),
        )
    )
    return tables["object"].join(reference_counts, "ocel_id", "left").fillna(0)


def _cluster_by_object(log: DataFrame) -> DataFrame:
    """Deduplicate events and cluster them by object, so IDs compress well and can be counted before a shuffle."""
    period = period_index(
        "happened_at", SLICES_PER_GROUP * slice_length_us(log.sparkSession)
    )
    deduplicated = copies.collapse_duplicates_partitioned(
        log, F.xxhash64("requisitionid", F.coalesce(period, F.xxhash64(*log.columns)))
    )
    return deduplicated.sortWithinPartitions("requisitionid", "token_id", "happened_at")


def _event_id(columns: list[str]) -> Column:
    # Use epoch microseconds because a timestamp's string form depends on the session time zone.
    values = [
        F.unix_micros(name).alias(name) if name == "happened_at" else name
        for name in columns
    ]
    return F.md5(F.to_json(F.struct(values)))


def _build_event_table(events: DataFrame, activity_codes: DataFrame) -> DataFrame:
    return events.select(
        "ocel_id",
        activity_label(activity_codes).alias("ocel_type"),
        F.col("happened_at").alias("ocel_time"),
        transition().alias("lifecycle"),
        *("username", "workstation", "lab_ref", "copies"),
    )


def _build_event_object_table(events: DataFrame) -> DataFrame:
    item_id = F.when(
        F.col("token_type") != Token.CASE.value,
        _object_id(F.col("token_type"), "token_id"),
    )
    related_objects = F.stack(
        F.lit(2), _case_id(), F.lit("case"), item_id, F.lit("item")
    )
    links = events.select("ocel_id", related_objects).toDF(
        "ocel_event_id", "ocel_object_id", "ocel_qualifier"
    )
    return links.filter("ocel_object_id IS NOT NULL")


def _build_item_relations(specimen_tokens: DataFrame) -> DataFrame:
    parents = specimen_tokens.selectExpr(
        "tokenid AS parent_tokenid", "token_type AS parent_type"
    )
    parent_id = _object_id(F.col("parent_type"), "parent_tokenid")
    related_objects = F.stack(
        F.lit(2), _case_id(), F.lit("belongs to"), parent_id, F.lit("made from")
    )
    return (
        lookup(specimen_tokens, parents, ["parent_tokenid"], "left")
        .select(_object_id(F.col("token_type"), "tokenid"), related_objects)
        .toDF("ocel_source_id", "ocel_target_id", "ocel_qualifier")
        .dropna()
    )


def _build_object_table(event_object: DataFrame, object_object: DataFrame) -> DataFrame:
    related_ids = object_object.select(
        F.explode(F.array("ocel_source_id", "ocel_target_id"))
    )
    object_ids = (
        event_object.select(F.col("ocel_object_id").alias("ocel_id"))
        .union(related_ids)
        .distinct()
    )
    return object_ids.withColumn("ocel_type", F.substring_index("ocel_id", ":", 1))


def _case_id() -> Column:
    return _object_id(F.lit(Token.CASE.value), "requisitionid")


def _object_id(token_type: Column, id_col: str) -> Column:
    """Build an object ID such as ``block:17``, or null if the type or numeric ID is unknown."""
    type_names = F.create_map(
        *(F.lit(part) for token in Token for part in (token.value, token.name.lower()))
    )
    return F.concat(type_names[token_type], F.lit(":"), F.col(id_col).cast("string"))
