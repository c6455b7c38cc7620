"""Helpers for measuring scans, shuffles and partition skew in physical plans."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.session import changed_settings

# Lower the thresholds so that adaptive query execution treats small test tables like very large ones.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def get_explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def count_lab_events_scans(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the scans of ``lab_events`` across all jobs triggered by ``action``."""
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        description = str(uuid.uuid4())
        spark.sparkContext.setJobDescription(description)
        action()
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    executions = [
        execution
        for execution in items(store.executionsList())
        if execution.description() == description
    ]
    nodes = [
        node
        for execution in executions
        for node in items(store.planGraph(execution.executionId()).allNodes())
    ]
    return sum(
        node.name().startswith("Scan") and "lab_events" in node.desc() for node in nodes
    )


def items(scala_list) -> list:
    return [scala_list.apply(i) for i in range(scala_list.size())]


def get_executed_plan_nodes(df: DataFrame, settings) -> list:
    """Execute ``df`` with adaptive query execution disabled and return its physical plan nodes."""
    settings({"spark.sql.adaptive.enabled": "false"})
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += items(node.children())
    return nodes


def count_scanned_rows(df: DataFrame, path: str, settings) -> int:
    scans = [
        node
        for node in get_executed_plan_nodes(df, settings)
        if node.nodeName().startswith("Scan")
    ]
    matching_scans = [
        scan
        for scan in scans
        if path in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def count_shuffled_rows(df: DataFrame, settings) -> list[int]:
    """Return the number of rows written by each shuffle, from the last shuffle to the first."""
    shuffles = [
        node
        for node in get_executed_plan_nodes(df, settings)
        if node.nodeName() == "Exchange"
    ]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def get_largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_shuffle_write_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[int, int]]:
    """Return the shuffle write (records, bytes) for each stage triggered by ``action``."""
    sc = spark.sparkContext
    job_group = str(uuid.uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]
