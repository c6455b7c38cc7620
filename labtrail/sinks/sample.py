"""Case-level samples of the event log, small enough for desktop process-mining tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators.joins import lookup
from labtrail.operators.sampling import stratified_sample
from labtrail.outputs import write_parquet


def sample_cases(
    log: DataFrame, requisitions: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Return all events for a reproducible sample of cases stratified by ``specimen_type``, adding that column."""
    specimen_types = requisitions.select("requisitionid", "specimen_type")
    cases = (
        log.select("requisitionid")
        .dropna()
        .distinct()
        .join(specimen_types, "requisitionid", "left")
    )
    return lookup(
        log,
        stratified_sample(cases, ["specimen_type"], "requisitionid", fraction, seed),
        ["requisitionid"],
    )


def write_sample(
    log: DataFrame, requisitions: DataFrame, path: str, fraction: float, seed: int
) -> str:
    """Write the `sample_cases` result clustered by case, overwriting existing output. Return the output directory."""
    events = sample_cases(log, requisitions, fraction, seed)
    clustered = events.hint("rebalance", "requisitionid").sortWithinPartitions(
        "requisitionid", "happened_at"
    )
    return write_parquet(clustered, path, {"fraction": fraction, "seed": seed})


def summarise_sample(spark: SparkSession, path: str) -> DataFrame:
    """Return the specimen type and event count of each case in a stored sample."""
    events = spark.read.parquet(path)
    return events.groupBy("requisitionid", "specimen_type").agg(
        F.expr("count(*) AS events")
    )
