"""Predefined export queries. Each takes a Spark session and a `LabData` directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from labtrail.plans.translation import read_or_build_log, get_materialized_log
from labtrail.sinks import objects, release, sample
from labtrail.sources.tables import LabData
from labtrail.workspace import allocate_scratch_path

logger = logging.getLogger(__name__)

# This secret is visible to anyone with the source code, so pseudonyms derived from it offer no protection.
TRIAL_SECRET = "trial release"


def event_log_object_export(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Export the event log in object-centric form and return a summary of each exported object."""
    data = LabData(spark, data_dir)
    output_path = allocate_scratch_path(spark, "objects")
    objects.export_objects(
        read_or_build_log(data, log_path),
        data.table("specimen_tokens"),
        data.table("activity_codes"),
        output_path,
    )
    return objects.summarise_objects(objects.read_objects_export(spark, output_path))


def case_sample_log(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    log_path: str | None = None,
) -> DataFrame:
    """Write a case-level sample, stratified by specimen type, and return the sampled cases."""
    data = LabData(spark, data_dir)
    output_path = allocate_scratch_path(spark, "sample")
    sample.write_sample(
        get_materialized_log(data, log_path),
        data.table("requisitions"),
        output_path,
        fraction,
        seed,
    )
    return sample.summarise_sample(spark, output_path)


def research_log_release(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    secret: str | bytes = TRIAL_SECRET,
    log_path: str | None = None,
) -> DataFrame:
    """Write the log with new pseudonyms, removing dates and rare variants, and read it back."""
    if secret == TRIAL_SECRET:
        logger.warning(
            "no secret was given: this release is a trial and must not be handed out"
        )
    output_path = allocate_scratch_path(spark, "release")
    release.write_release(
        get_materialized_log(LabData(spark, data_dir), log_path), output_path, secret, k
    )
    return spark.read.parquet(output_path)
