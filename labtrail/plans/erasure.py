"""Erase withdrawn cases from the stored source tables and the event log.

Deleting their events from the log is not enough. A technician's pace, a clerk's previous step and a
block's latest record all depend on rows from multiple cases, so the log is rebuilt from the remaining rows.

Each table is replaced in full, starting with the log. Any matching row left in a source marks the
erasure as incomplete, so an interrupted job can safely be rerun.
"""

import logging
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail import outputs
from labtrail.codes import LAB_TIMEZONE
from labtrail.operators import sieves
from labtrail.operators.joins import lookup
from labtrail.packing import write_compacted
from labtrail.plans.translation import run_translation
from labtrail.workspace import MaterializedStage, cleaning_up

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Per-table counts of the rows this run erased for the given cases, and the paths left to purge.

    ``to_purge`` lists the hidden directories next to the tables that hold previous versions and
    incomplete writes. The library never deletes input data, so the erasure is complete only once
    the caller has removed these directories.
    """

    audit_rows: int
    openings: int
    log_events: int
    to_purge: list[str]


def erase_cases(
    spark: SparkSession,
    events_path: str,
    access_path: str,
    log_path: str,
    case_ids: DataFrame | Iterable[int],
    zone: str = LAB_TIMEZONE,
) -> ErasureReport:
    """Rewrite the three tables without the given cases, preserving all other source rows and all columns.

    The log is written in the default `run_translation` format: sorted by case, with actual item IDs.

    ``case_ids`` may be a DataFrame of any size with the IDs in its first column. Unknown, duplicate and
    null IDs have no effect, and tables that need no change are not rewritten. Before modifying anything,
    raises `ValueError` for a non-integer ID and `FileExistsError` for a table that is not a fully
    written Parquet directory.
    """
    source_paths = [events_path, access_path]
    table_paths = [events_path, access_path, log_path]
    for index, path in enumerate(table_paths):
        outputs.check_apart(spark, path, table_paths[:index])
        outputs.finish_replacing(spark, path)
        outputs.check_replaceable(spark, path)

    with cleaning_up(spark), ExitStack() as replacements:
        ids_to_erase = _materialize_case_ids(spark, case_ids)
        match_counts = {
            path: _join_case_ids(spark, path, ids_to_erase, "left_semi").count()
            for path in table_paths
        }
        filtered_paths = dict(zip(source_paths, source_paths, strict=True))
        for path in filter(match_counts.get, source_paths):
            filtered_paths[path] = replacements.enter_context(
                outputs.replacing(spark, path, outputs.notes_of(spark, path))
            )
            write_compacted(
                _join_case_ids(spark, path, ids_to_erase, "left_anti"),
                filtered_paths[path],
            )
        if any(match_counts.values()):
            run_translation(
                spark,
                *filtered_paths.values(),
                log_path,
                zone=zone,
                notes=outputs.notes_of(spark, log_path),
            )

    report = ErasureReport(
        *match_counts.values(),
        [folder for path in table_paths for folder in outputs.set_aside(spark, path)],
    )
    logger.info(
        "erased %d audit rows, %d case openings and %d events", *match_counts.values()
    )
    if report.to_purge:
        logger.warning(
            "the erasure is complete only when these are removed: %s",
            " ".join(report.to_purge),
        )
    return report


def _materialize_case_ids(
    spark: SparkSession, case_ids: DataFrame | Iterable[int]
) -> DataFrame:
    """Return the distinct IDs as strings, materialized because their source table may be about to be replaced."""
    if not isinstance(case_ids, DataFrame):
        id_strings = [str(case_id) for case_id in case_ids if case_id is not None]
        case_ids = spark.createDataFrame(
            pa.table({"id": pa.array(id_strings, pa.string())})
        )
    ids = (
        case_ids.select(F.trim(case_ids[0].cast("string")).alias("id"))
        .filter("id != ''")
        .distinct()
    )
    stage = MaterializedStage(
        ids, "erasure", F.expr("min(IF(id RLIKE '^-?[0-9]+$', NULL, id)) AS malformed")
    )
    if stage.measures["malformed"]:
        raise ValueError(f"{stage.measures['malformed']!r} is not a case id")
    return stage.rows


def _join_case_ids(
    spark: SparkSession, path: str, case_ids: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join a table with any number of case IDs, using a Bloom filter to join only candidate rows."""
    df = spark.read.option("mergeSchema", True).parquet(str(path))
    join_keys = case_ids.select(
        F.col("id").try_cast(df.schema["requisitionid"].dataType).alias("requisitionid")
    )
    case_hash = F.xxhash64("requisitionid")
    bloom_filter = sieves.build_bloom_filter(join_keys, case_hash)
    joined = lookup(
        sieves.passing(df, bloom_filter, case_hash), join_keys, ["requisitionid"], how
    )
    return (
        joined.unionByName(sieves.filter_definite_misses(df, bloom_filter, case_hash))
        if how == "left_anti"
        else joined
    )
