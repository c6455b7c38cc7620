"""Readers that validate an input against its declared schema before processing starts."""

from pyspark.sql import DataFrame, SparkSession

from labtrail import schemas
from labtrail.codes import LAB_TIMEZONE
from labtrail.functions.times import local_to_timestamp
from labtrail.schemas import Layout, SchemaError


def validate_schema(df: DataFrame, expected_schema: Layout, source_name: str) -> Layout:
    """Validate the expected columns and return their actual types in ``df``. Extra columns are ignored.

    Raises `SchemaError` if a column is missing or has neither its declared nor its converted type.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for column, expected_type in expected_schema.items():
        if column not in actual_types:
            errors.append(f"column {column} ({expected_type}) is missing")
        elif actual_types[column] not in (
            expected_type,
            schemas.CONVERTED_TYPES.get(column),
        ):
            errors.append(
                f"column {column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return {column: actual_types[column] for column in expected_schema}


def read_validated(
    spark: SparkSession, path: str, expected_schema: Layout
) -> DataFrame:
    """Validate the schema of a Parquet file or directory and read the expected columns."""
    validated_schema = validate_schema(
        spark.read.parquet(str(path)), expected_schema, path
    )
    return spark.read.schema(schemas.to_ddl(validated_schema)).parquet(str(path))


def with_happened_at(df: DataFrame, zone: str = LAB_TIMEZONE) -> DataFrame:
    """Add the timestamp used by all rules, derived from ``eventdate`` and ``eventtime`` in ``zone``."""
    return df.withColumn(
        "happened_at", local_to_timestamp("eventdate", "eventtime", zone)
    )


def read_events(spark: SparkSession, path: str, zone: str = LAB_TIMEZONE) -> DataFrame:
    """Read the audit trail and add ``happened_at``."""
    return with_happened_at(read_validated(spark, path, schemas.AUDIT_TRAIL), zone)


def read_access(spark: SparkSession, path: str, zone: str = LAB_TIMEZONE) -> DataFrame:
    """Read the case access log and add ``happened_at``."""
    return with_happened_at(read_validated(spark, path, schemas.CASE_ACCESS), zone)


def get_case_attributes(requisitions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each registered case's specimen type and its trimmed, lowercased priority."""
    return requisitions.selectExpr(
        "requisitionid",
        "specimen_type",
        "lower(trim(priority)) AS priority",
        *extra_cols,
    )


class LabData:
    """A data directory with a ``<name>.parquet`` file or subdirectory for each table in `schemas.TABLES`."""

    def __init__(self, spark: SparkSession, data_dir: str, zone: str = LAB_TIMEZONE):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.zone = zone

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_validated(self.spark, self.path(name), schemas.TABLES[name])

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("lab_events"), self.zone)

    def access(self) -> DataFrame:
        return read_access(self.spark, self.path("case_access"), self.zone)

    def deliveries(self, name: str) -> DataFrame:
        """Read one of the two source tables with both ``happened_at`` and ``loaded_at``."""
        return with_happened_at(self.table(name), self.zone)
