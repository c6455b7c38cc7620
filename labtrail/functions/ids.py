"""Convert unsigned 64-bit ids to and from the signed 64-bit range.

Spark stores unsigned ids as wide decimals, which are much slower to compare, hash and copy than
integers. The conversion preserves order, so the rules produce the same events with either type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.schemas import ID_COLUMNS, UNSIGNED_ID


def with_signed_ids(df: DataFrame) -> DataFrame:
    """Subtract 2^63 from every id column and cast to bigint. Ids must be in the range [0, 2^64 - 1]."""
    return _transform_id_columns(df, f"CAST({{}} - {2**63}BD AS bigint)")


def with_unsigned_ids(df: DataFrame) -> DataFrame:
    """Restore unsigned ids. Inverse of `with_signed_ids`."""
    return _transform_id_columns(df, f"CAST({{}} + {2**63}BD AS {UNSIGNED_ID})")


def _transform_id_columns(df: DataFrame, template: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(template.format(name))
            for name in df.columns
            if name in ID_COLUMNS
        }
    )
