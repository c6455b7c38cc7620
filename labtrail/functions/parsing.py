"""Strict parsers for unvalidated strings. Each takes a column name and returns null for invalid values.

Spark's casts are too permissive for validation: they accept signs, exponents, surrounding
line breaks and dates without a day. The format is therefore checked with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labtrail.functions.times import DAY_NS
from labtrail.schemas import UNSIGNED_ID

DIGITS_PATTERN = r"\A[0-9]+\z"
ISO_DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def trim_to_null(text: str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.expr(f"nullif(trim({text}), '')")


def parse_date(text: str) -> Column:
    """Parse a valid yyyy-MM-dd date in the years 1900 to 9999."""
    return F.expr(
        f"IF({text} RLIKE r'{ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"
    )


def parse_time_of_day(text: str) -> Column:
    """Parse HH:mm:ss, or a nanosecond count of less than one day, into nanoseconds since midnight."""
    seconds = f"int(substr({text}, 1, 2)) * 3600 + int(substr({text}, 4, 2)) * 60 + int(substr({text}, 7, 2))"
    nanos = f"try_cast({text} AS bigint)"
    return F.expr(
        f"""
        CASE WHEN {text} RLIKE r'{TIME_PATTERN}' THEN ({seconds}) * 1000000000L
             WHEN {text} RLIKE r'{DIGITS_PATTERN}' AND {nanos} < {DAY_NS} THEN {nanos} END"""
    )


def parse_unsigned_id(text: str) -> Column:
    """Parse a digit string as an unsigned id below 2^64."""
    parsed_id = f"try_cast({text} AS {UNSIGNED_ID})"
    return F.expr(
        f"IF({text} RLIKE r'{DIGITS_PATTERN}' AND {parsed_id} < {2**64}, {parsed_id}, NULL)"
    )
