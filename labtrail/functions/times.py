"""Date, timestamp and time zone expressions. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labtrail.codes import LAB_TIMEZONE

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
DAY_NS = 1_000 * DAY_US


def local_to_timestamp(
    date_col: str, nanos_col: str, zone: str = LAB_TIMEZONE
) -> Column:
    """Convert a local date and nanoseconds since midnight in ``zone`` to a UTC timestamp.

    ``nanos_col`` may hold numbers or numeric strings, and is truncated to microseconds. Values
    outside [0, 24h) give null. An ambiguous time in the autumn DST overlap resolves to the earlier
    instant, and a nonexistent time in the spring DST gap uses the offset from before the transition.
    """
    local_ts = F.expr(
        f"timestamp_micros(unix_date({date_col}) * {DAY_US} + {_valid_nanos_sql(nanos_col)} div 1000)"
    )
    return F.to_utc_timestamp(local_ts, zone)


def format_time_of_day(nanos_col: str) -> Column:
    """Format nanoseconds since midnight as HH:mm:ss, truncated to seconds. Values outside [0, 24h) give null."""
    seconds = f"({_valid_nanos_sql(nanos_col)} div 1000000000)"
    fields = (f"{seconds} div 3600", f"{seconds} div 60 % 60", f"{seconds} % 60")
    return F.expr(
        " || ':' || ".join(f"lpad(string({field}), 2, '0')" for field in fields)
    )


def to_local_timestamp_seconds(date_col: str, nanos_col: str) -> Column:
    """Combine a date and time of day into a ``timestamp_ntz``, truncated to seconds."""
    return F.expr(
        f"timestampadd(SECOND, {_valid_nanos_sql(nanos_col)} div 1000000000, CAST({date_col} AS timestamp_ntz))"
    )


def format_utc_timestamp(ts_col: str) -> Column:
    """Format a timestamp in UTC, e.g. 2024-05-06T07:08:09.000000. The caller appends the time zone suffix."""
    truncated_ts = f"timestampadd(SECOND, unix_seconds({ts_col}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    fraction = f"lpad(string(pmod(unix_micros({ts_col}), {SECOND_US})), 6, '0')"
    return F.expr(f"replace(string({truncated_ts}), ' ', 'T') || '.' || {fraction}")


def to_local_date(ts_col: str, zone: str = LAB_TIMEZONE) -> Column:
    """Return the timestamp's local date in ``zone``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(F.from_utc_timestamp(ts_col, zone)) / 86_400).cast("int")
    )


def to_local_month(ts_col: str, zone: str = LAB_TIMEZONE) -> Column:
    """Return the first day of the timestamp's local month in ``zone``."""
    return F.trunc(to_local_date(ts_col, zone), "month")


def period_index(ts_col: str, period_us: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {period_us})) div {period_us}"
    )


def truncate_to_period(ts_col: str, period_us: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {period_us}))"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return F.expr(f"(unix_micros({end_col}) - unix_micros({start_col})) / {SECOND_US}")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time in fractional hours."""
    return F.expr(f"(unix_micros({end_col}) - unix_micros({start_col})) / {HOUR_US}")


def _valid_nanos_sql(nanos_col: str) -> str:
    nanos = f"try_cast({nanos_col} AS bigint)"
    return f"IF({nanos} >= 0 AND {nanos} < {DAY_NS}, {nanos}, NULL)"
