"""Rules for tissue processing and decalcification of blocks.

Tissue processors record the start of a run but rarely its end. The end is derived from the duration in
the programme name, e.g. "12,5 timer natt". If a block is restarted, only its latest run is kept.
"""

from pyspark.sql import DataFrame

from labtrail.codes import Activity, Lab, Lifecycle, Token
from labtrail.functions.times import MINUTE_US
from labtrail.rules.forms import Event, PickRule, RowRule, pick_rows

AT_STATION = "eventcategory = 'FREM'"
STARTED = f"{AT_STATION} AND eventid = 'START'"
STOPPED = f"{AT_STATION} AND eventid = 'STOP'"

# Captures the whole hours and the digits after the decimal comma.
PROGRAMME_HOURS_PATTERN = r"(?<![0-9])([0-9]++)(?:,([0-9]++))? timer"
YEAR_10000_US = 253_402_300_800_000_000

# Multiply the fraction by 60 digit by digit from the right, which is exact for any number of
# digits. Floating-point arithmetic would turn 4,1 hours into 245 minutes instead of 246.
_PROGRAMME_MINUTES = f"""
    try_cast(regexp_extract(status, '{PROGRAMME_HOURS_PATTERN}', 1) AS int) * 60L
    + aggregate(split('0' || reverse(regexp_extract(status, '{PROGRAMME_HOURS_PATTERN}', 2)), ''),
                0L, (carry, digit) -> (int(digit) * 60 + carry) div 10)"""
_END_US = f"unix_micros(happened_at) + ({_PROGRAMME_MINUTES}) * {MINUTE_US}"

# Null if the timestamp is null, the programme cannot be parsed, or the end is after the year 9999.
# Filtering a single-element array applies that bound without parsing the programme twice.
PROGRAMME_END = (
    f"timestamp_micros(get(filter(array({_END_US}), us -> us < {YEAR_10000_US}), 0))"
)

LAST_RUN_RULE = PickRule(
    where=STARTED,
    per=["requisitionid", "tokenid"],
    latest=True,
    ties=["username", "workstation", "status"],
    events=[
        Event(Activity.PROCESSING, Lifecycle.START, Token.BLOCK, Lab.HISTOLOGY),
        Event(
            Activity.PROCESSING,
            Lifecycle.END,
            Token.BLOCK,
            Lab.HISTOLOGY,
            at=PROGRAMME_END,
        ),
    ],
)

# Any record at this station may be the block's last, so each one emits an end event, even a START.
DECALCIFICATION = (
    RowRule(
        "eventcategory = 'DEKAL'",
        [Event(Activity.DECALCIFICATION, Lifecycle.END, Token.BLOCK, Lab.HISTOLOGY)],
    ),
    RowRule(
        "eventcategory = 'DEKAL' AND eventid = 'START'",
        [Event(Activity.DECALCIFICATION, Lifecycle.START, Token.BLOCK, Lab.HISTOLOGY)],
    ),
)


def runs(events: DataFrame) -> DataFrame:
    """Return the latest run per block: case, item, ``started_at`` and the computed ``ends_at``."""
    return pick_rows(events, [LAST_RUN_RULE]).selectExpr(
        "requisitionid",
        "tokenid",
        "happened_at AS started_at",
        f"{PROGRAMME_END} AS ends_at",
    )
