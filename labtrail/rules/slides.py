"""Rules for slide staining and scanning.

The routine stainer and the scanner record only the end of a run. Runs have a fixed duration,
so the start is derived from the end.
"""

from labtrail.codes import Activity, Lab, Lifecycle, Token
from labtrail.rules.forms import RECORDED_LIFECYCLE, Event, RowRule, minutes_earlier

STAINING_MINUTES = 25
SCANNING_MINUTES = 30

AT_STAINING = "eventcategory = 'FARG'"


def _build_fixed_duration_events(activity: Activity, minutes: int) -> list[Event]:
    return [
        Event(
            activity,
            Lifecycle.START,
            Token.SLIDE,
            Lab.HISTOLOGY,
            at=minutes_earlier(minutes),
        ),
        Event(activity, Lifecycle.END, Token.SLIDE, Lab.HISTOLOGY),
    ]


AUTOMATIC_STAINING = RowRule(
    f"{AT_STAINING} AND status = 'IN-TTHIST'",
    _build_fixed_duration_events(Activity.AUTOMATIC_STAINING, STAINING_MINUTES),
)

MANUAL_STAINING = RowRule(
    f"{AT_STAINING} AND status = 'FARGE'",
    [Event(Activity.MANUAL_STAINING, Lifecycle.END, Token.SLIDE, Lab.HISTOLOGY)],
)

IHC_STAINING = RowRule(
    f"{AT_STAINING} AND status IN ('IN_DAKO_HBE', 'IN_BENCH')",
    [
        Event(
            Activity.IHC_STAINING,
            RECORDED_LIFECYCLE,
            Token.SLIDE,
            Lab.IMMUNOHISTOCHEMISTRY,
        )
    ],
)

SCANNING = RowRule(
    "eventcategory = 'SKAN'",
    _build_fixed_duration_events(Activity.SCANNING, SCANNING_MINUTES),
)
