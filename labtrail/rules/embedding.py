"""Rules for manual and automatic paraffin embedding of processed blocks, and their subsequent coordination."""

from labtrail.codes import Activity, Lab, Lifecycle, Token
from labtrail.rules.forms import RECORDED_LIFECYCLE, Event, PickRule, RowRule

AT_STATION = "eventcategory IN ('STØP', 'IN_ATEK2_HBE')"
IS_MANUAL = f"{AT_STATION} AND status = 'STØP'"
IS_AUTOMATIC = f"{AT_STATION} AND status != 'STØP'"

MANUAL_RULE = RowRule(
    IS_MANUAL,
    [Event(Activity.MANUAL_EMBEDDING, RECORDED_LIFECYCLE, Token.BLOCK, Lab.HISTOLOGY)],
)

# The machine logs each block several times, so keep only the first start and the last stop.
AUTOMATIC_RULES = (
    PickRule(
        where=f"{IS_AUTOMATIC} AND eventid = 'START'",
        per=["requisitionid", "tokenid"],
        ties=["username", "workstation"],
        events=[
            Event(
                Activity.AUTOMATIC_EMBEDDING,
                Lifecycle.START,
                Token.BLOCK,
                Lab.HISTOLOGY,
            )
        ],
    ),
    PickRule(
        where=f"{IS_AUTOMATIC} AND eventid = 'STOP'",
        per=["requisitionid", "tokenid"],
        latest=True,
        ties=["username", "workstation"],
        events=[
            Event(
                Activity.AUTOMATIC_EMBEDDING, Lifecycle.END, Token.BLOCK, Lab.HISTOLOGY
            )
        ],
    ),
)

# Deduplicate by block only, so a later record also supersedes one logged against the wrong case.
COORDINATION = PickRule(
    where="eventcategory = 'KOORD' AND eventid = 'STOP'",
    per=["tokenid"],
    latest=True,
    ties=["requisitionid", "username", "workstation"],
    events=[
        Event(Activity.COORDINATION, Lifecycle.INSTANT, Token.BLOCK, Lab.HISTOLOGY)
    ],
)
