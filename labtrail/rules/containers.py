"""Rules for containers of residual material: the latest archival and first retrieval per case and user."""

from labtrail.codes import Activity, Lifecycle, Token
from labtrail.rules.forms import Event, PickRule

# Matches two words, a number and the residual material marker. Matching only one character of the
# first word is sufficient, and keeps the regex search linear on long strings.
SHELF_LOCATION_PATTERN = r"\S \S+ \d+ RESTMAT"

ARCHIVED_RULE = PickRule(
    where=f"eventid = 'ARCH' AND info RLIKE r'{SHELF_LOCATION_PATTERN}'",
    per=["requisitionid", "username"],
    latest=True,
    events=[
        Event(
            Activity.CONTAINER_ARCHIVED,
            Lifecycle.INSTANT,
            Token.CASE,
            workstation="NULL",
        )
    ],
)

RETRIEVED_RULE = PickRule(
    where="eventid = 'DELA'",
    per=["requisitionid", "username"],
    events=[
        Event(
            Activity.CONTAINER_RETRIEVED,
            Lifecycle.INSTANT,
            Token.CASE,
            workstation="NULL",
        )
    ],
)
