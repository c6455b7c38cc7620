"""Enums and constants used in the event log."""

from enum import IntEnum


class Activity(IntEnum):
    """Values of ``event_name``. The set is fixed, so data keyed by activity has bounded cardinality."""

    ACCESSIONING = 20
    GROSSING = 30
    CONTAINER_ARCHIVED = 31
    CONTAINER_RETRIEVED = 32
    PROCESSING = 40
    DECALCIFICATION = 41
    MANUAL_EMBEDDING = 50
    AUTOMATIC_EMBEDDING = 51
    COORDINATION = 59
    SECTIONING = 60
    AUTOMATIC_STAINING = 70
    MANUAL_STAINING = 71
    IHC_STAINING = 72
    FIRST_ASSIGNMENT = 80
    RECIPIENT_ASSIGNMENT = 81
    SCANNING = 85


class Lifecycle(IntEnum):
    """Values of ``event_type``."""

    INSTANT = 0
    START = 1
    END = 2


class Token(IntEnum):
    """Values of ``token_type``: the type of entity an event refers to."""

    CASE = 0
    CONTAINER = 1
    BLOCK = 2
    SLIDE = 3


class Lab(IntEnum):
    """Values of ``lab_ref``."""

    HISTOLOGY = 0
    IMMUNOHISTOCHEMISTRY = 2
    KIDNEY = 3
    NEUROPATHOLOGY = 4
    MOLECULAR = 5


# Version of the translation rules, recorded on every event.
REVISION = 2

# Time zone of the local dates and times recorded by the source system.
LAB_TIMEZONE = "Europe/Oslo"
