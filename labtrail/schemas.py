"""Schemas of the input tables and the event log, as mappings of column name -> Spark SQL type."""

from collections.abc import Mapping

Layout = Mapping[str, str]

# The narrowest Spark type that can hold every unsigned 64-bit ID from the source system.
UNSIGNED_ID = "decimal(20,0)"

AUDIT_TRAIL = {
    "eventid": "string",
    "eventdate": "date",
    "eventtime": "bigint",
    "requisitionid": "bigint",
    "eventcategory": "string",
    "tokenid": "bigint",
    "info": "string",
    "machine": "string",
    "status": "string",
    "username": "bigint",
    "workstation": "string",
}

# Audit trail columns that rules read, after date and time are combined into a timestamp.
RULE_INPUT_COLUMNS = tuple(
    "eventcategory eventid happened_at requisitionid tokenid info status username workstation".split()
)

CASE_ACCESS = {
    "requisitionid": "bigint",
    "eventdate": "date",
    "eventtime": "bigint",
    "username": "bigint",
}

# Ingestion metadata that each extract adds to both sources. Not required for translation.
LOAD_METADATA = {"loaded_at": "timestamp"}

TABLES: Mapping[str, Layout] = {
    "lab_events": AUDIT_TRAIL | LOAD_METADATA,
    "case_access": CASE_ACCESS | LOAD_METADATA,
    "site_feed": {"line_id": "bigint"} | dict.fromkeys(AUDIT_TRAIL, "string"),
    "requisitions": {
        "requisitionid": "bigint",
        "received_on": "date",
        "specimen_type": "string",
        "priority": "string",
        "requester": "string",
        "related_requisitionid": "bigint",
    },
    "specimen_tokens": {
        "tokenid": "bigint",
        "requisitionid": "bigint",
        "token_type": "int",
        "parent_tokenid": "bigint",
    },
    "activity_codes": {"event_name": "bigint", "activity": "string"},
    "activity_rules": {
        "rule_id": "bigint",
        "earlier_name": "int",
        "later_name": "int",
        "max_wait_hours": "int",
    },
}

EVENT_LOG = {
    "event_name": "int",
    "event_type": "int",
    "happened_at": "timestamp",
    "requisitionid": "bigint",
    "token_id": "bigint",
    "token_type": "int",
    "revision": "int",
    "username": "bigint",
    "workstation": "string",
    "lab_ref": "int",
}

ID_COLUMNS = (
    "requisitionid",
    "related_requisitionid",
    "tokenid",
    "parent_tokenid",
    "token_id",
    "username",
)

# Alternative accepted column types, used by files converted from the source system.
CONVERTED_TYPES = dict.fromkeys(ID_COLUMNS, UNSIGNED_ID) | {"eventtime": "string"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def converted(schema: Layout) -> Layout:
    """Return ``schema`` with the column types used by files converted from the source system."""
    return {
        name: CONVERTED_TYPES.get(name, data_type) for name, data_type in schema.items()
    }


def to_ddl(schema: Layout) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
