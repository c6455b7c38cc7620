"""Process mining on an event log, whether freshly translated or read from storage."""
