"""Operational reports built on the audit trail and reference tables rather than on the event log."""
