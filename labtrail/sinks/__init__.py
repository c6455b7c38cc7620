"""Sinks for the event log, incrementally updated tables, and exports to other tools."""
