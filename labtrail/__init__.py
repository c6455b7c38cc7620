"""Event logs for process mining, rebuilt with Spark from a pathology laboratory's audit trail."""

__version__ = "0.1.0"
