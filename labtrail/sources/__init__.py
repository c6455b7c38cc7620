"""Data sources: schema-validating readers, source file conversion and text feed validation."""
