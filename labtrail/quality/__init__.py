"""Data quality checks for the source tables, the translated event log and the rules' estimates."""
