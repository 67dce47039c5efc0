"""Data quality checks, error logging, profiling and reconciliation."""
