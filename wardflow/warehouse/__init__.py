"""Warehouse models: full and test-gated builds, incremental refreshes and scheduled runs."""
