"""Storage layer: Parquet tables with atomic commits, file ledgers and scratch space."""
