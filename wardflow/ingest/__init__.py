"""Ingest landed JSON lines into the raw table: validate, convert, quarantine, load, archive."""
