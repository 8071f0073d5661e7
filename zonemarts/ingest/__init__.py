"""Data ingestion: validation, quarantine, merging, deduplication and quality reports."""
