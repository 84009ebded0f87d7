"""Incremental jobs that update tables from new rows without a full rebuild."""
