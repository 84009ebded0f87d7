"""Batch jobs for file ingestion, layer builds and the daily pipeline."""
