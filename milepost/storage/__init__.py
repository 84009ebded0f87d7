"""Table definitions and their Parquet storage."""
