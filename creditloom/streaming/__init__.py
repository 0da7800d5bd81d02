"""Structured Streaming jobs that ingest Parquet files from input directories."""
