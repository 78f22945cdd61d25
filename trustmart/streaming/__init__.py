"""Structured Streaming jobs that consume Parquet files from landing folders."""
