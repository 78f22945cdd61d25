"""Incremental tables that load new extracts in batches without a full rebuild."""
