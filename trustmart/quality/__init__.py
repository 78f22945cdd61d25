"""Data tests, health monitoring and audits of the raw feeds."""
