"""Build trusted revenue tables from raw order, customer and product extracts with Spark."""

__version__ = "0.1.0"
