"""Data sources and sinks: input tables, CSV extracts and the warehouse."""
