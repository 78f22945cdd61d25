"""End-to-end pipelines, from CSV extracts to published tables."""
