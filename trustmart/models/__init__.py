"""The shop's data models, from raw extracts through staging and enrichment to the marts."""
