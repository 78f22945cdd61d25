"""Customer and price history, and point-in-time reports."""
