"""Column expressions for strings, numbers, timestamps, money and CSV fields."""
