"""Column expressions for parsing amounts, timestamps, CSV fields and JSON keys."""
