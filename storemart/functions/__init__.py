"""Column-level building blocks: CSV tokenizing, conversions, calendar helpers."""
