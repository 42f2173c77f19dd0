"""Column expressions: rounding, text parsing, statistics and game order."""
