"""Column expressions: names, durations, bills, rounding and text parsing."""
