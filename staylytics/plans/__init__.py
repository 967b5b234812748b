"""End-to-end loads: full and incremental runs, batch replay and feed merges."""
