"""Column expressions for time handling, feed parsing and report measures."""
