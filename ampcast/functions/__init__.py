"""Column expressions: calendar arithmetic, text parsing and battery quantities."""
