"""Column expressions that operate on a single value, row or group."""
