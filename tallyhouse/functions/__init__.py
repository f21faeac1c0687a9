"""Column expression helpers that take and return columns."""
