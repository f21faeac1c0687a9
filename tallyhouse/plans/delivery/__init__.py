"""Product metrics for a food delivery service, computed from its event log."""
