"""Data quality checks on the raw inputs of all analyses, run before cleaning."""
