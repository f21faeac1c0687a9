"""Data-quality operators, market analyses and product metrics as PySpark jobs."""

__version__ = "0.1.0"
