"""Data I/O: declared schemas, Parquet and delimited files, scratch storage and report output."""
