"""I/O for input files, Parquet tables, reports and incremental job state."""
