"""I/O for raw files, lookups, partitioned Parquet tables and shared scratch space."""
