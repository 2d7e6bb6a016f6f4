"""Output storage: Parquet directories, keyed tables and the shared scratch space."""
