"""Table storage: Parquet directories, with each load committed atomically by a small version file."""
