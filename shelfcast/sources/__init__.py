"""Table I/O: Parquet, CSV, versioned tables and shared work folders."""
