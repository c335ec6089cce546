"""Storage layer: plain Parquet folders on any file system that Spark can access."""
