"""Storage layer: Parquet table stores, scratch tables and catalog views."""
