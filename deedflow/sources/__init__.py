"""Readers of landed CSV files and the versioned Parquet table store."""
