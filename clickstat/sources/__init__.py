"""Readers and writers for log files, Parquet tables, versioned directories and saved models."""
