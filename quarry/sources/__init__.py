"""Readers and writers: raw lines, CSV, Parquet folders and catalog tables."""
