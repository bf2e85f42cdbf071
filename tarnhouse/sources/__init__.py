"""Readers for the input formats: Parquet datasets, CSV files and JSON text."""
