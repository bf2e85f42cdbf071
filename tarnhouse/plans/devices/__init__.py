"""Incremental ingestion of heart-rate device JSON files, and the tables derived from them."""
