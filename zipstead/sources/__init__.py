"""Readers for the delivered file formats, stored Parquet sources and snapshots."""
