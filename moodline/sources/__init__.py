"""Readers and writers for streams, JSON tables, the catalog and the Parquet dataset."""
