"""Readers and writers: landed Parquet tables, raw edge-list and set-record text,
ordered text outputs, and incremental file loading."""
