"""Data I/O: declared schemas, Parquet and CSV tables, raw line ingestion and persisted state."""
