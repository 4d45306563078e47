"""Data sources and sinks: explicit schemas, sheet folders, CSV and Parquet tables, upserts."""
