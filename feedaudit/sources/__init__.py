"""Data sources and sinks: Parquet directories, CSV exports, tenant files and databases."""
