"""Data sources and sinks: archive files, Parquet tables, CSV exports and game text."""
