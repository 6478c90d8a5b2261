"""Data sources and sinks: Parquet tables, rule files, JSON Lines profiles and the web."""
