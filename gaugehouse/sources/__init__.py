"""Data sources and sinks: CSV, JSON, Parquet layers, databases and the run log."""
