"""Data sources and sinks: the drop folder, Parquet tables and the warehouse."""
