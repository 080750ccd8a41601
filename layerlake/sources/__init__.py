"""Data sources and sinks: paginated feeds, input tables and Parquet datasets."""
