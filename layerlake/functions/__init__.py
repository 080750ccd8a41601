"""Column expressions for text, JSON, geospatial data and row hashing."""
