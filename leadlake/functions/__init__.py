"""Column expressions for cleaning raw values. All are native Spark expressions (no Python UDFs)."""
