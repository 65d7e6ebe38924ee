"""Column-level helpers built from Spark's own SQL functions (they stay inside generated code)."""
