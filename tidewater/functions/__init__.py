"""Column expressions built from Spark's own functions: text, dates and rounding."""
