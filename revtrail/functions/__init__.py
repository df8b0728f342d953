"""Column expressions and helpers for column names. Nothing here triggers a Spark job."""
