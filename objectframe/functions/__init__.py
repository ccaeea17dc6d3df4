"""Column expressions and column name helpers. None of these trigger a Spark job."""
