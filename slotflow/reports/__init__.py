"""Reports over the star schema. Each takes ``(spark, source_dir)`` and returns a DataFrame."""
