"""Named jobs over the raw tables; each takes ``(spark, base_dir)`` and returns a DataFrame."""
