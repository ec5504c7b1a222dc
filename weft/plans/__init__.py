"""Jobs over a folder of stored tables: each takes ``(spark, tables_dir)`` and
returns the job's result as a DataFrame."""
