"""Queries and jobs. Each public query takes ``(spark, data_dir)`` plus keyword parameters."""
