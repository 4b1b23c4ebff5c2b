"""Batch jobs that take ``(spark, data_dir)`` plus options and return a DataFrame.

Jobs that persist data write to ``output``, which defaults to a new folder in the shared folder.
The ``*_sql`` modules hold equivalent brute-force DuckDB queries, used as references in tests.
"""
