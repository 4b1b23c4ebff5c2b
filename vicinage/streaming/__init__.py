"""Structured Streaming jobs that process an input table's files as they arrive.

Each job stores its tables and checkpoint in ``output``. Restarted with the same ``output``, it
resumes with exactly-once semantics. By default, a job processes the available data and returns its
table. With a trigger ``interval``, such as ``"1 minute"``, it keeps running.
``files_per_batch`` limits the size of a micro-batch.

Jobs that take ``lateness`` accept arbitrarily late rows by default, so they keep every id in state.
Setting it, e.g. to ``"30 days"``, adds a watermark that bounds the state and drops later rows.
"""
