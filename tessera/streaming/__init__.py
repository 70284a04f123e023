"""Structured Streaming versions of the load, draw and grading jobs.

Each job reads one input table as a stream and handles every micro-batch in
``foreachBatch``.  Results go to tables partitioned by micro-batch id and are
written with dynamic partition overwrite, so a batch replayed after a restart
replaces exactly what it wrote before: progress is exactly-once end to end.
A restart reuses the same ``root`` folder, which holds the stream checkpoint.
"""
