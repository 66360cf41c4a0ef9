"""Structured Streaming jobs that keep the history, alerts and audits current
as log files and nightly captures land.

Each job is a ``writeStream.foreachBatch`` whose batch function is idempotent:
a batch replayed after a failure rewrites exactly what it wrote before, so with
the checkpoint location Spark resumes after the last completed batch and no
reading is lost or counted twice.
"""
