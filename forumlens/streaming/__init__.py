"""Structured Streaming versions of the jobs: counts kept current as rows arrive.

Every stream records its progress in a checkpoint folder, so a stopped job
restarts where it left off. Running counts come from Spark's stateful
aggregation; each micro-batch writes its changed totals into a folder named
by the batch id. A batch replayed after a failure adds a later attempt there,
and readers only see the latest one. Row-producing streams use the file sink,
whose commit log makes each output file visible exactly once.
"""
