"""Structured Streaming versions of the feed jobs.

Each job reads a table as a file stream with its fixed schema and processes
micro-batches with ``foreachBatch``.  A micro-batch writes its results into
folders named after its batch id, replacing them if the batch is replayed, so
a restart from the checkpoint neither loses nor double-counts a row.  Current
tables (latest rating, latest gender, daily counts) are merges of these
per-batch partial states; the merges are associative, so the result equals
the batch job on the whole table whatever the micro-batching.
"""
