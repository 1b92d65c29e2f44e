"""Structured Streaming versions of the landing, conforming and gold jobs.

Every stream reads a landing folder where the feed arrives as Parquet files,
with the declared schema, and keeps its progress in a checkpoint folder, so a
stopped query restarts where it left off. Sinks are exactly-once: either
Spark's file sink, whose commit log hides files of unfinished batches, or a
``foreachBatch`` writer that commits each micro-batch to a versioned table
together with the batch id and skips a batch id it has already committed.
"""
