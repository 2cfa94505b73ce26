"""Checkpointed Structured Streaming jobs.

Every job reads a table folder (or a topic) as a stream with an explicit
schema, keeps its progress and state in a checkpoint folder below
``spark.checkpoint.dir``, and writes through an exactly-once file sink or an
idempotent ``foreachBatch`` (each micro-batch writes a folder named by its
batch id, so a replayed batch overwrites instead of duplicating).
"""
