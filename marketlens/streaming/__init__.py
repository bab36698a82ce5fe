"""Structured Streaming jobs.

Sources: files landing in a folder (any table of ``sources.schemas``), a socket of
text lines, or a Kafka-style message log.  Each job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off, and writes through
sinks that are exactly-once: the file sink's commit log, or ``foreachBatch`` writes
keyed by batch id that replace themselves when a batch is replayed.
"""
