"""Structured Streaming jobs and incremental batch merges.

Streams read a landing folder of Parquet files with an explicit schema and keep
their progress in a checkpoint folder, so a stopped job resumes where it left off.
Sinks write each micro-batch to its own ``batch=<id>`` folder in overwrite mode:
a micro-batch replayed after a failure rewrites the same folder, so outputs are
exactly-once.
"""
