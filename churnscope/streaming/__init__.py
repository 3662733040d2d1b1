"""Structured Streaming versions of the ingest and the reports.

The log is read as a file stream in arrival order under its declared schema.
No watermark is set: every row counts however late it arrives. Aggregates
live in Spark's checkpointed state store (update mode); each micro-batch's
changed keys are written to a per-batch folder of a changelog, which a
replayed batch overwrites, so results are exactly once across restarts. The
current result is the latest changelog row of every key.
"""
