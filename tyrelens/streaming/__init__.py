"""Structured Streaming jobs: the same operators applied as data lands.

Every stream keeps its progress in a checkpoint folder, so a restarted job
resumes from the last committed micro-batch; sinks are either exactly-once
file sinks or ``foreachBatch`` writes that are idempotent per batch.
"""
